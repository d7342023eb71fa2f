"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

TEXT = StringType()
TIME = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

AUDIT_COLUMNS = ("created_at", "last_updated")


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, key and constraints.

    A ``VarcharType`` declares a maximum length that is validated on load; the column is stored as a string.
    Stored files are clustered by ``cluster_by`` and partitioned by month on the immutable timestamp ``month_of``.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    month_of: str | None = None

    @property
    def widths(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.columns.items()
            if isinstance(dtype, VarcharType)
        }

    @property
    def times(self) -> list[str]:
        return [name for name, dtype in self.columns.items() if dtype == TIME]

    @property
    def schema(self) -> StructType:
        return record(**{**self.columns, **dict.fromkeys(self.widths, TEXT)})

    @property
    def data_columns(self) -> list[str]:
        return [name for name in self.columns if name not in AUDIT_COLUMNS]

    def path_in(self, data_dir: str) -> str:
        """Return the path of this table's Parquet file or directory under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


# Stored tables

TICKETS = TableSpec(
    "tickets",
    {
        "receipt_id": VarcharType(15),
        "ticket_number": VarcharType(40),
        "supplier": VarcharType(200),
        "supplier_duns": VarcharType(20),
        "buyer": VarcharType(200),
        "buyer_duns": VarcharType(20),
        "ticket_status": VarcharType(30),
        "last_action_timestamp": TIME,
        "submitted_timestamp": TIME,
        "last_submitted_timestamp": TIME,
        "approved_timestamp": TIME,
        "cancelled_timestamp": TIME,
        "last_disputed_timestamp": TIME,
        "ticket_created_timestamp": TIME,
        "service_date_from": TIME,
        "service_date_to": TIME,
        "ticket_created_action": VarcharType(30),
        "ticket_created_name": VarcharType(100),
        "ticket_created_email": VarcharType(200),
        "total_amount": MONEY,
        "receipt_type": VarcharType(30),
        "currency": VarcharType(10),
        "invoiced_status": VarcharType(40),
        "invoice_number": VarcharType(250),
        "submission_source": VarcharType(30),
        "afe": VarcharType(30),
        "cost_center": VarcharType(30),
        "major": VarcharType(20),
        "minor": VarcharType(20),
        "gl": VarcharType(40),
        "href": VarcharType(200),
        "ingested_at": TIME,
        "created_at": TIME,
        "last_updated": TIME,
    },
    key=("receipt_id",),
    required=("receipt_id", "last_action_timestamp"),
    cluster_by=("receipt_id",),
    month_of="ticket_created_timestamp",
)

INVOICES = TableSpec(
    "invoices",
    {
        "invoice_number": VarcharType(40),
        "supplier": VarcharType(200),
        "supplier_duns": VarcharType(20),
        "buyer": VarcharType(200),
        "buyer_duns": VarcharType(20),
        "invoice_date": TIME,
        "status": VarcharType(30),
        "status_date": TIME,
        "current_owner": VarcharType(100),
        "amount": MONEY,
        "invoice_type": VarcharType(100),
        "submission_type": VarcharType(50),
        "ingested_at": TIME,
        "created_at": TIME,
        "last_updated": TIME,
    },
    key=("invoice_number", "supplier", "buyer"),
    required=("invoice_number", "supplier", "buyer"),
    cluster_by=("invoice_number", "supplier", "buyer"),
)

INVOICE_LINKS = TableSpec(
    "invoice_links",
    {
        "id": LongType(),
        "receipt_id": VarcharType(15),
        "invoice_number": VarcharType(40),
        "created_at": TIME,
    },
    key=("id",),
    required=("id", "receipt_id"),
    cluster_by=("receipt_id", "invoice_number"),
)

PARTIES = TableSpec(
    "parties",
    {
        "duns": VarcharType(20),
        "name": VarcharType(200),
        "party_type": VarcharType(30),
        "created_at": TIME,
        "last_updated": TIME,
    },
    key=("duns",),
    required=("duns",),
)

PARTY_ROLES = ("supplier", "buyer")

# Append-only logs: they keep the raw submission channel and have no length limits.

TICKET_LOG = TableSpec(
    "ticket_log",
    {
        "log_id": LongType(),
        "ticket_number": TEXT,
        "supplier": TEXT,
        "supplier_duns": TEXT,
        "buyer": TEXT,
        "buyer_duns": TEXT,
        "submission_source": TEXT,
        "total_amount": MONEY,
        "submitted_timestamp": TIME,
        "last_submitted_timestamp": TIME,
        "approved_timestamp": TIME,
        "service_date_to": TIME,
        "ingested_at": TIME,
    },
)

INVOICE_LOG = TableSpec(
    "invoice_log",
    {
        "log_id": LongType(),
        **{name: INVOICES.schema[name].dataType for name in INVOICES.data_columns},
    },
)

LOGS = (TICKET_LOG, INVOICE_LOG)

# Inputs

# A raw ticket from the ticket service. Timestamps and amounts remain strings until they are cleaned.
RECEIPT = record(
    itemID=TEXT,
    receiptNumber=TEXT,
    status=TEXT,
    supplierParty=record(name=TEXT, partyDUNS=TEXT),
    buyerParty=record(name=TEXT, partyDUNS=TEXT),
    submittedDatetime=TEXT,
    lastSubmittedDatetime=TEXT,
    lastActionDatetime=TEXT,
    approvedDatetime=TEXT,
    serviceDateFrom=TEXT,
    serviceDateTo=TEXT,
    totalAmount=TEXT,
    currencyCode=TEXT,
    invoicedStatus=TEXT,
    invoiceNumber=TEXT,
    submissionSource=TEXT,
    receiptType=TEXT,
    afe=record(number=TEXT),
    costCenter=record(number=TEXT),
    major=record(code=TEXT),
    minor=record(code=TEXT),
    glCoding=TEXT,
    links=ArrayType(record(href=TEXT)),
    actions=ArrayType(
        record(
            action=TEXT,
            actionSequence=IntegerType(),
            actionDatetime=TEXT,
            actionByUserFullName=TEXT,
            actionByUserEmailAddress=TEXT,
        )
    ),
)

RECEIPTS = TableSpec(
    "receipts",
    {
        "supplier_duns": TEXT,
        "fetched_at": TIME,
        "item_pos": IntegerType(),
        "receipt": RECEIPT,
    },
)

SERVICE_RESPONSES = TableSpec(
    "service_responses",
    {
        "call_id": LongType(),
        "request_id": LongType(),
        "supplier_duns": TEXT,
        "start_date": TEXT,
        "end_date": TEXT,
        "fetched_at": TIME,
        "status_code": IntegerType(),
        "body": TEXT,
    },
)

RECEIPT_FILES = TableSpec("receipt_files", {"file_key": TEXT, "body": TEXT})

INVOICE_WORKBOOKS = TableSpec(
    "invoice_workbooks",
    {"file_key": TEXT, "uploaded_at": TIME, "content": BinaryType()},
)

QUEUE_MESSAGES = TableSpec(
    "queue_messages",
    {"message_id": TEXT, "queue_name": TEXT, "sent_at": TIME, "body": TEXT},
)

ENTRY_COSTS = TableSpec(
    "entry_costs",
    {
        "supplier_duns": TEXT,
        "ticket_minutes": IntegerType(),
        "correction_minutes": IntegerType(),
        "hourly_cost": MONEY,
    },
)

LEDGER_TICKETS = TableSpec(
    "ledger_tickets",
    {
        "number": TEXT,
        "vendor_duns": TEXT,
        "ship_to_duns": TEXT,
        "invoice_operation_id": LongType(),
    },
)

LEDGER_INVOICES = TableSpec(
    "ledger_invoices", {"number": TEXT, "remit_to_duns": TEXT, "bill_to_duns": TEXT}
)

LEDGERS = (LEDGER_TICKETS, LEDGER_INVOICES)

# Sort keys that define the arrival order of each input type. The last column is always the
# position within one response or file.
RECEIPT_ARRIVAL_ORDER = ("fetched_at", "supplier_duns", "item_pos")
ARCHIVE_ARRIVAL_ORDER = ("fetched_at", "file_key", "item_pos")
WORKBOOK_ARRIVAL_ORDER = ("uploaded_at", "file_key", "row_no")
LOG_ARRIVAL_ORDER = ("log_id",)
