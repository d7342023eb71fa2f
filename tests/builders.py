"""Builders for small test inputs. All companies, people and IDs are fictional."""

import io
import json
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldtally import schemas
from fieldtally.schemas import MONEY, TIME, TableSpec

ALL_TABLES = [spec for spec in vars(schemas).values() if isinstance(spec, TableSpec)]

HEADER = [
    "Invoice #",
    "Invoice Date",
    "Status",
    "Status Date",
    "Submission Type",
    "Current Owner",
    "Amount",
    "Buyer",
    "Type",
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


RUN_TIME = parse_utc("2026-06-01")
LATER_RUN_TIME = parse_utc("2026-06-08")


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table for ``spec``. Missing columns are null; timestamps and amounts may be strings."""

    def cast_value(name, value):
        if spec.columns[name] == TIME and isinstance(value, str):
            return parse_utc(value)
        return (
            Decimal(value)
            if spec.columns[name] == MONEY and value is not None
            else value
        )

    typed_rows = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(spec.schema))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.pop(spec.name, [])), spec.path_in(str(folder))
        )
    assert not tables
    return str(folder)


def ticket(receipt_id: str, **columns) -> dict:
    return {
        "receipt_id": receipt_id,
        "ticket_number": f"T-{receipt_id}",
        "supplier": "Acme Hauling",
        "supplier_duns": "007",
        "buyer": "Basin Oil",
        "buyer_duns": "B-1",
        "submission_source": "AUTO",
        "last_action_timestamp": "2026-01-01",
        **columns,
    }


def invoice(number: str | None, **columns) -> dict:
    return {
        "invoice_number": number,
        "supplier": "Acme Hauling",
        "buyer": "Basin Oil",
        **columns,
    }


def links(*pairs: tuple[str, str | None]) -> list[dict]:
    return [
        {"id": index, "receipt_id": pair[0], "invoice_number": pair[1]}
        for index, pair in enumerate(pairs, 1)
    ]


def receipt(item_id: str | None, version: str | None = "2026-05-20", **fields) -> dict:
    return {
        "itemID": item_id,
        "lastActionDatetime": version,
        "supplierParty": {"name": "Acme Hauling"},
        "buyerParty": {"name": "Basin Oil", "partyDUNS": "B-1"},
        **fields,
    }


def response(
    *receipts: dict, duns: str = "007", fetched_at: str = "2026-05-25"
) -> list[dict]:
    return [
        {
            "supplier_duns": duns,
            "fetched_at": fetched_at,
            "item_pos": position,
            "receipt": payload,
        }
        for position, payload in enumerate(receipts)
    ]


def action(
    name: str, sequence: int | None, timestamp: str | None, user: str | None = None
) -> dict:
    return {
        "action": name,
        "actionSequence": sequence,
        "actionDatetime": timestamp,
        "actionByUserFullName": user,
    }


def message(
    message_id: str, queue: str, body: dict | str | None, sent_at: str = "2026-05-25"
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "message_id": message_id,
        "queue_name": queue,
        "sent_at": sent_at,
        "body": text,
    }


def make_upload_event(*keys: str) -> dict:
    return {
        "Records": [
            {"s3": {"bucket": {"name": "landing"}, "object": {"key": key}}}
            for key in keys
        ]
    }


def make_status_row(
    number, status="Submitted", status_date="2026-05-02", amount=10, buyer="Basin Oil"
) -> list:
    return [
        number,
        "2026-05-01",
        status,
        status_date,
        "B2B",
        "Pat",
        amount,
        buyer,
        "Standard",
    ]


def make_invoice_report(
    *rows: list, supplier: str | None = "Acme Hauling", header: list = HEADER
) -> bytes:
    return workbook(
        {
            "Results": [header, *rows],
            "Search Criteria": [["Supplier", "From"], [supplier, 46000]],
        }
    )


def upload(file_key: str, content: bytes, uploaded_at: str = "2026-05-25") -> dict:
    return {"file_key": file_key, "uploaded_at": uploaded_at, "content": content}


def workbook(sheets: dict[str, list[list] | str], shared_strings: str = "") -> bytes:
    """Build an XLSX file. Each sheet is either a list of rows (strings, numbers and None) or raw row XML."""

    def make_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{index}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    sheet_parts = [
        ("worksheet", f"worksheets/s{index}.xml") for index in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            *sheet_parts, ("sharedStrings", "/xl/strings.xml")
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for (_, target), rows in zip(sheet_parts, sheets.values()):
        rows_xml = rows if isinstance(rows, str) else make_sheet_xml(rows)
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def make_sheet_xml(rows: list[list]) -> str:
    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_cells(row_number: int, row: list) -> str:
        return "".join(
            render_cell(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(row)
        )

    return "".join(
        f'<row r="{row_number}">{render_cells(row_number, row)}</row>'
        for row_number, row in enumerate(rows, 1)
    )
