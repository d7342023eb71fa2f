"""Random low-cardinality tables that frequently combine nulls, ties, duplicates and near matches.

All content, including the corrupted text, is synthetic test data.
"""

import json
import random
from pathlib import Path

from fieldtally import schemas
from fieldtally.schemas import MONEY, TIME, TableSpec
from tests.builders import (
    make_invoice_report,
    message,
    response,
    upload,
    make_upload_event,
    write_tables,
)

NAMES = [
    "Acme",
    "Acme",
    "acme",
    " Acme\xa0",
    "Acné",
    'Basin, "Oil"',
    "Basin\r\nOil",
    "",
    "#1 😀",
    "UNKNOWN_BUYER",
]
IDS = ["007", "007", "7", "00-7", "AB1", "ab1", ""]
NUMBERS = ["1", "1", "2", "3", "4", "5", "É-1", "e-1", "E-1 ", "", "A 1", "A1", "\tA1"]
LISTS = [
    "1",
    "1,2",
    "2, 3,3",
    "4,5",
    "é-1,E-1",
    " ",
    "",
    "1,,",
    "A 1",
    "\tA1\xa0",
    "1," + "9" * 41,
    "8," * 126,
]
CHANNELS = [
    "AUTO",
    "AUTO",
    "AUTO",
    "Direct Entry",
    "Direct Entry",
    "API",
    "B2B",
    "auto",
    "AUTO ",
]
TICKET_STATUSES = ["APPROVED", "APPROVED", "CANCELLED", "SUBMITTED", "approved"]
INVOICE_STATUSES = [
    "Saved",
    "Submitted",
    "Re-Submitted",
    "Disputed",
    "Approved",
    "Paid",
    "Cancelled",
    "x" * 31,
]
AMOUNTS = ["0", "0.05", "-12.50", "100.10", "9999999999.99"]
TIMES = [
    "2025-06-30T23:59:59",
    "2025-07-01",
    "2025-07-02T00:00:01",
    "2025-11-02T07:30:00",
    "2025-11-02T08:30:00",
    "2025-12-31T00:00:00.250",
    "2026-01-30T12:00:00",
    "2026-05-18",
    "2026-05-20",
]
TIME_TEXTS = [
    "2024-12-31",
    "2025-01-31T23:30:00-07:00",
    "2026-03-08 02:30:00",
    "2026-05-17T23:59:59.4Z",
    "2026-05-17T23:59:59.5Z",
    "2026-05-18T05:30:00+05:30",
    "2026-05-20",
    "2026-05-25T23:59:59",
    "2026-05-26",
    "2026-02-30",
    "soon",
]
AMOUNT_TEXTS = [
    "1.005",
    "-1.005",
    " 7 ",
    "1e3",
    ".5",
    "1,200.50",
    "$5",
    "",
    "10000000000",
]

_VALUE_POOLS = {
    "supplier": NAMES,
    "buyer": NAMES,
    "name": NAMES,
    "ticket_created_name": NAMES[:3],
    "ticket_number": NUMBERS,
    "invoice_number": NUMBERS,
    "number": NUMBERS,
    "submission_source": CHANNELS,
    "submission_type": CHANNELS,
    "ticket_status": TICKET_STATUSES,
    "status": INVOICE_STATUSES,
    "party_type": ["supplier", "supplier", "supplier", "buyer", "Supplier"],
    "invoice_operation_id": [None, 1, 2],
}


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)

    def pick(pool):
        return None if rng.random() < 0.1 else rng.choice(pool)

    def make_row(spec: TableSpec, **overrides) -> dict:
        pools_by_type = {TIME: TIMES, MONEY: AMOUNTS}
        pools = {
            name: (
                IDS
                if name.endswith("duns")
                else _VALUE_POOLS.get(name) or pools_by_type.get(data_type, ["x", "y"])
            )
            for name, data_type in spec.columns.items()
        }
        return {name: pick(pool) for name, pool in pools.items()} | overrides

    def make_ticket_id() -> str:
        return f"R{rng.randrange(260, 340)}"

    def make_action() -> dict | None:
        entry = {
            "action": pick(
                ["SAVE", "SUBMIT", "DISPUTE", "DISPUTE", "APPROVE", "CANCEL", "dispute"]
            ),
            "actionSequence": pick([0, 0, 1, 2, -1]),
            "actionDatetime": pick(TIME_TEXTS),
            "actionByUserFullName": pick(NAMES),
        }
        return pick([entry])

    def make_receipt() -> dict:
        timestamp_fields = (
            "submittedDatetime",
            "lastActionDatetime",
            "approvedDatetime",
            "serviceDateTo",
        )
        return {
            "itemID": pick([make_ticket_id()] * 20 + ["", "R" * 16]),
            "receiptNumber": pick(NUMBERS),
            "status": pick(TICKET_STATUSES),
            "supplierParty": pick([{"name": pick(NAMES), "partyDUNS": "other"}]),
            "buyerParty": pick(
                [{"name": pick(NAMES), "partyDUNS": pick([*IDS, "new", "N2", "N3"])}]
            ),
            **{name: pick(TIME_TEXTS) for name in timestamp_fields},
            "totalAmount": pick(AMOUNT_TEXTS),
            "currencyCode": pick(["USD"] * 9 + ["😀" * 10, "x" * 11]),
            "invoiceNumber": pick(LISTS),
            "submissionSource": pick(CHANNELS),
            "links": pick(
                [
                    [],
                    [None],
                    [{"href": None}, {"href": "a"}],
                    [{"href": "a"}, {"href": "a"}],
                ]
            ),
            "actions": pick([[make_action() for _ in range(rng.randrange(7))]]),
        }

    receipts = [
        row
        for duns in ("007", "00-7", "AB1", "new")
        for fetched_at in ("2026-05-11", "2026-05-18T23:00:00", "2026-05-25")
        for row in response(
            *(make_receipt() for _ in range(25)), duns=duns, fetched_at=fetched_at
        )
    ]
    file_keys = [
        *(
            f"archive/{duns}-2026030{day}-023000.json"
            for duns in ("007", "00-7")
            for day in (1, 8)
        ),
        "archive/007-20260301-023000",
        "archive/007-20260230-000000.json",
        "archive/copy é 1.json",
    ]
    edge_case_bodies = [
        "[]",
        " null ",
        "{}",
        "",
        '{"message": "busy"}',
        '[{"itemID": "R1"}',
        '[{"itemID": "R1"}] x',
        "[1]",
    ]
    files = [
        {"file_key": key, "body": json.dumps([make_receipt() for _ in range(25)])}
        for key in file_keys
    ]
    files += [
        {"file_key": f"archive/odd {index}", "body": body}
        for index, body in enumerate(edge_case_bodies)
    ]

    def make_sheet_row() -> list:
        dates = [
            46140,
            46140.5,
            46141.00001,
            "05/01/2026",
            "05/01/2026 12:00:00",
            "2026-05-02",
            "13/01/2026",
        ]
        amounts = [10, 1.005, "2.675", "1,5", 1e11]
        pools = [
            NUMBERS + [1, 2.0],
            dates,
            INVOICE_STATUSES,
            dates,
            CHANNELS,
            NAMES,
            amounts,
            NAMES + [" \t"],
        ]
        return [*map(pick, pools), pick(["Standard", "Credit"])]

    uploads = [
        upload(
            f"reports/é {index}.xlsx",
            make_invoice_report(
                *(make_sheet_row() for _ in range(25)), supplier=pick(NAMES[:5])
            ),
            rng.choice(TIMES[-3:]),
        )
        for index in range(10)
    ]
    days = [
        "2026-01-01",
        "2026-01-10",
        "2026-01-11",
        "2026-01-13",
        "2026-03-01",
        "2026-02-30",
        "2026-1-1",
    ]
    # January date ranges: nested, adjacent, separated by a one-day gap, and reversed.
    day_ranges = [(1, 9), (2, 3), (10, 12), (14, 14), (20, 16), (25, 31)]
    queue_entries = [
        *(
            (
                "fetch",
                {
                    "duns": "G1",
                    "start_date": f"2026-01-{first:02d}",
                    "end_date": f"2026-01-{last:02d}",
                },
            )
            for first, last in day_ranges
        ),
        *(
            (
                "fetch",
                {
                    "duns": pick([*IDS, 7]),
                    "start_date": pick(days),
                    "end_date": pick(days),
                },
            )
            for _ in range(25)
        ),
        *(
            ("upload", make_upload_event(f"reports/%C3%A9+{index}.xlsx", "ignored"))
            for index in (*range(2, 12), 2)
        ),
        *(
            (
                "replay",
                {
                    "bucket": pick(["landing"]),
                    "key": file["file_key"].replace(" ", "+"),
                },
            )
            for file in files
        ),
        ("replay", {"bucket": "landing", "key": "100%+absent"}),
        *(
            (queue, body)
            for queue in ("fetch", "upload", "replay", "Fetch")
            for body in (None, "{", "{}", "[{}]")
        ),
    ]
    messages = [
        message(f"m{index}", *entry, rng.choice(TIMES))
        for index, entry in enumerate(queue_entries)
    ]
    invoice_keys = sorted(
        {tuple(map(rng.choice, (NUMBERS, NAMES, NAMES))) for _ in range(200)}
    )

    return write_tables(
        folder,
        tickets=[
            make_row(
                schemas.TICKETS,
                receipt_id=f"R{index}",
                last_action_timestamp=rng.choice(TIMES),
                invoice_number=pick([*LISTS, None, None]),
            )
            for index in range(300)
        ],
        invoices=[
            make_row(schemas.INVOICES, **dict(zip(schemas.INVOICES.key, key)))
            for key in invoice_keys
        ],
        invoice_links=[
            make_row(
                schemas.INVOICE_LINKS,
                id=index * 3,
                receipt_id=f"R{rng.randrange(100, 320)}",
            )
            for index in range(400)
        ],
        parties=[
            make_row(schemas.PARTIES, duns=duns, name=pick(NAMES[:2] + NAMES[5:]))
            for duns in sorted(set(IDS))
        ],
        receipts=receipts + receipts[::7],
        receipt_files=files,
        invoice_workbooks=[*uploads, upload("reports/é 10.xlsx", b"not a workbook")],
        queue_messages=messages + messages[::5],
        ticket_log=[
            make_row(
                schemas.TICKET_LOG,
                log_id=index,
                ticket_number=pick([*NUMBERS, *map(str, range(50))]),
            )
            for index in rng.sample(range(999), 200)
        ],
        invoice_log=[
            make_row(schemas.INVOICE_LOG, log_id=index)
            for index in rng.sample(range(999), 600)
        ],
        ledger_tickets=[make_row(schemas.LEDGER_TICKETS) for _ in range(200)],
        ledger_invoices=[make_row(schemas.LEDGER_INVOICES) for _ in range(200)],
    )
