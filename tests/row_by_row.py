"""Slow, row-by-row reference implementations of the workbook and upsert rules that SQL cannot express."""

import io
import json
import re
import zipfile
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from urllib.parse import unquote_plus
from xml.etree import ElementTree

from fieldtally.schemas import INVOICES
from tests.compare import read_table_records

INVOICE_UPDATE_COLUMNS = (
    "invoice_date",
    "status",
    "status_date",
    "current_owner",
    "amount",
    "submission_type",
    "ingested_at",
)


def upsert_rows(
    target_rows: list[dict],
    source_rows: list[dict],
    key_columns,
    version_column,
    update_columns,
    ties_overwrite,
) -> list[dict]:
    rows_by_key = {
        tuple(row[name] for name in key_columns): dict(row) for row in target_rows
    }
    for row in source_rows:
        target_row = rows_by_key.setdefault(
            tuple(row[name] for name in key_columns), dict(row)
        )
        new = row[version_column]
        old = target_row[version_column]
        if (
            new is not None
            and old is not None
            and (new > old or (ties_overwrite and new == old))
        ):
            target_row.update({name: row[name] for name in update_columns})
    return list(rows_by_key.values())


def load_invoices(data_dir: str, file_keys=None, parties=None) -> list[dict]:
    source_rows = [
        {name: row[name] for name in INVOICES.data_columns}
        for row in read_invoice_rows(data_dir, parties)
        if not find_violations(row)
        and (file_keys is None or row["file_key"] in file_keys)
    ]
    target_rows = [
        {name: row[name] for name in INVOICES.data_columns}
        for row in read_table_records(data_dir, "invoices")
    ]
    return upsert_rows(
        target_rows,
        source_rows,
        INVOICES.key,
        "status_date",
        INVOICE_UPDATE_COLUMNS,
        ties_overwrite=True,
    )


def read_upload_event_keys(data_dir: str) -> set[str]:
    keys = set()
    for message in read_table_records(data_dir, "queue_messages"):
        try:
            event = json.loads(message["body"])["Records"][0]["s3"]
        except (TypeError, ValueError, LookupError):
            continue
        if (
            message["queue_name"] == "upload"
            and event["bucket"]["name"]
            and event["object"]["key"]
        ):
            keys.add(unquote_plus(event["object"]["key"]))
    return keys


def find_violations(row: dict) -> list[dict]:
    missing = [(name, "missing", None) for name in INVOICES.key if row[name] is None]
    too_long = [
        (name, "too_long", len(row[name]))
        for name, width in INVOICES.widths.items()
        if len(row[name] or "") > width
    ]
    location = {"file_key": row["file_key"], "row_no": row["row_no"]}
    return [
        location | dict(zip(("column_name", "rule", "actual_length"), violation))
        for violation in missing + too_long
    ]


def read_invoice_rows(
    data_dir: str, parties=None, raw_channel: bool = False
) -> list[dict]:
    """Return the cleaned rows of all workbooks in arrival order."""
    parties = sorted(
        parties or read_table_records(data_dir, "parties"),
        key=lambda party: party["duns"],
    )
    duns_by_name = {party["name"]: party["duns"] for party in parties}
    files = read_table_records(data_dir, "invoice_workbooks")
    cleaned_rows = []
    for file in sorted(files, key=lambda file: (file["uploaded_at"], file["file_key"])):
        for row in read_workbook(file)[1]:
            if not (row["buyer"] or "").strip():
                row["buyer"] = "UNKNOWN_BUYER"
            if not raw_channel:
                row["submission_type"] = (
                    "AUTO"
                    if row["submission_type"] in ("B2B", "AUTO")
                    else "Direct Entry"
                )
            row["supplier_duns"], row["buyer_duns"] = duns_by_name.get(
                row["supplier"]
            ), duns_by_name.get(row["buyer"].strip())
            cleaned_rows.append(row | {"ingested_at": file["uploaded_at"]})
    return cleaned_rows


def read_workbook(file: dict) -> tuple[str, list[dict]]:
    """Parse a workbook and return its load status and rows."""
    try:
        sheets = _read_sheets(zipfile.ZipFile(io.BytesIO(file["content"])))
    except zipfile.BadZipFile:
        return "unreadable", []
    if "Results" not in sheets or "Search Criteria" not in sheets:
        return "missing_sheet", []
    results = sheets["Results"]
    criteria = sheets["Search Criteria"]
    if max(results, default=1) == 1 or max(criteria, default=1) == 1:
        return "empty", []
    supplier = criteria.get(2, {}).get("A", "").strip()
    if not supplier:
        return "blank_supplier", []
    column_by_header = {
        header: column for column, header in reversed(results.pop(1, {}).items())
    }
    if "Buyer" not in column_by_header or "Submission Type" not in column_by_header:
        return "missing_column", []
    column_specs = {
        "invoice_number": ("Invoice #", _text),
        "invoice_date": ("Invoice Date", _parse_timestamp),
        "status": ("Status", _text),
        "status_date": ("Status Date", _parse_timestamp),
        "submission_type": ("Submission Type", _text),
        "current_owner": ("Current Owner", _text),
        "amount": ("Amount", _parse_amount),
        "buyer": ("Buyer", _text),
        "invoice_type": ("Type", _text),
    }
    return "loaded", [
        {"file_key": file["file_key"], "row_no": row_no, "supplier": supplier}
        | {
            name: convert(cells.get(column_by_header.get(header)))
            for name, (header, convert) in column_specs.items()
        }
        for row_no, cells in sorted(results.items())
    ]


def _read_sheets(
    archive: zipfile.ZipFile,
) -> dict[str, dict[int, dict[str, str | float]]]:
    def find_elements(part: str, tag: str):
        return ElementTree.fromstring(archive.read(part)).findall(f".//{{*}}{tag}")

    targets = {
        rel.get("Id"): rel.get("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    string_parts = [
        name for name in archive.namelist() if name.lower().endswith("strings.xml")
    ]
    shared_strings = [
        "".join(item.itertext())
        for part in string_parts
        for item in find_elements(part, "si")
    ]
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.get("name")] = {}
        (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
        for cell in find_elements(f"xl/{targets[rel_id]}", "c"):
            text = "".join(cell.itertext())
            value = (
                shared_strings[int(text)]
                if cell.get("t") == "s"
                else text if cell.get("t") else float(text)
            )
            column, row_no = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
            if value != "":
                rows.setdefault(int(row_no), {})[column] = value
    return sheets


def _text(value):
    return str(int(value)) if isinstance(value, float) else value


def _parse_timestamp(value):
    if isinstance(value, float):
        return datetime(1899, 12, 30, tzinfo=UTC) + timedelta(
            seconds=round(value * 86_400)
        )
    for date_format in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%m/%d/%Y",
        "%m/%d/%Y %H:%M:%S",
    ):
        try:
            return datetime.strptime(value or "", date_format).replace(tzinfo=UTC)
        except ValueError:
            continue
    return None


def _parse_amount(value):
    try:
        amount = Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return amount if abs(amount) < 10**10 else None
