"""Fetch receipts from the remote ticket service within Spark tasks."""

import http.client
import json
import ssl
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, date, datetime
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, IntegerType

from fieldtally.schemas import RECEIPT, RECEIPTS, TEXT, TIME, record
from fieldtally.scratch import stage
from fieldtally.sinks.archive import parse_pages
from fieldtally.sources.receipt_files import filter_receipt_rows
from fieldtally.sources.responses import MAX_ATTEMPTS, paginate_responses
from fieldtally.sources.ticket_service import REQUEST_COLUMNS, Responses

# Takes a supplier id, a start date and an optional end date; returns the response body or raises.
Transport = Callable[[str, date, date | None], str]

# In the service's $select, two receipt fields have different names and two others are not selectable.
_SELECT_FIELD_NAMES = {
    "afe": "afeNumber",
    "costCenter": "costCenterNumber",
    "major": None,
    "minor": None,
}

_CALL_SCHEMA = record(
    duns=TEXT,
    start_date=DateType(),
    end_date=DateType(),
    fetched_at=TIME,
    attempts=IntegerType(),
    body=TEXT,
    error_text=TEXT,
)


@dataclass(frozen=True)
class HttpsTransport:
    """Calls the service over mutual TLS. The certificate and key files must be readable on every executor."""

    url: str
    certificate_file: str
    key_file: str
    connect_seconds: float = 20
    read_seconds: float = 300

    def __call__(self, duns: str, start: date, end: date | None) -> str:
        ssl_context = ssl.create_default_context()
        ssl_context.load_cert_chain(self.certificate_file, self.key_file)
        url = urlsplit(self.url)
        connection = http.client.HTTPSConnection(
            url.netloc, timeout=self.connect_seconds, context=ssl_context
        )
        with closing(connection):
            connection.connect()
            connection.sock.settimeout(self.read_seconds)
            target = f"{url.path or '/'}?{build_query_string(duns, start, end)}"
            connection.request("GET", target, headers={"Accept": "application/json"})
            response = connection.getresponse()
            if response.status != http.client.OK:
                raise OSError(
                    f"the service answered {response.status} {response.reason}"
                )
            return response.read().decode()


def build_query_string(duns: str, start: date, end: date | None) -> str:
    """Build the query string that filters receipts by supplier and last action date."""
    criteria = {
        "partyDUNS": duns,
        "dateCriteria": "lastActionDatetime",
        "searchDateFrom": start,
        "searchDateTo": end,
    }
    conditions = [
        f"{name} eq {value}" for name, value in criteria.items() if value is not None
    ]
    fields = filter(
        None, (_SELECT_FIELD_NAMES.get(name, name) for name in RECEIPT.names)
    )
    return urlencode({"$filter": " and ".join(conditions), "$select": ",".join(fields)})


@dataclass(frozen=True)
class LiveService:
    """Sends at most ``concurrency`` requests at a time, trying each up to ``max_attempts`` times with backoff."""

    transport: Transport
    concurrency: int = 5
    max_attempts: int = MAX_ATTEMPTS
    first_pause_seconds: float = 2.0

    def fetch(self, requests: DataFrame) -> Responses:
        """Execute the requests and parse receipts from the same raw pages that are archived."""
        calls = self.call(requests)
        succeeded = calls.where(col("error_text").isNull()).withColumnRenamed(
            "duns", "supplier_duns"
        )
        pages = stage(
            paginate_responses(succeeded.withColumn("call_id", lit(None).cast("long")))
        )
        failed = calls.where(col("error_text").isNotNull()).select(
            *REQUEST_COLUMNS, "error_text"
        )
        return Responses(
            filter_receipt_rows(parse_pages(pages)).select(*RECEIPTS.columns),
            pages,
            failed,
        )

    def call(self, requests: DataFrame) -> DataFrame:
        """Execute each distinct request, returning its ``attempts`` and either a ``body`` or an ``error_text``.

        Responses are materialized immediately so that downstream steps and retries do not call the service again.
        """
        partitioned_requests = (
            requests.select(*REQUEST_COLUMNS).distinct().repartition(self.concurrency)
        )
        return stage(partitioned_requests.mapInArrow(self._call_each, _CALL_SCHEMA))

    def _call_each(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_CALL_SCHEMA)
        for batch in batches:
            for request in batch.to_pylist():
                row = (
                    request | self._attempt(request) | {"fetched_at": datetime.now(UTC)}
                )
                yield pa.RecordBatch.from_pylist([row], schema)

    def _attempt(self, request: dict) -> dict:
        for attempt in range(1, self.max_attempts + 1):
            try:
                body = self.transport(*(request[name] for name in REQUEST_COLUMNS))
                _validate_json_object(body)
                return {"attempts": attempt, "body": body}
            except Exception as error:
                if attempt == self.max_attempts:
                    return {"attempts": attempt, "error_text": repr(error)}
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        raise ValueError("max_attempts must be at least 1.")


def _validate_json_object(body: str) -> None:
    """Require a complete JSON object, so a truncated response fails the call. Field parsing is left to Spark."""
    if json.loads(body, object_pairs_hook=lambda _: {}, parse_constant=int) != {}:
        raise ValueError("the response is not a JSON object")
