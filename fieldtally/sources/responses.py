"""Parse raw ticket service responses, flagging failed calls and preserving the raw JSON of successful ones.

A *page* is a chunk of one response's ``receipts`` field, stored as JSON text in ``payload``. For an array, it holds
the elements at ``positions``, either all objects or all non-objects. Any other payload is a single page with no
positions.
"""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from fieldtally.functions.json_text import is_object
from fieldtally.operators.skew import add_group_row_numbers

RECEIPTS_PER_PAGE = 200
RESPONSE_KEY_COLUMNS = ["supplier_duns", "fetched_at", "call_id"]
MAX_ATTEMPTS = 3

_JSON_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def is_failed_call() -> Column:
    """Return whether a call timed out, got an error status, or has a body that is not one complete JSON object."""
    status = col("status_code")
    return status.isNull() | status.between(400, 599) | ~is_object(col("body"))


def parse_calls(calls: DataFrame) -> DataFrame:
    """Split calls into pages with their ``request_id`` and a ``failed`` flag, in one pass over the bodies.

    A failed call produces a single empty page.
    """
    responses = calls.withColumn("body", when(~is_failed_call(), col("body")))
    flagged = responses.withColumns(
        {"failed": col("body").isNull(), "body": coalesce("body", lit("{}"))}
    )
    return paginate_responses(flagged, keep=["request_id", "failed"])


def classify_calls(pages: DataFrame) -> DataFrame:
    """Return one row per call, without the body, with its ``attempt`` number and ``failed`` and ``is_dead`` flags.

    ``is_dead`` marks a request's third attempt if all three failed. ``pages`` is the output of ``parse_calls``.
    It is read more than once, so stage it first.
    """
    is_first_page = zeroifnull(get("positions", 0)) == 0
    calls = pages.filter(is_first_page).select(
        "request_id", *RESPONSE_KEY_COLUMNS, "failed"
    )
    numbered = add_group_row_numbers(calls, ["request_id"], ["fetched_at", "call_id"])
    attempt = col("position")
    retry_window = Window.partitionBy("request_id", floor((attempt - 1) / MAX_ATTEMPTS))
    retries_exhausted = (attempt == MAX_ATTEMPTS) & bool_and("failed").over(
        retry_window
    )
    return numbered.select(
        *calls.columns,
        attempt.cast("int").alias("attempt"),
        retries_exhausted.alias("is_dead"),
    )


def paginate_responses(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split responses into pages, passing through the ``keep`` columns. Each ``body`` must be a JSON object.

    A missing ``receipts`` field is treated as null.
    """
    call_columns = [*RESPONSE_KEY_COLUMNS, *keep]
    split_udf = arrow_udf(
        _split_bodies, "struct<whole: string, elements: array<string>>"
    )
    parts = responses.select(*call_columns, split_udf("body").alias("parts")).select(
        *call_columns, "parts.*"
    )

    def build_pages_at(offset: Column) -> Column:
        entries = transform(
            F.slice("elements", offset + 1, RECEIPTS_PER_PAGE),
            lambda text, index: struct(
                (offset + index).alias("position"), text.alias("text")
            ),
        )
        objects = F.filter(entries, lambda entry: entry.text.startswith("{"))
        non_objects = F.filter(entries, lambda entry: ~entry.text.startswith("{"))
        return transform(
            F.filter(F.array(objects, non_objects), lambda group: size(group) > 0),
            _build_page,
        )

    pages = flatten(
        transform(
            sequence(lit(0), size("elements") - 1, lit(RECEIPTS_PER_PAGE)),
            build_pages_at,
        )
    )
    single_page = F.array(
        struct(
            F.array().cast("array<int>").alias("positions"),
            col("whole").alias("payload"),
        )
    )
    return parts.select(
        *call_columns, inline(when(col("whole").isNull(), pages).otherwise(single_page))
    )


def paginate_receipts(
    receipts: DataFrame, empty_responses: DataFrame | None = None
) -> DataFrame:
    """Serialize receipt rows into pages, adding an empty page for each empty response."""
    key_columns = ["supplier_duns", "fetched_at"]
    entry = struct(col("item_pos").alias("position"), to_json("receipt").alias("text"))
    entries = receipts.select(*key_columns, entry.alias("entry"))
    if empty_responses is not None:
        entries = entries.unionByName(empty_responses, allowMissingColumns=True)
    pages = entries.groupBy(
        *key_columns, floor(col("entry.position") / RECEIPTS_PER_PAGE)
    ).agg(_build_page(sort_array(collect_set("entry"))).alias("page"))
    return pages.select(*key_columns, lit(None).cast("long").alias("call_id"), "page.*")


def has_receipts() -> Column:
    return col("payload").startswith("[{")


def is_malformed() -> Column:
    """Return whether a page's ``receipts`` payload is neither null nor an array."""
    return (col("payload") != "null") & ~col("payload").startswith("[")


def extract_rejected_elements(pages: DataFrame) -> DataFrame:
    """Return the ``item_pos`` and raw ``element`` of every non-object value in a receipts array.

    A malformed payload is rejected as a single element with a null ``item_pos``.
    """
    split_udf = arrow_udf(_split_arrays, "array<string>")
    # Spark evaluates a Python UDF for every row, even in a branch that is not taken.
    json_array = when(is_malformed(), "[]").otherwise(col("payload"))
    elements = when(is_malformed(), F.array("payload")).otherwise(split_udf(json_array))
    has_non_objects = (size("positions") > 0) & ~has_receipts()
    rejected = pages.filter(is_malformed() | has_non_objects).withColumn(
        "elements", elements
    )
    return rejected.select(
        *RESPONSE_KEY_COLUMNS,
        inline(arrays_zip("positions", "elements")).alias("item_pos", "element"),
    )


def _build_page(entries: Column) -> Column:
    payload = concat(lit("["), array_join(entries.text, ","), lit("]"))
    return struct(entries.position.alias("positions"), payload.alias("payload"))


def _split_bodies(bodies: pa.Array) -> pa.Array:
    """Split each body's ``receipts`` into raw elements, or return it unsplit if it is empty or not an array."""

    def split_body(body: str) -> dict:
        keys_and_values = list(_iter_raw_json_values(body.strip()))
        payload = dict(
            zip(map(json.loads, keys_and_values[0::2]), keys_and_values[1::2])
        ).get("receipts", "null")
        if not payload.startswith("["):
            return {"whole": payload}
        return (
            {"elements": elements}
            if (elements := list(_iter_raw_json_values(payload)))
            else {"whole": "[]"}
        )

    result_type = pa.struct({"whole": pa.string(), "elements": pa.list_(pa.string())})
    return pa.array((split_body(body.as_py()) for body in bodies), result_type)


def _split_arrays(arrays: pa.Array) -> pa.Array:
    return pa.array(
        (list(_iter_raw_json_values(array.as_py())) for array in arrays),
        pa.list_(pa.string()),
    )


def _iter_raw_json_values(json_text: str) -> Iterator[str]:
    """Yield the raw text of each element of a valid JSON array, or the alternating keys and values of an object.

    Spark's JSON functions do not preserve raw text: they reformat numbers and strip quotes from strings.
    """
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, object_pairs_hook=len)
    start = _JSON_SEPARATOR_PATTERN.match(json_text, 1).end()
    while start < len(json_text) - 1:
        _, end = decoder.raw_decode(json_text, start)
        yield json_text[start:end]
        start = _JSON_SEPARATOR_PATTERN.match(json_text, end).end()
