import json
import random
import sys
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, collate, collect_list, lit, sort_array

from fieldtally.functions import (
    archive_names,
    channels,
    json_text,
    numbers,
    parsing,
    text,
    times,
)
from fieldtally.session import session_settings
from tests.builders import parse_utc
from tests.compare import collect_records


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that a column function maps each input (dict key) to its expected output (dict value)."""

    def check_cases(
        column_func, cases: dict, data_type: str = "string", by_name: bool = False
    ):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        result_col = column_func("value" if by_name else col("value")).alias("result")
        results = [
            row["result"] for row in collect_records(input_df.select(result_col))
        ]
        assert dict(zip(cases, results)) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def test_parse_time(check):
    valid = {
        "2025-01-31": parse_utc("2025-01-31"),
        "2025-03-09 02:30:00": parse_utc("2025-03-09T02:30:00"),
        "2025-01-31T23:30:00-07:00": parse_utc("2025-02-01T06:30:00"),
        "2025-01-31T00:00:00.4999999+05:30": parse_utc("2025-01-30T18:30:00"),
        "2025-12-31T23:59:59.5Z": parse_utc("2026-01-01"),
        "1969-12-31T23:59:58.5": parse_utc("1969-12-31T23:59:59"),
        "1969-12-31T23:59:58.4": parse_utc("1969-12-31T23:59:58"),
        "0001-01-01": parse_utc("0001-01-01"),
    }
    bad_formats = [
        "2025",
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01T10:00",
        "2025-01-01Z",
        "now",
        "",
    ]
    out_of_range = [
        "2025-02-29",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "0000-01-01",
        "9999-12-31T23:59:59.9",
    ]
    check(
        parsing.parse_time,
        valid | dict.fromkeys([*bad_formats, *out_of_range, None]),
        by_name=True,
    )


def test_parse_cell_time_handles_text_and_serial_dates(check):
    text_cases = {
        "05/01/2026": parse_utc("2026-05-01"),
        "05/01/2026 13:14:15": parse_utc("2026-05-01T13:14:15"),
        "2026-05-01T01:00:00+01:00": parse_utc("2026-05-01"),
    }
    text_cases |= dict.fromkeys(["13/01/2026", "5/1/2026", "46143"])
    check(lambda cell: parsing.parse_cell_time(cell, "false"), text_cases, by_name=True)
    serial_cases = {
        "46143": parse_utc("2026-05-01"),
        "46143.9999999": parse_utc("2026-05-02"),
        "0.25": parse_utc("1899-12-30T06:00:00"),
    }
    serial_cases |= dict.fromkeys(["3000000", "1e300", "-1e300", "NaN", "x"])
    check(
        lambda cell: parsing.parse_cell_time(cell, "true"), serial_cases, by_name=True
    )


def test_parse_money(check):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +1.25E3 ": "1250",
        ".5": "0.5",
        "5.": "5",
        "1e-30": "0",
    }
    amounts |= dict.fromkeys(["1e-1000", "0e1000", "-1e-99999999999999999999"], "0") | {
        f"0.{'0' * 999}7e1000": "7"
    }
    invalid = [
        "1,200.50",
        "$5",
        "",
        "NaN",
        "1e400",
        "1e99999999999999",
        "9999999999.995",
        "1 2",
        "1d",
        None,
    ]
    cases = {raw: Decimal(amount) for raw, amount in amounts.items()} | dict.fromkeys(
        invalid
    )
    check(parsing.parse_money, cases, by_name=True)


def test_parse_cell_text_normalizes_only_numeric_cells(check):
    cases = {
        "1200": "1200",
        "1200.0": "1200",
        "1.2E3": "1200",
        "0.0": "0",
        "12.5": "12.5",
    }
    check(lambda cell: parsing.parse_cell_text(cell, "true"), cases, by_name=True)
    check(
        lambda cell: parsing.parse_cell_text(cell, "false"),
        {raw: raw for raw in cases},
        by_name=True,
    )


def test_period_boundaries_use_utc(check):
    last_second = parse_utc("2025-06-30T23:59:59")
    first_second = parse_utc("2025-07-01")
    check(
        times.month_start,
        {last_second: date(2025, 6, 1), first_second: date(2025, 7, 1), None: None},
        "timestamp",
    )
    check(
        times.utc_date,
        {parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31)},
        "timestamp",
    )
    half_year_cases = {
        date(2025, 6, 30): date(2025, 1, 1),
        date(2025, 7, 1): date(2025, 7, 1),
        None: None,
    }
    check(times.half_year_start, half_year_cases, "date")


def test_elapsed_days_truncates_toward_zero(check):
    cases = {
        parse_utc("2025-03-09T01:00"): 0,
        parse_utc("2025-03-09T22:30"): 0,
        parse_utc("2025-03-09T23:00"): 1,
        parse_utc("2025-03-07"): -1,
    }
    check(
        lambda end: times.elapsed_days(lit(parse_utc("2025-03-08T23:00")), end),
        cases,
        "timestamp",
    )


def test_ratio_and_percent_round_half_up(check):
    check(
        lambda count: numbers.ratio(count, lit(20)),
        {1: 0.1, 3: 0.2, 23: 1.2, 0: 0.0, None: None},
        "bigint",
    )
    check(
        lambda total: numbers.percent(lit(1), total),
        {3: 33.3, 16: 6.3, 0: None},
        "bigint",
    )


def test_whitespace_constant_matches_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


def test_strip(check):
    check(text.strip, {"\t a b\xa0\n": "a b", text.WHITE_SPACE: "", None: None})


def test_decode_key(check):
    keys = {
        "a+b%2B%C3%A9": "a b+é",
        "100%+%41%4": "100% A%4",
        "%2541": "%41",
        "%FF": "\N{REPLACEMENT CHARACTER}",
    }
    check(text.decode_key, keys)


def test_match_key_normalizes_only_case_and_accents(check):
    decomposed = "E\N{COMBINING ACUTE ACCENT}"
    check(
        text.match_key,
        {
            "FACTÉ-1": "facte-1",
            decomposed: "e",
            "Ñ\xa0 ": "n\xa0 ",
            "ΟΔΌΣ": "οδοσ",
            None: None,
        },
    )


def test_match_key_agrees_with_unicode_collation_for_latin_letters(spark):
    letters = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
    pairs = map("".join, product("abcdefghijklmnopqrstuvwxyzʼ", repeat=2))
    input_df = spark.createDataFrame(zip([*letters, *pairs, "μ"]), "text string")
    by_key, by_collation = (
        sorted(
            row[1]
            for row in input_df.groupBy(key)
            .agg(sort_array(collect_list("text")))
            .collect()
        )
        for key in (text.match_key("text"), collate("text", "UNICODE_CI_AI"))
    )
    assert by_key == by_collation


@pytest.mark.parametrize(
    ("automated", "expected"),
    [
        (channels.AUTOMATED_TICKET_CHANNELS, {"AUTO"}),
        (channels.AUTOMATED_INVOICE_CHANNELS, {"AUTO", "B2B"}),
        (channels.AUTOMATED_LOG_TICKET_CHANNELS, {"AUTO", "API"}),
        (channels.AUTOMATED_LOG_INVOICE_CHANNELS, {"AUTO", "API", "B2B"}),
    ],
)
def test_classify_channel(check, automated, expected):
    labels = {
        raw: "AUTO" if raw in expected else "Direct Entry"
        for raw in ("AUTO", "API", "B2B", "auto", None)
    }
    check(lambda raw: channels.classify_channel(raw, automated), labels)


def test_json_validation_requires_single_complete_document(check):
    # Synthetic malformed documents.
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    non_objects = ["[{}]", "null", '"{}"', "", None]
    check(
        json_text.is_object,
        {' {"a": [1, {}]}\n': True, "{}": True}
        | dict.fromkeys(malformed + non_objects, False),
    )
    invalid_arrays = [
        "[{}, 1]",
        "[null]",
        '["{}"]',
        "[[]]",
        "[{}",
        "[{}],[]",
        "[{},]",
        "{}",
        "null",
    ]
    check(
        json_text.is_array_of_objects,
        {'[{"a": 1},\n{}]': True} | dict.fromkeys(invalid_arrays, False),
    )


def test_json_validation_matches_strict_parser_on_fuzzed_documents(check):
    # Synthetic malformed documents, some of which try to close an enclosing JSON wrapper.
    injections = [
        '{"duns":"7"}],"x":[1',
        '[{"itemID":"R1"}]],"x":[1',
        "{},{}]}",
        "[{}],[{}]]}",
        '{},"x":1',
    ]
    corpus = [
        '{"a":[1,{"b":null}],"c":"}]\\""}',
        '[{"a":-1.5e3},{"b":[[],{}]}]',
        "{}",
        "[]",
        *injections,
    ]
    rng = random.Random(1)
    spliced = (
        head[: rng.randint(0, len(head))] + tail[rng.randint(0, len(tail)) :]
        for head, tail in product(corpus, repeat=2)
        for _ in range(60)
    )

    def try_parse_json(document: str):
        try:
            return json.loads(document)
        except ValueError:
            return None

    parsed = {document: try_parse_json(document) for document in (*corpus, *spliced)}
    check(
        json_text.is_object,
        {document: type(value) is dict for document, value in parsed.items()},
    )
    cases = {
        document: type(value) is list and set(map(type, value)) <= {dict}
        for document, value in parsed.items()
    }
    check(json_text.is_array_of_objects, cases)


def test_parse_json_preserves_number_formatting(check):
    documents = {
        '{"n": 12345678.90}': "12345678.90",
        '{"a": "1.5 \\" 2.5", "b": -3, "n": -1E+2}': "-1E+2",
        '{"n": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"n": "x 1.50"}': "x 1.50",
    }
    check(lambda document: json_text.parse_json(document, "n string").n, documents)


def test_archive_names(check):
    fetched_at = parse_utc("2025-03-09T02:30:01")
    check(
        lambda duns: archive_names.archive_name(duns, lit(fetched_at)),
        {"007": "007-20250309-023001.json"},
    )
    valid = {
        "a/00-111-2222-20250309-023001.json": "00-111-2222",
        "007-20250309-023001": "007",
    }
    invalid = [
        "a/copy.json",
        "007-20250230-000000.json",
        "-20250309-023001.json",
        "007-20250309-023001/x",
    ]
    check(archive_names.archived_supplier, valid | dict.fromkeys(invalid), by_name=True)
    check(
        archive_names.archived_at,
        dict.fromkeys(valid, fetched_at) | dict.fromkeys(invalid),
        by_name=True,
    )
