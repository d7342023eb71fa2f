"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import math
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from fieldtally.llm.markov import ALPHABET, default_samples, train_randomness_model
from fieldtally.llm.queries import secret_spans
from fieldtally.llm.secrets import redact_secrets, scan_secrets
from tests.compare import get_physical_plan, collect_records, values
from tests.llm.brute_force import find_pattern_secrets, sha256
from tests.llm.checks import assert_all_rows_preserved
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

SAMPLE_SCHEMA = "sample string, is_random boolean"
IDENTIFIERS = [
    "calculateMonthlyInvoiceTotals",
    "SUPPLIER_DISPUTE_WINDOW_DAYS",
    "docs/getting-started/installation",
    "uncharacteristically",
    "ThreadPoolExecutorService",
    "how-to-repair-a-leaking-tap",
    "quarterly_report_20260115",
    "4111111111111111",
    "x" * 40,
    "introduction" + "-" * 40,
]


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(spark, [(seed, prose(seed)) for seed in range(200)])
    return train_randomness_model(default_samples(corpus, max_samples=6_000))


def spans(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["secrets"]]


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "passwd",
        "ſecret",
        "AKIA",
        "A1B2C3D4",
        "0123abcdef01",
        *"=: \"'\n😀é.z",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    boundary_cases = [
        "token:token:abcdefg",
        "token=12345",
        "token=123456",
        "a" * 23,
        "a" * 24,
        "AKIA" + "B" * 15,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *random_texts,
                *boundary_cases,
                "😀 secret: hunter22 " * 700,
                "f" * 200_000,
            ]
        ),
    ]
    result = collect_records(
        scan_secrets(add_conflicting_columns(documents(spark, rows), "secrets"), model)
    )
    assert_all_rows_preserved(result, rows)
    for row in result:
        assert [
            span for span in spans(row) if span[0] != "random"
        ] == find_pattern_secrets(row["text"])
    assert {kind for row in result for kind, *_ in spans(row)} == {
        "assign",
        "access",
        "hex",
        "random",
    }


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        '😀 "Password" : "hunter22"': "assign:3:24",
        "token=12345 passwd=123456": "assign:12:25",
        "secret=" + "a" * 24: "assign:0:31,hex:7:31",
        "0" * 23 + "apikey=AKIA" + "B" * 16: "hex:0:24,assign:23:50,access:30:50",
        None: "",
    }
    documents(spark, enumerate(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = values(
        secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (doc_id, spans_str, sha256(spans_str))
        for doc_id, spans_str in enumerate(expected.values())
    ]


def test_detects_unseen_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        ALPHABET,
        string.ascii_letters,
        string.ascii_uppercase + "234567",
        string.hexdigits.upper(),
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets
        for _ in range(50)
    ]
    texts = [f"é😀 {token} end" for token in (*keys, *IDENTIFIERS)] + [
        prose(seed) for seed in range(500, 550)
    ]
    spans_by_id = {
        row["doc_id"]: spans(row)
        for row in collect_records(
            scan_secrets(documents(spark, enumerate(texts)), model)
        )
    }
    assert sum(
        spans_by_id[index] == [("random", 3, 3 + len(key))]
        for index, key in enumerate(keys)
    ) >= 0.98 * len(keys)
    assert [
        texts[index] for index in range(len(keys), len(texts)) if spans_by_id[index]
    ] == []


def test_overlapping_secrets_are_redacted_once(spark, model):
    key = "9f86d081884c7d659a2feaa0c55ad015"
    texts = [
        f'é token = "{key}" and {key}',
        f"{key}\ufeff😀" * 5_000,
        "clean",
        "",
        None,
    ]
    redacted = redact_secrets(scan_secrets(documents(spark, enumerate(texts)), model))
    expected = [
        'é token = "<SECRET>" and <SECRET>',
        "<SECRET>\ufeff😀" * 5_000,
        "clean",
        "",
        None,
    ]
    assert values(redacted, "doc_id", "text") == list(enumerate(expected))


def test_log_likelihood_ratio_matches_manual_calculation(spark):
    samples = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    log_ratio = train_randomness_model(
        spark.createDataFrame(samples, SAMPLE_SCHEMA)
    ).log_likelihood_ratio
    smoothing = 0.5 * (len(ALPHABET) + 1)
    p_random = (2.5 / (2 + smoothing)) ** 2
    p_non_random = 1.5 * 0.5 / (1 + smoothing) ** 2
    assert spark.range(1).select(log_ratio(lit("ab"))).first()[0] == pytest.approx(
        math.log2(p_random / p_non_random)
    )


def test_scan_handles_empty_input_without_python_udfs_or_shuffle(spark):
    untrained_model = train_randomness_model(spark.createDataFrame([], SAMPLE_SCHEMA))
    scanned = scan_secrets(documents(spark, []), untrained_model)
    assert not any(untrained_model.bits) and collect_records(scanned) == []
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(scanned))
