"""Compare the corpus queries with pure-Python reference implementations on a complete dataset."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldtally.llm import queries
from fieldtally.llm.corpus import RANKS_FILE, TOKENIZER_FILE, tokenizer_path
from tests.compare import collect_records, read_table_records
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.checks import assert_column_values


@pytest.fixture(scope="module")
def texts(small_data_dir) -> list[str]:
    documents = sorted(
        read_table_records(small_data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    return [row["text"] or "" for row in documents]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_data_dir) -> dict:
    """Run the selected tests' queries concurrently. Each test must be named ``test_<query name>``."""

    def run_query(test_name: str) -> list[dict]:
        query = getattr(queries, test_name.removeprefix("test_"))
        return sorted(
            collect_records(query(spark.newSession(), small_data_dir)),
            key=lambda row: row["doc_id"],
        )

    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            test_name: pool.submit(run_query, test_name) for test_name in test_names
        }


@pytest.fixture
def result(request, outcomes) -> list[dict]:
    return outcomes[request.node.name].result()


def join_with_commas(items) -> str:
    return ",".join(map(str, items))


def test_bpe_round_trip(result, texts):
    encoded = brute_force.make_tiktoken_encoding(
        tokenizer_path(RANKS_FILE)
    ).encode_ordinary_batch(texts)
    assert_column_values(
        result,
        [
            {"n_tokens": len(ids), "ids_sha256": sha256(join_with_commas(ids))}
            for ids in encoded
        ],
    )
    assert_column_values(result, [{"decoded_sha256": sha256(text)} for text in texts])


def test_secret_spans(result, texts):
    def summarize_spans(spans: list[tuple]) -> dict:
        kind_counts = Counter(kind for kind, *_ in spans)
        digest = sha256(join_with_commas(":".join(map(str, span)) for span in spans))
        return {"base_sha256": digest} | {
            f"n_{kind}": kind_counts[kind] for kind in ("assign", "access", "hex")
        }

    assert_column_values(
        result,
        [
            summarize_spans(brute_force.find_pattern_secrets(text, whole_matches=True))
            for text in texts
        ],
    )
    assert all(
        sha256(row["spans"]) == row["base_sha256"]
        for row in result
        if not row["n_random"]
    )


def test_shuffled_shards(result, texts):
    assert_column_values(
        result,
        [
            {"size": len(data) + 1, "text_crc32": zlib.crc32(data)}
            for data in map(str.encode, texts)
        ],
    )
    sizes = Counter(row["shard"] for row in result)
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert {(row["shard"], row["slot"]) for row in result} == {
        (n, slot) for n in sizes for slot in range(sizes[n])
    }


def test_benchmark_contamination(result, texts, small_data_dir):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_records(small_data_dir, "benchmark")
    ]
    expected = [
        {
            "n_words": reference["n_words"],
            "n_hit": reference["n_hit"],
            "n_items": len(reference["item_ids"]),
            "items_sha256": sha256(
                join_with_commas(sorted(map(str, reference["item_ids"])))
            ),
            "contaminated": reference["n_hit"] > 0,
        }
        for reference in brute_force.compute_contamination(texts, items)
    ]
    assert_column_values(result, expected)


def test_repeats_removed(result, texts):
    expected = [
        {
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(reference["kept_bytes"]),
            "n_spans": len(reference["repeat_spans"]),
            "kept_sha256": sha256(reference["kept_bytes"]),
        }
        for text, reference in zip(texts, brute_force.find_repeated_spans(texts, 400))
    ]
    assert_column_values(result, expected)


def test_stored_token_ids(result, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        {"start": offset, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)}
        for offset, ids in zip(offsets, encoded)
    ]
    assert_column_values(result, expected)


def test_quality_rule_verdicts(result, texts, small_data_dir):
    assert_column_values(result, list(map(brute_force.rule_counts, texts)))
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_records(small_data_dir, "labels")
        if row["quality"] == 1
    }
    assert (
        np.mean(
            [
                row["kept"]
                for row in result
                if row["doc_id"] in high_quality_ids and not row["base_failed"]
            ]
        )
        >= 0.95
    )
    assert any(not row["kept"] and not row["base_failed"] for row in result)


def test_quality_scores(result, small_data_dir):
    assert_column_values(
        result,
        [
            {"held_out": zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0}
            for row in result
        ],
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(small_data_dir, "labels")
    }
    held_out = [row for row in result if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.9
    )


def test_near_duplicate_groups(result, texts):
    rows = [(row["doc_id"], text) for row, text in zip(result, texts)]
    assert_column_values(result, brute_force.cluster_near_duplicates(rows))
