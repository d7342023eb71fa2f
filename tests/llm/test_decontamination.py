import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from fieldtally.llm.fm_index import FmIndex
from tests.compare import get_physical_plan, collect_records, values
from tests.llm import brute_force
from tests.llm.checks import assert_all_rows_preserved, assert_column_values
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


@settings(max_examples=150, deadline=None)
@given(
    text=st.lists(st.integers(1, 4), min_size=1, max_size=150),
    sample_rate=st.integers(1, 9),
    data=st.data(),
)
def test_fm_index_locates_every_occurrence(text, sample_rate, data):
    phrase = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=4))
    index = FmIndex(np.array(text), sample_rate)
    length = np.array([len(phrase)])
    (first_row,), (count,) = index.search(np.array(phrase), length, length)
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(first_row + np.arange(count))) == expected


@pytest.mark.parametrize("shard_bytes", [300, 1 << 21])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(4)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [(index, make_text(rng.randint(7, 13))) for index in range(30)]
    items += [
        (30, None),
        (31, "?!"),
        (None, "ONE"),
        (32, "É 😀"),
        (33, prose(9005, 30_000)[-300:]),
        items[0],
        (2, "x"),
    ]
    rows = [
        *make_edge_case_rows(),
        *((index, make_text(rng.randrange(40))) for index in range(150)),
        (200, "é 😀 É, 😀!"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "n_hit", "item_ids")
    result = collect_records(
        find_contamination(
            docs,
            spark.createDataFrame(items, ITEM_SCHEMA).coalesce(3),
            shard_bytes=shard_bytes,
        )
    )
    assert_all_rows_preserved(result, rows)
    assert_column_values(
        result,
        brute_force.compute_contamination([row["text"] for row in result], items),
    )
    assert 50 < sum(row["n_hit"] > 0 for row in result) < 150


def test_removes_spans_or_drops_documents_without_cross_document_matches(spark):
    docs = documents(
        spark, enumerate(["é: Red fox, runs far; red fox!", "so red", "fox den", None])
    ).coalesce(1)
    benchmark = spark.createDataFrame(
        [("q1", "red fox"), ("q2", "fox runs")], ["item_id", "text"]
    )
    annotated = find_contamination(docs, benchmark)
    assert values(remove_contaminated_spans(annotated), "text") == [
        None,
        "fox den",
        "so red",
        "é:  far; !",
    ]
    assert values(drop_contaminated(annotated), "doc_id") == [1, 2, 3]
    assert "Exchange" not in get_physical_plan(annotated)


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark = spark.createDataFrame([(1, "word")], ITEM_SCHEMA)
    assert collect_records(find_contamination(documents(spark, []), benchmark)) == []
    result = find_contamination(documents(spark, [(1, "word")]), benchmark.limit(0))
    assert values(result, "n_words", "n_hit") == [(1, 0)]
