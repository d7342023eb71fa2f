from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fieldtally.llm import near_duplicates
from fieldtally.llm.minhash import MinHash
from fieldtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.compare import collect_records, values
from tests.llm import brute_force
from tests.llm.checks import assert_all_rows_preserved, assert_column_values
from tests.llm.samples import (
    documents,
    perturb_text,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{index}" for index in range(start, stop))


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(bands=64, band_rows=4, bits=1)],
    ids=["4 bits", "1 bit"],
)
def test_estimates_are_unbiased_and_threshold_pairs_pass_both_filters(spark, minhash):
    def make_sketch(start: int) -> dict:
        return minhash.sketch(
            pa.array(
                [
                    make_numbered_words(f"p{pair}w", start, start + 74)
                    for pair in range(1_000)
                ]
            )
        )

    base = make_sketch(0)
    similar = make_sketch(10)
    unrelated = make_sketch(100)
    columns = [sketch["signature"] for sketch in (base, similar, unrelated)]
    signatures = spark.createDataFrame(pa.table(columns, list("abc")))
    estimates = signatures.select(
        *(minhash.estimate(col("a"), col(other)).alias(other) for other in "bc")
    )
    at_threshold, at_zero = np.array(values(estimates)).T
    assert (at_threshold.mean(), at_zero.mean()) == pytest.approx((0.75, 0), abs=0.01)
    assert (
        at_threshold.std()
        < 1.1 * (0.75 - minhash.lowest_plausible_estimate()) / minhash.margin
    )
    assert at_threshold.min() >= minhash.lowest_plausible_estimate()
    assert all(
        set(left) & set(right)
        for left, right in zip(base["bands"].to_pylist(), similar["bands"].to_pylist())
    )


def test_groups_match_brute_force_clustering(spark):
    texts = [
        *(perturb_text(prose(1), seed, 1 + seed % 4) for seed in range(60)),
        *(
            perturb_text(perturb_text(prose(2), seed // 3, 3), seed + 100)
            for seed in range(36)
        ),
        *(
            make_numbered_words("chain", start, start + 74)
            for start in range(0, 200, 10)
        ),
        *(
            make_numbered_words("apart", start, start + 74)
            for start in range(0, 55, 11)
        ),
        *["A b", "a\tB\n", "a b c", "É b", "é b", "a a a a a", "a " * 50, "a a a a"],
    ]
    rows = [*make_edge_case_rows(), *enumerate(reversed(texts)), (None, texts[0])]
    docs = add_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "n_shingles", "component"
    )
    result = collect_records(group_near_duplicates(docs, tile_side=4))
    assert_all_rows_preserved(result, rows)
    assert_column_values(
        result,
        brute_force.cluster_near_duplicates(
            [(row["doc_id"], row["text"]) for row in result]
        ),
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    base_text = prose(1, 200)
    docs = documents(
        spark, [(seed, perturb_text(base_text, seed % 1_000)) for seed in range(2_000)]
    )
    assert set(values(group_near_duplicates(docs), "component_id")) == {0}
    assert sum(pair_counts) < 5_000


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (5, prose(1)),
        (3, perturb_text(prose(1), 1)),
        (3, perturb_text(prose(1), 2)),
        (None, prose(1)),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "kept", "component_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_records(deduplicated)) == Counter(
        [3, *(doc_id for doc_id, _ in set(make_edge_case_rows()))]
    )


def test_empty_input(spark):
    assert collect_records(group_near_duplicates(documents(spark, []))) == []
