import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fieldtally.llm.sharding import (
    fisher_yates_position,
    read_shards,
    shuffle_into_shards,
    write_shards,
)
from fieldtally.session import session_settings
from tests.compare import get_physical_plan, collect_records, values
from tests.llm.checks import assert_all_rows_preserved
from tests.llm.samples import documents, make_edge_case_rows, add_conflicting_columns


@pytest.fixture(scope="module")
def numbered(spark):
    return spark.range(0, 3_001, 1, 3).toDF("doc_id")


def get_ordered_doc_ids(sharded) -> list[int]:
    return [doc_id for *_, doc_id in values(sharded, "shard", "slot", "doc_id")]


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *make_edge_case_rows(),
        *[(7, "copy")] * 200,
        *((index, "text") for index in range(100, 400)),
    ]
    result = collect_records(
        shuffle_into_shards(
            add_conflicting_columns(documents(spark, rows), "shard", "Slot"),
            7,
            bucket_rows=16,
        )
    )
    assert_all_rows_preserved(result, rows)
    sizes = Counter(row["shard"] for row in result)
    assert (
        sorted(sizes) == list(range(7))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    assert {(row["shard"], row["slot"]) for row in result} == {
        (n, slot) for n in sizes for slot in range(sizes[n])
    }
    assert (
        max(Counter(row["shard"] for row in result if row["doc_id"] == 7).values()) < 50
    )


def test_positions_match_sequential_fisher_yates_shuffle(spark):
    index, bucket = col("id").cast("int"), lit(3)
    swap_col = pmod(xxhash64(lit(5), bucket, index), index + 1).alias("draw")
    steps = values(
        spark.range(40).select(
            "id",
            swap_col,
            fisher_yates_position(index, lit(40), bucket, 5).alias("place"),
        )
    )
    items = list(range(40))
    for step, swap_index, _ in steps:
        items[step], items[swap_index] = items[swap_index], items[step]
    assert [items[position] for *_, position in steps] == list(range(40))


def test_order_depends_on_seed_not_partitioning(spark, numbered):
    order = get_ordered_doc_ids(shuffle_into_shards(numbered, 4, bucket_rows=50))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            get_ordered_doc_ids(
                shuffle_into_shards(numbered.repartition(5), 9, bucket_rows=50)
            )
            == order
        )
    assert (
        get_ordered_doc_ids(shuffle_into_shards(numbered, 4, seed=1, bucket_rows=50))
        != order
    )
    assert sum(left < right for left, right in pairwise(order)) == pytest.approx(
        1_500, abs=80
    )
    assert sum(doc_id < 1_500 for doc_id in order[:1_500]) == pytest.approx(750, abs=70)


def test_writes_rows_in_slot_order_with_one_shuffle_and_no_python_udfs(
    numbered, tmp_path
):
    sharded = shuffle_into_shards(numbered, 3, bucket_rows=50)
    plan = get_physical_plan(sharded)
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    write_shards(sharded, str(tmp_path / "shards"))
    for shard, size in enumerate([1_001, 1_000, 1_000]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, size):
    sharded = shuffle_into_shards(
        documents(spark, [(index, "") for index in range(size)]), 8
    )
    write_shards(sharded, str(tmp_path / "shards"))
    assert (
        values(read_shards(spark, str(tmp_path / "shards"), like=sharded), "slot")
        == [0] * size
    )
