"""Tests for query plans and for the code paths taken by large or skewed data, forced on small inputs."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    input_file_name,
    lead,
    lit,
    octet_length,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from fieldtally import catalog
from fieldtally.audits.duplicates import find_true_duplicates
from fieldtally.operators import components, narrowing, skew
from fieldtally.operators.constraints import accepted
from fieldtally.operators.ids import with_surrogate_ids
from fieldtally.operators.similar_names import find_fuzzy_matches
from fieldtally.operators.skew import lookup, add_group_row_numbers
from fieldtally.operators.tickets import validate_receipts
from fieldtally.operators.upsert import TICKET_UPSERT, compute_upsert_changes
from fieldtally.plans import reporting, ticket_load
from fieldtally.plans.ticket_load import merge_receipts
from fieldtally.schemas import INVOICE_LINKS, RECEIPT_ARRIVAL_ORDER, RECEIPTS, TICKETS
from fieldtally.scratch import stage, staged
from fieldtally.session import session_settings
from fieldtally.sinks import layout
from fieldtally.sinks.store import Store, Table
from fieldtally.sources.tables import read_table
from tests.builders import RUN_TIME, make_dataframe, receipt, response
from tests.compare import assert_same_rows, get_physical_plan, run_sql, values

QUERIES = catalog.discover_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if re.search("reports|audits", query.__module__)
]

MANY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_plan_ancestors(plan: str, marker: str) -> str:
    """Return the plan lines on the path from the node containing ``marker`` up to the root."""
    ancestors, depth = [], math.inf
    for line in reversed(plan[: plan.index(marker)].splitlines()):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            ancestors, depth = [*ancestors, line], indent
    return "\n".join(ancestors)


@pytest.mark.parametrize("hot_rows", [0, 100, 10_000])
def test_group_row_numbers_match_window_functions(spark, hot_rows):
    df = spark.range(3_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 200) END AS key",
        "nullif(id * 7 % 5, 0) AS time",
    )
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.withColumns(
        {
            "position": row_number().over(ordered_window),
            "group_size": F.count("*").over(Window.partitionBy("key")),
            "next_time": lead("time").over(ordered_window),
            "next_id": lead("id").over(ordered_window),
        }
    )
    assert_same_rows(
        add_group_row_numbers(
            df, ["key"], ["time", "id"], ["time", "id"], hot_rows=hot_rows
        ),
        expected_df,
    )


def test_row_numbering_distributes_hot_key_across_tasks(spark):
    df = spark.range(8_000).withColumn("key", lit("hot"))
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = add_group_row_numbers(df, ["key"], ["id"], hot_rows=100)
        task_positions = values(
            numbered_df.withColumn("task", spark_partition_id()), "task", "position"
        )
    assert len({task for task, _ in task_positions}) >= 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations(spark, how):
    key_expr = "if(id % 3 = 0, 'hot', string(id)) AS key"
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        key_expr, "md5(string(id)) AS text"
    )
    lookup_df = (
        spark.range(20_000).groupBy(col("id").cast("string").alias("key")).count()
    )
    low_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, MANY_PARTITIONS_CONF | low_threshold_conf):
        result_df = (
            lookup(skewed_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.max(struct("*")))
        )
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.fixture
def executed_plans(monkeypatch) -> dict[str, list]:
    """Capture the DataFrame of each table write and stored-link comparison, executing it one extra time."""
    captured_dfs = defaultdict(list)
    original_add = Table._add

    def capture_and_add(table, df, kind):
        df.collect()
        captured_dfs[table.spec.name].append(df)
        return original_add(table, df, kind)

    def capture_and_stage(df):
        if "outcome" in df.columns:
            df.collect()
            captured_dfs["compared_links"].append(df)
        return staged(df)

    monkeypatch.setattr(Table, "_add", capture_and_add)
    monkeypatch.setattr(ticket_load, "staged", capture_and_stage)
    return captured_dfs


def test_loads_and_reads_do_not_shuffle_bucketed_snapshots(
    spark, awkward_dir, tmp_path, executed_plans
):
    store = Store(spark, str(tmp_path / "it's a store"))
    initial_tables = spark.catalog.listTables()
    for spec in (TICKETS, INVOICE_LINKS):
        store.table(spec).replace(read_table(spark, awkward_dir, spec))
    with session_settings(spark, MANY_PARTITIONS_CONF):
        merge_receipts(store, read_table(spark, awkward_dir, RECEIPTS), RUN_TIME)
        loaded_df = store.tickets.read()
        assert "Exchange" not in get_plan_ancestors(
            get_physical_plan(loaded_df), "Bucketed: true"
        )
        single_row_batch = response(receipt("R1", "2030-01-01", invoiceNumber="Z"))
        merge_receipts(
            store, make_dataframe(spark, RECEIPTS, single_row_batch), RUN_TIME
        )
    for plan_name in ("tickets", "compared_links"):
        plan = get_physical_plan(executed_plans[plan_name][-1]).partition(
            "== Initial Plan =="
        )[2]
        before_semi_join, semi_join, _ = get_plan_ancestors(
            plan, "Bucketed: true"
        ).partition("LeftSemi")
        assert (
            semi_join
            and "Exchange" not in before_semi_join
            and plan.count("Bucketed: true") == 1
        )
    assert "Bucketed: true" not in get_physical_plan(
        executed_plans["invoice_links"][-1]
    )
    assert_same_rows(
        loaded_df, run_sql(awkward_dir, catalog.load_reference_sql("ticket_ingest"))
    )
    assert spark.catalog.listTables() == initial_tables


def test_second_small_load_shuffles_only_matching_rows_of_adopted_tables(
    spark, data_dir, tmp_path, executed_plans
):
    store = Store.adopt(spark, str(tmp_path), data_dir)
    keys = values(store.invoice_links.read().select("receipt_id").distinct())[::700]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        for year in (2030, 2031):
            rows = response(
                *(
                    receipt(key, f"{year}-01-01", invoiceNumber=str(year))
                    for key in keys
                )
            )
            merge_receipts(store, make_dataframe(spark, RECEIPTS, rows), RUN_TIME)
    for plan_name in ("tickets", "compared_links"):
        plan = spark._jvm.PythonSQLUtils.explainString(
            executed_plans[plan_name][-1]._jdf.queryExecution(), "formatted"
        )
        shuffle_row_counts = [
            float(count)
            for count in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
        ]
        assert 0 < max(shuffle_row_counts) < 10 * len(keys) < 100
        assert f"GreaterThanOrEqual(receipt_id,{keys[1]})" in plan
    link_ids = values(store.invoice_links.read(), "id")
    assert len(set(link_ids)) == len(link_ids)


def test_highly_compressible_rows_are_split_across_buckets(spark, store, monkeypatch):
    monkeypatch.setattr(layout, "BYTES_PER_BUCKET", 1 << 20)
    store.tickets.replace(
        spark.range(6_000).selectExpr(
            "string(id) AS receipt_id", "repeat('x', 1000) AS href"
        )
    )
    per_file_df = (
        store.tickets.read()
        .groupBy(input_file_name())
        .agg(F.sum(octet_length("href")).alias("size"))
    )
    sizes = values(per_file_df, "size")
    assert sum(sizes) == 6_000_000 and max(sizes) <= layout.BYTES_PER_BUCKET


@pytest.mark.parametrize("count", [0, 1, 32, 33, 34, 3_000])
@pytest.mark.parametrize("underestimated", [False, True])
def test_key_filter_covers_all_keys_within_range_limit(
    spark, monkeypatch, count, underestimated
):
    if underestimated:
        monkeypatch.setattr(narrowing, "_prefix_length", lambda keys_df: 64)
    df = spark.range(6_000).selectExpr(
        "if(id = 0, '', concat(if(id % 5 = 0, '😀', ''), id * 7919)) AS key", "id"
    )
    keys_df = df.filter(col("id") < count).select("key")
    assert len(narrowing._covering_ranges(keys_df)) <= narrowing.MAX_KEY_RANGES
    assert values(narrowing.build_key_filter(keys_df)(df), "id") == list(range(count))


def test_scorecard_update_reads_only_changed_month_partition(
    spark, store, small_data_dir
):
    store.tickets.replace(read_table(spark, small_data_dir, TICKETS))
    reporting.publish_scorecard(store)
    feb_df = store.tickets.read_months([date(2026, 2, 1)])
    changed_df = store.tickets.upsert(
        feb_df.orderBy("receipt_id").limit(1).withColumn("total_amount", lit(12_345))
    )
    for file in Path(store.tickets.folder).glob("*/stored_month=*/*.parquet"):
        if "2026-02-01" not in file.parent.name:
            # Corrupt the other partitions so that any attempt to read them fails.
            file.write_bytes(bytes(file.stat().st_size))
    assert values(reporting.update_scorecard(store, changed_df), "month", "change") == [
        (date(2026, 2, 1), "update")
    ]


def test_ticket_upsert_prunes_overwritten_columns_from_scan(spark, small_data_dir):
    batch_df = stage(
        accepted(validate_receipts(read_table(spark, small_data_dir, RECEIPTS)))
    )
    stored_df = read_table(spark, small_data_dir, TICKETS)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            compute_upsert_changes(
                stored_df, batch_df, TICKET_UPSERT, RECEIPT_ARRIVAL_ORDER, RUN_TIME
            )
        )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"tickets\.parquet.*ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        *TICKETS.key,
        *TICKET_UPSERT.fixed,
        TICKET_UPSERT.version,
        "created_at",
    }


def test_single_row_group_file_is_repartitioned_despite_input_splits(spark, tmp_path):
    spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id))").write.parquet(
        str(tmp_path / "rows")
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        df = skew.repartition_small_scan(spark.read.parquet(str(tmp_path / "rows")))
        assert (
            df.select(spark_partition_id()).distinct().count()
            == spark.sparkContext.defaultParallelism
        )


def test_salted_sort_distributes_duplicate_rows_across_tasks(spark):
    df = spark.range(0, 9_000, 1, 30).selectExpr("if(id % 3 = 0, id, 4500) AS arrival")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        ids_df = with_surrogate_ids(
            skew.sort_with_salt(df, ["arrival"]), "id", spark.range(0)
        )
        _, arrivals, tasks = zip(
            *values(
                ids_df.withColumn("task", spark_partition_id()), "id", "arrival", "task"
            )
        )
    assert list(arrivals) == values(df)
    assert max(Counter(tasks).values()) < 9_000 / 4


def test_surrogate_ids_increase_across_partitions(spark):
    df = spark.range(5_000).selectExpr("id * 7919 % 5000 AS arrival")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        rows_with_ids = values(
            with_surrogate_ids(df.orderBy("arrival"), "id", spark.range(100)),
            "id",
            "arrival",
        )
    assert rows_with_ids[0][0] == 100
    assert len(dict(rows_with_ids)) == 5_000 and [
        arrival for _, arrival in rows_with_ids
    ] == list(range(5_000))


@pytest.mark.parametrize("batch_edges", [25, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, batch_edges
):
    rng = random.Random(7)
    shuffled_nodes = [f"s{index}" for index in rng.sample(range(2_000), 2_000)]
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((f"c{index:04d}", f"c{index + 1:04d}") for index in range(1_000)),
        *(("hub", f"h{index}") for index in range(1_500)),
        *((f"t{rng.randrange(900)}", f"t{rng.randrange(900)}") for _ in range(500)),
        *[("alone", "alone"), ("", "é")] * 2,
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        smaller, larger = sorted(
            (component_by_node[source], component_by_node[target]), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))

    calls, original_label = [], components._label
    monkeypatch.setattr(
        components,
        "_label",
        lambda *args, **kwargs: calls.append(1) or original_label(*args, **kwargs),
    )
    labels_df = components.connected_components(
        spark.createDataFrame(edges, ["source", "target"]), batch_edges
    )
    actual = values(
        labels_df.groupBy("component").agg(
            sort_array(collect_list("node")).alias("nodes")
        ),
        "nodes",
    )
    assert actual == sorted(
        map(sorted, {id(nodes): nodes for nodes in component_by_node.values()}.values())
    )
    assert len(calls) <= 14


def test_fuzzy_matches_equal_brute_force_results(spark):
    def levenshtein(left: str, right: str) -> int:
        costs = list(range(len(right) + 1))
        for i, left_char in enumerate(left, 1):
            prev_costs, costs = costs, [i]
            for j, right_char in enumerate(right):
                costs.append(
                    min(
                        costs[-1] + 1,
                        prev_costs[j + 1] + 1,
                        prev_costs[j] + (left_char != right_char),
                    )
                )
        return costs[-1]

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "é", "😀"])
                + text[index + rng.randrange(2) :]
            )
        return text

    rng = random.Random(3)
    known_texts = sorted(
        {
            "".join(rng.choices("ab é😀", k=length))
            for length in range(20)
            for _ in range(4)
        }
    )
    query_texts = {apply_random_edits(text) for text in known_texts for _ in range(12)}
    expected = [
        (*pair, edits)
        for pair in product(sorted(query_texts), known_texts)
        if (edits := levenshtein(*pair)) <= 2
    ]
    matches_df = find_fuzzy_matches(
        spark.createDataFrame(zip([*query_texts, None]), "wanted string"),
        spark.createDataFrame(zip([*known_texts, None]), "known string"),
    )
    assert values(matches_df) == expected


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, small_data_dir, name
):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        plan = get_physical_plan(QUERIES[name](spark, small_data_dir))
    assert not re.search(
        "CartesianProduct|Broadcast|BatchEvalPython|collect_list|GlobalLimit", plan
    )


def test_scorecard_prunes_columns_and_shuffles_only_aggregates(spark, small_data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            QUERIES["ticket_monthly_scorecard"](spark, small_data_dir)
        )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 8
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_ticket_number_expansion_is_distributed_across_tasks(spark, monkeypatch):
    tickets_df = spark.range(0, 200, 1, 1).selectExpr(
        "string(id) AS receipt_id",
        "'hot' AS ticket_number",
        "timestamp_seconds(id div 2) AS ticket_created_timestamp",
    )
    monkeypatch.setattr(type(tickets_df), "orderBy", lambda df, *_: df)
    duplicates_df = find_true_duplicates(tickets_df, rows_per_salt=500)
    rows_per_task = values(duplicates_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 200 * 100 and max(rows_per_task) < 200 * 100 / 3


def test_log_deduplication_drops_rows_before_shuffle(spark, small_data_dir):
    plan = get_physical_plan(QUERIES["legacy_latest_tickets"](spark, small_data_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_receipt_normalization_avoids_shuffles_and_python_udfs(spark, small_data_dir):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(QUERIES["ticket_normalize"](spark, small_data_dir)),
    )
