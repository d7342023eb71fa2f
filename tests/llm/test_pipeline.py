import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fieldtally.llm.corpus import RANKS_FILE, tokenizer_path
from fieldtally.scratch import stage
from tests.compare import collect_records
from tests.llm.brute_force import make_tiktoken_encoding
from tests.llm.samples import (
    documents,
    perturb_text,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

BENCHMARK_QUESTION = prose(777, 14)
RESULT_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "component_id",
    "n_words",
    "n_hit",
    "secrets",
    "token_ids",
    "column_0",
)

HIGH_QUALITY_DOCS = {seed: prose(seed) for seed in range(60)}
# The low-quality text and the password are synthetic test data.
LOW_QUALITY_DOCS = {seed: prose(seed).replace(" ", "### ") for seed in range(60, 100)}
INJECTED_DOCS = {
    100: HIGH_QUALITY_DOCS[1],
    101: perturb_text(HIGH_QUALITY_DOCS[2], 1),
    102: f"{prose(102)} {BENCHMARK_QUESTION.capitalize()}",
    103: f"{prose(103)} password: hunter22",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark, (HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ),
        "labels": spark.createDataFrame(
            [
                (doc_id, int(doc_id in HIGH_QUALITY_DOCS))
                for doc_id in HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS
            ],
            "doc_id long, quality int",
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    decode = make_tiktoken_encoding(tokenizer_path(RANKS_FILE)).decode
    result = collect_records(corpus_pipeline.run(spark, corpus_dir))
    expected = HIGH_QUALITY_DOCS | {103: f"{prose(103)} password: <SECRET>"}
    assert sorted((row["doc_id"], decode(row["token_ids"])) for row in result) == list(
        expected.items()
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in result
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, corpus_dir, name
):
    apply_stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(
        spark, [*make_edge_case_rows(), (103, INJECTED_DOCS[103])]
    ).withColumn("n_chars", lit(None).cast("long"))
    docs = stage(add_conflicting_columns(docs, *RESULT_COLUMNS))
    output = apply_stage(spark, docs, corpus_dir)
    rows = collect_records(output)
    assert [row["doc_id"] for row in rows].count(-5) == (
        1 if name == "minhash_near_dedup" else 2
    )
    if name != "quality_classifier":
        assert {row["doc_id"] for row in rows} == {103, *dict(make_edge_case_rows())}
    if name != "byte_level_bpe":
        assert output.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in RESULT_COLUMNS} == {"mine"}
        assert all(
            row["n_chars"]
            == (len(row["text"]) if "<SECRET>" in (row["text"] or "") else None)
            for row in rows
        )
    assert collect_records(apply_stage(spark, docs.limit(0), corpus_dir)) == []
