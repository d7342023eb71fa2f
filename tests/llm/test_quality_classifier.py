import numpy as np

from fieldtally.llm.additive_model import BoostingSettings, fit_additive_model
from fieldtally.llm.corpus import read_corpus_table
from fieldtally.llm.quality_classifier import score_quality, train_quality_model
from fieldtally.llm.queries import quality_scores
from fieldtally.llm.sampling import bounded_sample
from tests.compare import get_physical_plan, collect_records, values
from tests.llm.checks import assert_all_rows_preserved
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(1).normal(size=(6_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_held_out_accuracy(pairs: int) -> float:
        model = fit_additive_model(
            features[:4_000],
            labels[:4_000],
            BoostingSettings(cycles=10, pairs=pairs, pair_cycles=60),
        )
        assert [term.features for term in model.terms] == [
            (0,),
            (1,),
            (2,),
            (3,),
            (1, 3),
        ][: 4 + pairs]
        return np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])

    assert (
        compute_held_out_accuracy(pairs=0)
        < 0.6
        < 0.93
        < compute_held_out_accuracy(pairs=1)
    )


def test_rejects_held_out_low_quality_documents_and_scores_edge_cases(spark):
    # The first three transforms produce synthetic low-quality text.
    transforms = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:30] * 30,
        str,
        str,
        str,
        str,
    ]
    rows = [
        (seed, transforms[seed % 7](prose(seed))) for seed in range(280)
    ] + make_edge_case_rows()
    labels = [(seed, int(seed % 7 > 2)) for seed in range(210)] * 2 + [
        (None, 1),
        (-1, None),
        (-2, 7),
        (999, 0),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "score", "Predicted", "quality", "features"
    )
    scored = score_quality(
        docs,
        train_quality_model(
            docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_rows=150
        ),
    )
    result = collect_records(scored)

    assert_all_rows_preserved(result, rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in result
    )
    rows_by_id = {row["doc_id"]: row for row in result}
    assert [rows_by_id[seed]["predicted"] for seed in range(210, 280)] == [
        seed % 7 > 2 for seed in range(210, 280)
    ]
    assert rows_by_id[-1]["score"] == rows_by_id[-2]["score"]
    assert "Exchange" not in get_physical_plan(scored)


def test_handles_no_labels_single_label_and_empty_input(spark):
    docs = documents(spark, [(1, "text")])
    labels = spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    untrained_model = train_quality_model(docs, labels.limit(0))
    assert values(score_quality(docs, untrained_model), "score", "predicted") == [
        (0.5, 1)
    ]
    assert train_quality_model(docs, labels).intercept > 0
    assert (
        collect_records(
            score_quality(docs.limit(0), train_quality_model(docs.limit(0), labels))
        )
        == []
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        values(bounded_sample(spark.range(0, 5_000, 1, num_partitions), 40))
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]


def test_held_out_accuracy_on_large_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out = quality_scores(spark, data_dir).filter("held_out")
    predictions = values(
        held_out.join(read_corpus_table(spark, data_dir, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in predictions
                    if quality == label
                ]
            )
            >= 0.98
        )
