"""Compare sketch estimates with exact results and evaluate models on held-out tickets."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fieldtally.models import predictions
from fieldtally.models import queries as models
from fieldtally.reports import queries as reports
from fieldtally.reports import turnaround
from fieldtally.schemas import TICKETS
from fieldtally.sources.tables import read_table
from tests.builders import make_dataframe, ticket
from tests.compare import collect_records, run_sql, read_table_records, values

CUTOFF = models.TRAINING_CUTOFF


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def history_dir(request, data_root) -> str:
    return str(data_root / request.param)


def test_percentiles_are_observed_lags_within_rank_tolerance(spark, any_dir):
    exact_rows = run_sql(
        any_dir,
        """SELECT buyer, submission_source,
                  list_sort(list((epoch_us(approved_timestamp) - epoch_us(submitted_timestamp)) / 3600e6)) AS lags
           FROM tickets WHERE approved_timestamp >= submitted_timestamp GROUP BY ALL""",
    )
    estimates = {
        tuple(row[:2]): row[2:]
        for row in values(reports.approval_lag_percentiles(spark, any_dir))
    }
    assert len(estimates) == len(exact_rows)
    for group in exact_rows:
        lags = group["lags"]
        count, *percentiles = estimates[group["buyer"], group["submission_source"]]
        assert count == len(lags) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_percentiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    count = 1_000_003
    tickets = spark.range(0, count, 1, 64).selectExpr(
        "'Basin Oil' AS buyer",
        "'AUTO' AS submission_source",
        "timestamp_seconds(0) AS submitted_timestamp",
        f"timestamp_seconds(id * 7919 % {count} * 3600) AS approved_timestamp",
    )
    ((*_, p50, p90, p99),) = values(turnaround.approval_lag_percentiles(tickets))
    assert [p50 / count, p90 / count, p99 / count] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )


@pytest.mark.parametrize("folder", ["awkward", "sf0.1"])
def test_distinct_count_estimates_are_within_tolerance(
    spark, data_root, awkward_dir, folder
):
    data_dir = awkward_dir if folder == "awkward" else str(data_root / folder)
    exact_rows = run_sql(
        data_dir,
        """SELECT if(grouping(month) = 1, 'all', 'month') AS grain, buyer, month, count(DISTINCT receipt_id),
                  count(DISTINCT ticket_number), count(DISTINCT link.invoice_number),
                  count(DISTINCT ticket_created_email)
           FROM (SELECT *, date_trunc('month', timezone('UTC', ticket_created_timestamp))::DATE AS month FROM tickets)
           LEFT JOIN invoice_links link USING (receipt_id)
           GROUP BY GROUPING SETS ((buyer, month), (buyer))""",
    )
    exact_counts = {
        tuple(row.values())[:4]: tuple(row.values())[4:] for row in exact_rows
    }
    estimates = {
        row[:4]: row[4:]
        for row in values(reports.distinct_volume_estimates(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    expected = np.array(list(exact_counts.values()))
    abs_error = np.abs(np.array([estimates[key] for key in exact_counts]) - expected)
    assert not abs_error[expected == 0].any()
    assert (abs_error <= np.maximum(0.15 * expected, 3)).all()
    assert ((abs_error <= np.maximum(0.05 * expected, 1)).mean(axis=0) >= 0.95).all()


def test_dispute_risk_model_outperforms_channel_rate_baseline(spark, history_dir):
    tickets = pd.DataFrame(read_table_records(history_dir, "tickets")).set_index(
        "receipt_id"
    )
    disputed = tickets.last_disputed_timestamp.notna()
    channel = tickets.submission_source.fillna("unknown")
    is_train = tickets.ticket_created_timestamp < CUTOFF
    scored = pd.DataFrame(
        collect_records(models.dispute_risk_model(spark, history_dir))
    ).set_index("receipt_id")
    baseline = (
        channel[scored.index]
        .map(disputed[is_train].groupby(channel).mean())
        .fillna(disputed[is_train].mean())
    )

    def compute_roc_auc(scores: pd.Series) -> float:
        positives = scored.disputed.sum()
        negatives = (~scored.disputed).sum()
        return (scores.rank()[scored.disputed].mean() - (positives + 1) / 2) / negatives

    assert sorted(scored.index) == sorted(
        tickets.index[tickets.ticket_created_timestamp >= CUTOFF]
    )
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored.risk) > compute_roc_auc(baseline) + 0.03


def test_approval_time_model_outperforms_median_baseline(spark, history_dir):
    tickets = pd.DataFrame(read_table_records(history_dir, "tickets"))
    lag_days = (
        tickets.approved_timestamp - tickets.submitted_timestamp
    ) / pd.Timedelta(days=1)
    median = lag_days[(lag_days >= 0) & (tickets.approved_timestamp < CUTOFF)].median()
    scored = pd.DataFrame(
        collect_records(models.approval_time_model(spark, history_dir))
    )
    assert sorted(scored.receipt_id) == sorted(
        tickets.receipt_id[tickets.submitted_timestamp >= CUTOFF]
    )
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae < 0.95 * (scored.actual_days - median).abs().mean()


def test_predictions_are_in_range_and_free_of_target_leakage(spark, awkward_dir):
    tickets = read_table(spark, awkward_dir, TICKETS)
    cases = [
        (
            predictions.dispute_risk,
            "risk",
            "last_disputed_timestamp",
            "ticket_created_timestamp",
        ),
        (
            predictions.approval_time,
            "predicted_days",
            "approved_timestamp",
            "submitted_timestamp",
        ),
    ]
    for model, prediction_col, label_col, split_col in cases:
        masked = tickets.withColumn(
            label_col, when(col(split_col) >= CUTOFF, None).otherwise(col(label_col))
        )
        actual, expected = (
            dict(values(model(df, CUTOFF), "receipt_id", prediction_col))
            for df in (tickets, masked)
        )
        assert actual and all(0 <= value < math.inf for value in actual.values())
        assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "history",
    [[], [{"submitted_timestamp": "2025-01-01", "approved_timestamp": "2025-01-03"}]],
)
def test_models_handle_insufficient_training_data(spark, history):
    training_tickets = [
        ticket("old", ticket_created_timestamp="2025-01-01", **columns)
        for columns in history
    ]
    holdout_ticket = ticket(
        "new", ticket_created_timestamp=CUTOFF, submitted_timestamp=CUTOFF
    )
    tickets = make_dataframe(spark, TICKETS, [*training_tickets, holdout_ticket])
    assert values(predictions.dispute_risk(tickets, CUTOFF)) == [("new", False, 0.0)]
    predicted = values(predictions.approval_time(tickets, CUTOFF), "predicted_days")
    assert predicted == pytest.approx([2 if history else 0.9])


def test_channel_effect_matches_least_squares_coefficient(spark, awkward_dir):
    tickets = pd.DataFrame(read_table_records(awkward_dir, "tickets"))
    tickets = tickets.dropna(
        subset=["supplier_duns", "buyer_duns", "submission_source"]
    )
    pair_dummies = pd.get_dummies(tickets.supplier_duns + "/" + tickets.buyer_duns)
    design_matrix = np.column_stack(
        [tickets.submission_source == "AUTO", pair_dummies]
    ).astype(float)
    coefficients, *_ = np.linalg.lstsq(
        design_matrix, (tickets.ticket_status == "CANCELLED").astype(float)
    )
    effects = dict(
        values(
            models.channel_effect_regression(spark, awkward_dir), "outcome", "effect"
        )
    )
    assert effects["canceled"] == pytest.approx(coefficients[0])
