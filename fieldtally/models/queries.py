"""Entry points that run each model on a directory of tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.models import predictions
from fieldtally.models.channel_effect import estimate_channel_effects
from fieldtally.schemas import TICKETS
from fieldtally.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def dispute_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the dispute probability of tickets created at or after ``cutoff``, training on earlier ones."""
    return predictions.dispute_risk(read_table(spark, data_dir, TICKETS), cutoff)


def approval_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to approval for tickets submitted at or after ``cutoff``, training on earlier approvals."""
    return predictions.approval_time(read_table(spark, data_dir, TICKETS), cutoff)


def channel_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of automation on lags, disputes and cancellations within supplier-buyer pairs."""
    return estimate_channel_effects(read_table(spark, data_dir, TICKETS))
