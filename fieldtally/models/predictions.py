"""Predict dispute risk and time to approval, training on older tickets and scoring newer ones.

Both are linear models with a ridge penalty of fixed total strength. Estimates for a buyer or creator with
few tickets shrink toward the mean, and the shrinkage decreases as the sample size grows.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, get, greatest, least, lit, log, when

from fieldtally.functions.times import fractional_days
from fieldtally.models.features import with_features

logger = logging.getLogger(__name__)

# Ridge penalty on the summed loss. For disputes it implies a prior effect size of about 0.3 in log-odds.
RIDGE_STRENGTH = 10.0
# Training stops when the relative loss improvement falls below this. Reaching MAX_ITERATIONS first logs a warning.
TOLERANCE = 1e-5
MAX_ITERATIONS = 1_000
# Avoids log(0) for instant approvals.
_DAYS_OFFSET = 0.1
# Caps predictions at the length of the supported date range.
_MAX_DAYS = 3_652_059.0


def dispute_risk(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the dispute probability of tickets created at or after ``cutoff``, training on earlier ones."""
    disputed = col("last_disputed_timestamp").isNotNull()
    is_before_cutoff = col("ticket_created_timestamp") < cutoff
    scored = _fit_and_predict(
        training=tickets.filter(is_before_cutoff).withColumn(
            "label", disputed.cast("double")
        ),
        scoring=tickets.filter(~is_before_cutoff),
        estimator=LogisticRegression,
        output=get(vector_to_array(col("probability")), 1),
    )
    return scored.select(
        "receipt_id", disputed.alias("disputed"), col("estimate").alias("risk")
    )


def approval_time(tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict days to approval for tickets submitted at or after ``cutoff``, training on earlier approvals.

    Approval times are long-tailed, so the model fits their logarithm, which targets the median.
    """
    days = fractional_days("submitted_timestamp", "approved_timestamp")
    with_durations = tickets.withColumn("actual_days", when(days >= 0, days))
    approved_before_cutoff = with_durations.filter(
        col("actual_days").isNotNull() & (col("approved_timestamp") < cutoff)
    )
    scored = _fit_and_predict(
        training=approved_before_cutoff.withColumn(
            "label", log(col("actual_days") + _DAYS_OFFSET)
        ),
        scoring=with_durations.filter(col("submitted_timestamp") >= cutoff),
        estimator=lambda **params: LinearRegression(solver="l-bfgs", **params),
        output=col("prediction"),
    )
    predicted_days = least(
        greatest(exp("estimate") - _DAYS_OFFSET, lit(0.0)), lit(_MAX_DAYS)
    )
    return scored.select(
        "receipt_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _fit_and_predict(
    training: DataFrame,
    scoring: DataFrame,
    estimator: Callable[..., Estimator],
    output: Column,
) -> DataFrame:
    """Fit a model and add its ``output`` to ``scoring`` as ``estimate``. A constant label is predicted directly."""
    row_count, min_label, max_label = training.select(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring.withColumn("estimate", lit(min_label or 0.0))
    learner = estimator(
        regParam=RIDGE_STRENGTH / row_count,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = learner.fit(with_features(training).select("label", "features"))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        logger.warning("The fit has not converged after %d passes.", MAX_ITERATIONS)
    return model.transform(with_features(scoring)).withColumn("estimate", output)
