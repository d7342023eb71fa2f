"""Build feature vectors from the data available when a ticket is created.

Later events are excluded to prevent target leakage. Categorical features are hashed, so there is no
vocabulary to collect, the model has a fixed size, and unseen values need no special handling.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, log1p, zeroifnull

from fieldtally.functions.channels import is_manual
from fieldtally.functions.times import fractional_days

CATEGORICAL_COLUMNS = (
    "supplier_duns",
    "buyer_duns",
    "ticket_created_action",
    "ticket_created_email",
    "receipt_type",
    "currency",
    "major",
)

# Size of the hash space, independent of the number of tickets.
NUM_FEATURES = 1 << 16
# Amounts are encoded as a log ratio to this value, which centers the feature near zero.
_TYPICAL_AMOUNT = 1_000


def with_features(tickets: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``features``, a sparse vector of size ``num_features``."""
    amount = F.abs("total_amount").cast("double")
    days_late = greatest(
        fractional_days("service_date_to", "ticket_created_timestamp"), lit(0.0)
    )
    numeric_features = {
        "_manual": is_manual("submission_source"),
        "_size": log((amount + 1) / _TYPICAL_AMOUNT),
        "_lateness": log1p(days_late),
        "_no_charge": col("total_amount") <= 0,
        **{f"_no_{code}": col(code).isNull() for code in ("afe", "cost_center", "gl")},
    }
    features_df = tickets.withColumns(
        {
            name: zeroifnull(value.cast("double"))
            for name, value in numeric_features.items()
        }
    )

    # Hash the numeric features too: a VectorAssembler would add metadata for every dimension to the query plan.
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_COLUMNS, *numeric_features],
        outputCol="features",
        numFeatures=num_features,
    )
    return hasher.transform(features_df).drop(*numeric_features)
