"""Document quality scoring with an additive model over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from fieldtally.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from fieldtally.llm.arrays import list_array
from fieldtally.llm.frames import Columns, map_texts
from fieldtally.llm.sampling import bounded_sample
from fieldtally.llm.text_statistics import FEATURES, extract_quality_features

MAX_TRAINING_ROWS = 100_000
THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from document text, joining on ``doc_id``.

    At most ``max_rows`` labelled rows are sampled by hash, which bounds both the broadcast and the training set.
    Labels with a null id or any other value are ignored. Labels are deduplicated, but documents are not. With no
    valid labels, every score is 0.5. Features are derived from the text only.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(valid_labels, max_rows)), "doc_id"
    )
    with_features = map_texts(
        labelled, "features array<double>", _extract_features
    ).drop("text")
    examples = (
        with_features.orderBy(xxhash64("doc_id"), "quality", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        features, examples["quality"].to_numpy().astype(np.int64), settings
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1 under equal priors) and ``predicted`` (1 if ``score >= threshold``).

    Empty and null texts are scored as texts without words. Long texts, duplicate rows and other columns follow
    the package conventions. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> Columns:
        scores = model.probabilities(extract_quality_features(texts))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_texts(docs, "score double, predicted int", score_batch)


def _extract_features(texts: pa.Array) -> Columns:
    return {
        "features": list_array(
            extract_quality_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )
    }
