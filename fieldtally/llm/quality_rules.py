"""Rule-based filtering of documents that are too short, too repetitive, or perplexity outliers for their language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, log, percentile

from fieldtally.llm.arrays import Words
from fieldtally.llm.frames import join_by_digest, map_texts, stage
from fieldtally.llm.kneser_ney import (
    LanguageModel,
    compute_log_perplexities,
    scored_text_digest,
)
from fieldtally.llm.text_statistics import compute_rule_counts
from fieldtally.operators.skew import lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The accepted log perplexity band extends this many interquartile ranges beyond the quartiles (Tukey's fences).
IQR_MULTIPLIER = 3.0
# A language's band spans at least these multiples of its median log perplexity, even when variance is low.
MIN_PERPLEXITY_BAND = (0.75, 1.1)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(
    docs: DataFrame,
    model: LanguageModel,
    *,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_band: tuple[float, float] = MIN_PERPLEXITY_BAND,
) -> DataFrame:
    """Evaluate each ``text`` using count-based rules and its perplexity under the model for its ``lang``.

    Words are split on ASCII whitespace. The added columns are:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (count of the characters ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    * ``base_failed``: true if there are fewer than 50 words or more than half are in repeated trigrams;
    * ``kept``: true if ``base_failed`` is false and ``log_perplexity`` is between ``band_low`` and ``band_high``.

    A language's band is computed from all its distinct texts that pass the count-based rules, so duplicates cannot
    skew it. The band is null if none pass. A null ``lang`` is treated as a separate language. Null and empty texts
    have counts of 0 and fail. Long texts, duplicate rows, empty input and other columns follow the package conventions.
    """
    keyed = docs.select(scored_text_digest().alias("digest"), "text")
    count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    with_counts = map_texts(
        keyed, count_schema, lambda texts: compute_rule_counts(Words.split(texts))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics = stage(
        with_counts.drop("text")
        .distinct()
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .join(compute_log_perplexities(docs, model), "digest")
    )
    bands = stage(
        _compute_perplexity_bands(
            metrics.filter(~col("base_failed")), iqr_multiplier, min_band
        )
    )
    in_band = col("log_perplexity").between(col("band_low"), col("band_high"))
    results = lookup(metrics, bands, ["language"]).withColumn(
        "kept", ~col("base_failed") & in_band
    )
    columns = (
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "log_perplexity",
        "band_low",
        "band_high",
    )
    return join_by_digest(
        docs, results.select("digest", *columns), scored_text_digest()
    )


def _compute_perplexity_bands(
    metrics: DataFrame, iqr_multiplier: float, min_band: tuple[float, float]
) -> DataFrame:
    """Compute the accepted log perplexity band for each language.

    Values are rounded to 0.1% relative precision, which keeps cardinality low and bounds the memory for quartiles.
    """
    quartiles = percentile(exp(F.round(log("log_perplexity"), 3)), [0.25, 0.5, 0.75])
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    margin = iqr_multiplier * (q3 - q1)
    return (
        metrics.groupBy("language")
        .agg(quartiles.alias("quartiles"))
        .select(
            "language",
            least(q1 - margin, median * min_band[0]).alias("band_low"),
            greatest(q3 + margin, median * min_band[1]).alias("band_high"),
        )
    )
