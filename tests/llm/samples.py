"""Synthetic documents for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tas",
    "vo",
    "bel",
    "ni",
    "sor",
    "da",
    "pe",
    "gü",
]
_STOP_WORDS = ["the", "of", "and", "to", "in", "a"]

# Names that the operators use for their intermediate columns.
INTERMEDIATE_COLUMNS = [
    "digest",
    "row",
    "key",
    "keys",
    "group",
    "bucket",
    "run",
    "node",
    "count",
    "page",
    "position",
    "a.b",
]


def prose(seed: int, num_words: int = 120) -> str:
    """Generate synthetic sentences. Texts from different seeds share almost no word 5-grams."""
    rng = random.Random(seed)

    def make_word() -> str:
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (
            rng.choice(_STOP_WORDS) if rng.random() < 0.3 else content_word
        ) + "." * (rng.random() < 0.08)

    return " ".join(make_word() for _ in range(num_words))


def perturb_text(text: str, seed: int, num_edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and extreme IDs, and duplicate rows and IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r "),
        (-4, "\0 é😀漢字  İK ß\r\nx"),
        (None, None),
        (None, prose(9001)),
        *[(-5, prose(9002))] * 2,
        (-6, prose(9003)),
        (-6, prose(9004)),
        (-(2**63), "one"),
        (2**63 - 1, prose(9005, 30_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with intermediate and output columns, each set to the literal "mine"."""
    return df.withColumns(
        dict.fromkeys([*INTERMEDIATE_COLUMNS, *output_columns], lit("mine"))
    )
