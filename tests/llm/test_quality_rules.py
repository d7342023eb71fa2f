import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from fieldtally.llm.frames import join_by_digest
from fieldtally.llm.kneser_ney import (
    compute_log_perplexities,
    scored_text_digest,
    train_language_model,
)
from fieldtally.llm.quality_rules import apply_quality_rules
from tests.compare import collect_records
from tests.llm import brute_force
from tests.llm.checks import assert_all_rows_preserved, assert_column_values
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.contexts = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.contexts[ngram[:-1]][ngram] = count
            count_freqs = Counter(counts.values())
            scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2] or 1)
            estimates = [
                count_freqs[k]
                and k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k]
                for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1.0, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + (text or "").encode() + b"\xff"
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: bytes) -> float:
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.contexts.get(ngram[:-1])):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram, 0)
        discount_mass = sum(
            discounts[min(ngram_count, 3)] for ngram_count in counts.values()
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def log_perplexity(self, text: str | None) -> float:
        n_word_bytes = sum(
            ngram[-1] > 127 or chr(ngram[-1]).isalnum() for ngram in self.grams(text)
        )
        return (
            -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))
            / n_word_bytes
        )


def test_perplexities_match_reference_model_for_any_broadcast_size(spark):
    seen = [
        *(("xx", prose(seed, 40)) for seed in range(12)),
        (None, "abab ab"),
        (None, None),
        *[("yy", "é aa")] * 2,
    ]
    unseen = [("xx", prose(99, 30)), ("xx", "qqq 😀 zebra"), ("xx", "")]
    unseen += [(None, "baba"), ("zz", "new"), ("yy", "abab ab")]
    train_docs, eval_docs = (
        spark.createDataFrame(rows, "lang string, text string")
        for rows in (seen, seen + unseen)
    )
    model = train_language_model(train_docs.coalesce(2), order=3)
    references = {
        lang: ReferenceKneserNey(
            [text for text_lang, text in seen if text_lang == lang], 3
        )
        for lang, _ in unseen
    }
    assert sum(
        references["xx"].probability(b"ka" + bytes([value])) for value in range(256)
    ) == pytest.approx(1)

    for frequent_grams in (0, 60, 10**6):
        scores = compute_log_perplexities(
            eval_docs.coalesce(2), model, frequent_grams=frequent_grams
        )
        for row in collect_records(
            join_by_digest(eval_docs, scores, scored_text_digest())
        ):
            assert row["log_perplexity"] == pytest.approx(
                references[row["lang"]].log_perplexity(row["text"]), abs=1e-5
            )


def test_rule_counts_and_per_language_perplexity_bands(spark):
    rng = random.Random(5)

    def make_gibberish() -> str:
        return " ".join("".join(rng.choices("qxzjwfhcy", k=6)) for _ in range(80))

    # Synthetic low-quality text: random letters, symbol-padded words, and numbered repetitions of one string.
    low_quality_texts = [
        make_gibberish(),
        prose(500).replace(" ", " ### "),
        " ".join(f"{'kalo' * 8}{n}" for n in range(80)),
    ]
    multiline_texts = [
        "".join(rng.choices(["a ", "b\t", "\n", "\r\n", "<é>", "%"], k=200))
        for _ in range(30)
    ]
    rows = [
        *make_edge_case_rows(),
        *((seed, prose(seed)) for seed in range(100)),
        *enumerate(low_quality_texts, 100),
        *enumerate((make_gibberish() for _ in range(20)), 200),
        *enumerate(
            [
                *multiline_texts,
                "x x x x",
                "a b c\na b c\n\n \n \n",
                prose(7, 49),
                prose(7, 50),
            ],
            300,
        ),
    ]
    language = when(col("doc_id").between(200, 299), "noise").when(
        col("doc_id").between(0, 199), "prose"
    )
    docs = add_conflicting_columns(
        documents(spark, rows).withColumn("lang", language),
        "kept",
        "n_words",
        "language",
    )
    result = collect_records(apply_quality_rules(docs, train_language_model(docs)))

    assert_all_rows_preserved(result, rows)
    assert_column_values(
        result, [brute_force.rule_counts(row["text"]) for row in result]
    )
    assert {row["kept"] for row in result if row["base_failed"]} == {False}
    assert {row["doc_id"] for row in result if row["lang"] and not row["kept"]} == {
        100,
        101,
        102,
    }

    # A small model memorizes noise it was trained on. When the noise is held out, its perplexity is too high instead.
    model_without_noise = train_language_model(docs.filter("doc_id <> 100"))
    scored_rows = collect_records(
        apply_quality_rules(docs, model_without_noise).filter("lang = 'prose'")
    )
    assert {
        row["doc_id"] for row in scored_rows if row["log_perplexity"] > row["band_high"]
    } == {100, 101}
    assert {
        row["doc_id"] for row in scored_rows if row["log_perplexity"] < row["band_low"]
    } == {102}


def test_empty_input(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert (
        collect_records(apply_quality_rules(docs, train_language_model(docs, order=1)))
        == []
    )
