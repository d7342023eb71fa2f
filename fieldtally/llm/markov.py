"""Distinguish random strings from natural identifiers with two character-level Markov chains, in pure Spark SQL."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from fieldtally.llm.frames import array_literal, let
from fieldtally.llm.sampling import bounded_sample

# Characters used in keys and identifiers. All other characters and the start of a string share one boundary state.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
MAX_SAMPLES = 50_000

_BOUNDARY = " "
# Additive smoothing: the pseudocount added to every transition.
_SMOOTHING = 0.5
# Common words in source code and configuration, which a prose corpus may lack.
_CODE_WORDS = """
    abstract access account adapter address application argument array async attribute authentication balance base
    buffer builder button cache callback change check class click client column command component configuration
    connection content context controller count create current data database default delete description directory
    document download element environment error event exception execute export factory field file filter find first
    format from function get global group handler header http image implementation import index information
    initialize input instance interface item java json key label layout length library limit list listener load
    local lock login manager map maximum message method model module name network number object option output
    package page parameter parse path policy position process project property provider public query read record
    remove request resource response result retry schema search select server service session set settings size
    source start state status stream string system table target test text thread time timeout type update user
    utils validate value version view width window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """``bits[128 * a + b]`` is the log2 likelihood ratio (random vs. natural) of ASCII code b following a."""

    bits: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log2 likelihood ratio of ``token`` being random rather than natural."""
        log_ratios = array_literal(self.bits, "double")
        return aggregate(
            _transitions(token), lit(0.0), lambda acc, bigram: acc + log_ratios[bigram]
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both chains by counting the transitions in each ``sample``, grouped by its ``is_random`` label.

    Rows containing a null are skipped, and duplicate rows are counted each time. With no samples, every string
    scores 0. At most two counts per character pair are collected to the driver.
    """
    bigrams = (
        samples.select("is_random", "sample")
        .dropna()
        .select("is_random", explode(_transitions(col("sample"))))
    )
    counts = Counter(
        {
            (label, bigram): n
            for label, bigram, n in bigrams.groupBy(*bigrams.columns).count().collect()
        }
    )
    states = [ord(character) for character in _BOUNDARY + ALPHABET]
    log_ratios = [0.0] * 128**2
    for label, sign in ((True, 1), (False, -1)):
        for src in states:
            smoothed = {
                bigram: counts[label, bigram] + _SMOOTHING
                for bigram in (128 * src + dst for dst in states)
            }
            total = sum(smoothed.values())
            for bigram, count in smoothed.items():
                log_ratios[bigram] += sign * math.log2(count / total)
    return RandomnessModel(log_ratios)


def default_samples(docs: DataFrame, *, max_samples: int = MAX_SAMPLES) -> DataFrame:
    """Generate labelled samples for an unlabelled corpus: up to ``max_samples`` phrases, each in several variants.

    A phrase is either a snippet taken from a document at a hash-based offset or a mix of common code words. Natural
    variants follow common naming and padding styles. Random variants encode its digest in common key alphabets.
    """
    snippet = substring(
        "text", pmod(xxhash64("text"), length("text") + 1).cast("int"), lit(48)
    )
    words = regexp_extract_all(lower(snippet), lit(r"(?<=\s)[a-z]++(?=[\s.,])"), 0)
    prose_phrases = bounded_sample(docs.select(words.alias("words")), max_samples // 2)

    code_words = array_literal(_CODE_WORDS, "string")
    sampled = (
        code_words[pmod(xxhash64("id", lit(n)), lit(len(_CODE_WORDS))).cast("int")]
        for n in range(4)
    )
    code_phrases = docs.sparkSession.range(max_samples // 2).select(
        array(*sampled).alias("words")
    )

    phrases = prose_phrases.unionByName(code_phrases).filter(size("words") > 0)
    return phrases.select(inline(array(*_sample_variants(col("words")))))


def _sample_variants(words: Column) -> list[Column]:
    phrase = array_join(words, " ")
    digest = sha2(phrase, 256)
    number = conv(substring(digest, 1, 7), 16, 10)
    camel_case = replace(initcap(phrase), lit(" "))
    natural = [
        array_join(words, ""),
        camel_case,
        concat(array_join(words, "/"), lit("/"), camel_case),
        concat_ws("_", words, number),
        concat_ws(
            "-", words, substring(number, 1, 4), substring(number, 5, 2), words[0]
        ),
        upper(array_join(words, "_")),
        concat(
            words[0],
            repeat(substring(lit("-_xX0"), number.cast("int") % 5 + 1, lit(1)), 4),
        ),
    ]
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    base36 = concat(
        *(
            substring(conv(substring(digest, pos, 16), 16, 36), -10, 10)
            for pos in (1, 17, 33)
        )
    )
    random = [
        substring(digest, 1, 32),
        base64,
        translate(reverse(base64), "+/", "-_"),
        base36,
        lower(base36),
    ]
    return [
        struct(variant.alias("sample"), lit(is_random).alias("is_random"))
        for is_random, variants in ((False, natural), (True, random))
        for variant in variants
    ]


def _transitions(token: Column) -> Column:
    """Encode each character transition in ``token`` as ``128 * previous_code + next_code``."""
    states = concat(lit(_BOUNDARY), regexp_replace(token, f"[^{ALPHABET}]+", _BOUNDARY))
    return let(
        transform(split(states, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda code, index: 128 * codes[index] + code,
        ),
    )
