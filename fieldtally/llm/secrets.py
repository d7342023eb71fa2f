"""Credential detection and redaction, using only built-in Spark functions and no shuffle.

Three regexes match well-known formats. Any other long token is reported if a pair of character-level Markov chains
scores it as much more likely to be a random string than an ordinary identifier.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    exists,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fieldtally.llm.frames import let, text_or_empty
from fieldtally.llm.markov import ALPHABET, RandomnessModel
from fieldtally.llm.spans import match_ends, replace_spans

SECRET_KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "<SECRET>"
MIN_TOKEN_LENGTH = 16
# Minimum log-likelihood ratio for reporting a token, equivalent to odds of about a million to one.
MIN_BITS = 20.0

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_MIN_KEY_LENGTH = 20
_MIN_DISTINCT_CHARACTERS = 8


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = MIN_TOKEN_LENGTH,
    min_bits: float = MIN_BITS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of half-open (kind, start, end) spans in code points, sorted by start and then kind.

    * ``assign``: a value of 6 or more characters assigned to a name such as password, token or api_key. The span
      covers only the value to redact. With ``whole_matches`` it starts at the name instead, to show what matched.
    * ``access``: an access key id, ``AKIA`` followed by 16 or more uppercase letters and digits.
    * ``hex``: 24 or more lowercase hexadecimal digits.
    * ``random``: a token of at least ``min_length`` characters that ``model`` scores at ``min_bits`` or higher. It
      must contain a letter and at least 8 distinct characters, which excludes plain numbers and filler.

    Spans of different kinds may overlap, but ``random`` never duplicates the span of another kind. Null and empty
    texts get an empty array. Long texts, duplicate rows and other columns follow the package conventions.
    """
    text = text_or_empty()

    def assigned_value_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return when(length >= _MIN_ASSIGNED_LENGTH, length)

    def random_token_length(token: Column) -> Column:
        has_enough_distinct_chars = (
            size(array_distinct(split(token, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        is_random = (
            (model.log_likelihood_ratio(token) >= min_bits)
            & token.rlike("[A-Za-z]")
            & has_enough_distinct_chars
        )
        return when((F.length(token) >= min_length) & is_random, F.length(token))

    def find_spans_if(
        condition: Column,
        kind: str,
        pattern: str,
        secret_length: Callable[[Column], Column],
    ) -> Column:
        spans = let(
            _extract_matches(text, pattern),
            lambda matches: _secret_spans(text, kind, pattern, matches, secret_length),
        )
        return when(condition, spans).otherwise(array())

    # Access keys and hex strings are substrings of tokens, so most texts only need a scan with this pattern.
    token_pattern = f"[{ALPHABET}]{{{min(min_length, _MIN_KEY_LENGTH)},}}"

    def find_all_spans(tokens: Column) -> Column:
        return concat(
            find_spans_if(
                text.contains("=") | text.contains(":"),
                "assign",
                _ASSIGNMENT_PATTERN,
                assigned_value_length,
            ),
            find_spans_if(
                exists(tokens, lambda token: token.rlike(_ACCESS_KEY_PATTERN)),
                "access",
                _ACCESS_KEY_PATTERN,
                F.length,
            ),
            find_spans_if(
                exists(tokens, lambda token: token.rlike(_HEX_PATTERN)),
                "hex",
                _HEX_PATTERN,
                F.length,
            ),
            _secret_spans(text, "random", token_pattern, tokens, random_token_length),
        )

    raw_spans = let(_extract_matches(text, token_pattern), find_all_spans)
    secrets = let(
        sort_array(raw_spans), lambda spans: _format_secret_spans(spans, whole_matches)
    )
    # Emit the array from a generator so it is evaluated only once, however often later steps reference it.
    return docs.drop("secrets").withColumn("secrets", explode(array(secrets)))


def redact_secrets(scanned_df: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each run of secret characters found by ``scan_secrets`` with ``placeholder``. Null texts stay null."""
    return scanned_df.withColumn(
        "text", replace_spans(col("text"), col("secrets"), placeholder)
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _secret_spans(
    text: Column,
    kind: str,
    pattern: str,
    matches: Column,
    secret_length: Callable[[Column], Column],
) -> Column:
    """Return (start, end, kind index, match start) for the secret at the end of each match, skipping null lengths."""

    def compute_lengths(match: Column) -> Column:
        return struct(
            secret_length(match).alias("secret"), F.length(match).alias("match")
        )

    def build_span(end: Column, length: Column) -> Column:
        return struct(
            (end - length.secret).alias("start"),
            end.alias("end"),
            lit(SECRET_KINDS.index(kind)).alias("kind"),
            (end - length.match).alias("match_start"),
        )

    def locate_secrets(lengths: Column) -> Column:
        spans = F.filter(
            zip_with(match_ends(text, pattern, matches), lengths, build_span),
            lambda span: span.start.isNotNull(),
        )
        return when(
            exists(lengths, lambda length: length.secret.isNotNull()), spans
        ).otherwise(array())

    return let(transform(matches, compute_lengths), locate_secrets)


def _format_secret_spans(spans: Column, whole_matches: bool) -> Column:
    """Drop duplicate ``random`` spans and convert the rest to the output schema and order.

    ``spans`` must be sorted by start, end and kind index, so that a ``random`` span follows any span it duplicates.
    """

    def should_keep(span: Column, index: Column) -> Column:
        previous = get(spans, index - 1)
        is_duplicate = previous.start.eqNullSafe(span.start) & previous.end.eqNullSafe(
            span.end
        )
        return (span.kind != SECRET_KINDS.index("random")) | ~is_duplicate

    def to_sort_key(span: Column) -> Column:
        start = span.match_start if whole_matches else span.start
        return struct(
            start.alias("start"), span.kind.alias("kind"), span.end.alias("end")
        )

    sort_keys = transform(F.filter(spans, should_keep), to_sort_key)
    kind_names = array(*map(lit, SECRET_KINDS))
    return transform(
        sort_array(sort_keys),
        lambda span: struct(
            kind_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
