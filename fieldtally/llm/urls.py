"""Classify URLs against blocklists and host rules of any size.

Blocklist entries and rules are converted to canonical keys in a single blocked Bloom filter. Each page's keys are
probed during the scan, and only candidate matches reach an exact hash join, which removes the false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from fieldtally.llm.bloom import build_key_prefilter
from fieldtally.llm.frames import array_literal, let, stage
from fieldtally.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)(?:[?]([^#]*))?"
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# Prefix for blocklist keys. It terminates a host, so no rule key can start with it.
_LISTED_URL_MARKER = "#"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters and repeated or trailing
    slashes, and sorts the remaining query parameters.
    """
    host = nullif(regexp_replace(_normalize_host(url), r"^www\.", ""), lit(""))
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return concat(
        host,
        path,
        rtrim(concat(lit("?"), array_join(sort_array(parameters), "&")), lit("?")),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    **bloom_options: int
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its matching ``rule``, the ``listed`` flag and the ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix of the
    URL's. The longest rule wins; ties go to the longer host, then to a block. If no rule matches, a URL is blocked if
    its canonical form equals that of a ``url`` in ``blocklist`` (where the scheme is optional), and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. A null rule path is treated as empty.
    Rules that can never match or have an unknown verdict are ignored, as are blocklist entries without a host.
    Duplicates count once. Long URLs, duplicate pages and extra columns follow this package's conventions.
    """
    path = coalesce("path", lit("")).alias("path")
    is_valid_rule = (
        col("host").rlike(r"^[^/?#]+\z")
        & path.rlike(r"^(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    rules = rules.filter(is_valid_rule).select(
        _ascii_lower(col("host")).alias("host"), path, "verdict"
    )
    rule_lookup = stage(_build_rule_lookup(rules, blocklist))
    url = col("url")
    page_keys = array_append(
        _candidate_rule_keys(url, rules),
        concat(lit(_LISTED_URL_MARKER), canonical_url(url)),
    )
    base_pages = pages.drop("host", "path", "rule", "listed", "verdict")
    keyed_pages = base_pages.select(
        struct("*").alias("page"), array_compact(page_keys).alias("keys")
    )
    prefilter = build_key_prefilter(rule_lookup, **bloom_options)

    # Pages with the same candidate keys share one lookup, so a hot host or rule is a single row here.
    candidates = (
        prefilter(keyed_pages.select("keys"))
        .distinct()
        .withColumn("key", explode("keys"))
        .hint("shuffle_hash")
    )
    matches = stage(
        lookup(candidates, rule_lookup, ["key"], "inner")
        .groupBy("keys")
        .agg(F.max("rule").alias("rule"), bool_or(col("rule").isNull()).alias("listed"))
    )
    prefiltered = prefilter(keyed_pages)
    has_candidates = size("keys") > 0
    joined = lookup(prefiltered.filter(has_candidates), matches, ["keys"])
    return joined.unionByName(
        prefiltered.filter(~has_candidates), allowMissingColumns=True
    ).select(
        "page.*",
        url_host(col("page.url")).alias("host"),
        url_path(col("page.url")).alias("path"),
        col("rule.key").alias("rule"),
        coalesce("listed", lit(False)).alias("listed"),
        coalesce("rule.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
    )


def _build_rule_lookup(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return one row per ``key``. ``rule`` is a struct that sorts by precedence, or null for a blocklist entry."""
    key = concat("host", "path").alias("key")
    rule = struct(
        length(key).alias("length"), length("host").alias("host_length"), "verdict", key
    )
    rule_entries = rules.groupBy(key).agg(F.max(rule).alias("rule"))
    if blocklist is None:
        return rule_entries
    url = when(col("url").rlike("^[^/?#]*://"), col("url")).otherwise(
        concat(lit("://"), "url")
    )
    blocklist_keys = (
        blocklist.select(
            concat(lit(_LISTED_URL_MARKER), canonical_url(url)).alias("key")
        )
        .dropna()
        .distinct()
    )
    return rule_entries.unionByName(blocklist_keys, allowMissingColumns=True)


def _candidate_rule_keys(url: Column, rules: DataFrame) -> Column:
    """Build the URL's candidate rule key for each distinct (host label count, path length) in the rules.

    Only these pairs of small integers are collected to the driver, regardless of the number of rules.
    """
    rule_shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )

    def build_keys(url_parts: Column) -> Column:
        return transform(
            array_literal(sorted(rule_shapes), "array<int>"),
            lambda shape: concat(
                call_function("substring_index", url_parts[0], lit("."), -shape[0]),
                left(url_parts[1], shape[1]),
            ),
        )

    return array_distinct(let(array(url_host(url), url_path(url)), build_keys))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _normalize_host(url: Column) -> Column:
    return regexp_replace(url_host(url), r"(?s)^.*@|\.?(:80|:443)?\z", "")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
