"""Tests for URL canonicalization and filtering. All hosts and URLs are fictitious."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, explode

from fieldtally.llm.bloom import build_key_prefilter
from fieldtally.llm.urls import canonical_url, apply_url_rules
from tests.compare import collect_records, values
from tests.llm.brute_force import match_url_rule
from tests.llm.samples import INTERMEDIATE_COLUMNS, add_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "allow"),
    ("shop.test", "/en/", "block"),
    ("www.shop.test", "/en/", "allow"),
    ("b.test", "/en/", "block"),
    ("a.b.test", "/e", "allow"),
    *[("both.invalid", "", verdict) for verdict in ("allow", "block", "allow")],
]
INVALID_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("exam", "ple/", "block"),
    ("example", "/", None),
]
LISTED_URLS = [
    "HTTP://WWW.bad.example:80/en//x/?utm_source=a#top",
    "bad.example/en/x",
    "x.test/en/x",
    None,
    "",
    "://",
]


@pytest.mark.parametrize(
    "sizing", [{}, {"max_bytes": 1}], ids=["roomy filter", "saturated filter"]
)
def test_verdicts_are_exact_despite_bloom_filter_false_positives(spark, sizing):
    hosts = ["Shop.TEST", "www.shop.test", "myshop.test", "a.b.test", "x.test"]
    hosts += ["both.invalid", "bad.example", "É.x", ""]
    urls = [
        f"https://{host}{suffix}"
        for host, suffix in product(
            hosts, ["", "/", "/en/x", "/EN/x", "/en", "?/en/", "#a"]
        )
    ]
    urls += [
        None,
        "",
        "shop.test/en/x",
        "a?b=http://shop.test/en/\n",
        "://shop.test/en/" + "é" * 100_000,
    ] * 2
    pages = add_conflicting_columns(
        spark.createDataFrame(zip(urls), "url string").coalesce(2),
        "host",
        "Verdict",
        "rule",
    )
    blocklist = spark.createDataFrame(
        zip([*LISTED_URLS, *(f"other.example/{n}" for n in range(2_000))]), "url string"
    )
    result = collect_records(
        apply_url_rules(
            pages,
            spark.createDataFrame(RULES + INVALID_RULES, RULE_SCHEMA),
            blocklist,
            **sizing,
        )
    )

    assert Counter(row["url"] for row in result) == Counter(urls)
    assert {row[name] for row in result for name in INTERMEDIATE_COLUMNS} == {"mine"}
    for row in result:
        host, path, rule, verdict = match_url_rule(row["url"], RULES)
        is_blocklisted = host + path in ("bad.example/en/x", "x.test/en/x")
        expected = (
            host,
            path,
            rule,
            is_blocklisted,
            verdict or ("block" if is_blocklisted else "allow"),
        )
        assert (
            tuple(row[name] for name in ("host", "path", "rule", "listed", "verdict"))
            == expected
        )


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user:pw@WWW.Site.Example.:443//A//b/?z=1&&utm_medium=m&a=2#x": "site.example/A/b?a=2&z=1",
        "http://site.example:8080/?gclid=1": "site.example:8080",
        "site.example/no-scheme": None,
    }
    urls = spark.createDataFrame(zip(expected), "url string")
    assert (
        dict(values(urls.select("url", canonical_url(col("url")).alias("canonical"))))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    prefilter = build_key_prefilter(
        spark.range(0, 20_000, 1, 2).selectExpr("concat('in', id) AS key")
    )
    candidates = prefilter(
        spark.range(0, 20_000, 1, 2).selectExpr(
            "array(concat('out', id), concat('in', id)) AS keys"
        )
    )
    counts = Counter(key[:2] for key in values(candidates.select(explode("keys"))))
    assert counts["in"] == 20_000 and counts["ou"] < 100


def test_empty_input_and_empty_rules(spark):
    pages = spark.createDataFrame([("http://a.test/",)], "url string")
    empty_rules = spark.createDataFrame([], RULE_SCHEMA)
    assert values(apply_url_rules(pages, empty_rules), "rule", "verdict") == [
        (None, "allow")
    ]
    assert collect_records(apply_url_rules(pages.limit(0), empty_rules, pages)) == []
