"""Tests for host rules and the URL blocklist. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from listing_lake.llm.urls import Rule, UrlList, canonical_url, classify_urls
from tests.llm.corpus import get_physical_plan
from tests.support import assert_same_rows, create_df, values

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "tie.org", "/a"),
    Rule("block", "tie.org", "/a"),
]


def create_urls_df(spark, *urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_classify_urls_uses_longest_matching_rule_then_blocklist(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?q=/en/", "a.net", "", None, "allow"),
        ("http://internet/x", "internet", "/x", None, "allow"),
        ("http://net/#x", "net", "/", "net/", "block"),
        (
            "http://É.Example.NET/en/1?u=b://c",
            "É.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "http://example.net/en/bad",
            "example.net",
            "/en/bad",
            "example.net/en/",
            "allow",
        ),
        ("http://tie.org/ab", "tie.org", "/ab", "tie.org/a", "block"),
        ("http://x.com/" + "y" * 200_000, "x.com", "/" + "y" * 200_000, None, "allow"),
        *[("https://WWW.bad.com/p/?utm_id=1", "www.bad.com", "/p/", None, "block")] * 2,
    ]
    blocklist = UrlList(
        create_urls_df(spark, "bad.com/p", "bad.com/p", None, "", "example.net/en/bad")
    )
    df = create_urls_df(spark, *(row[0] for row in expected))
    df = df.withColumns(
        dict.fromkeys(["host", "verdict", "_hash", "_hit"], F.lit("mine"))
    )
    classified_df = classify_urls(df, blocklist, RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert set(values(classified_df, "_hash", "_hit")) == {("mine", "mine")}
    assert "Python" not in get_physical_plan(
        classified_df
    ) and "ShuffledHashJoin" in get_physical_plan(classified_df)


def test_only_equivalent_urls_share_canonical_form(spark):
    equivalent_df = create_urls_df(
        spark,
        "a.com/x?a=1&b=2",
        " HTTPS://user:pw@WWW.A.com.:443//x/index.html?b=2&utm_source=z&&a=1#top\n",
        "//a.com:80/x/?b=2&a=1&gclid=7",
    )
    assert set(values(equivalent_df.select(canonical_url("url")))) == {
        ("a.com/x?a=1&b=2",)
    }
    distinct_df = create_urls_df(
        spark, "a.com/x", "a.com/X", "a.com:81/x", "a.com/x?a=1", "m.a.com/x"
    )
    assert len(set(values(distinct_df.select(canonical_url("url"))))) == 5


@pytest.mark.parametrize(
    ("max_blocks", "false_positives"), [(2**20, range(60)), (1, [10_000])]
)
def test_join_removes_bloom_filter_false_positives(spark, max_blocks, false_positives):
    pages_df = spark.range(12_000).selectExpr("id", "concat('a.com/', id) AS url")
    blocklist = UrlList(pages_df.filter("id < 2000"), max_blocks=max_blocks)
    hits_df = blocklist.with_possible_hit(pages_df, "url", "hit").filter("hit")
    assert hits_df.count() - 2_000 in false_positives
    assert values(
        blocklist.with_listed(pages_df, "url").filter("listed"), "id"
    ) == list(range(2_000))


def test_classify_urls_handles_empty_inputs_and_rejects_invalid_rule(spark):
    empty_blocklist = UrlList(create_urls_df(spark))
    assert values(
        classify_urls(create_urls_df(spark, "http://a.com/"), empty_blocklist),
        "verdict",
    ) == ["allow"]
    assert classify_urls(create_urls_df(spark), empty_blocklist, RULES).count() == 0
    with pytest.raises(ValueError, match="deny"):
        classify_urls(create_urls_df(spark), empty_blocklist, [Rule("deny", "com")])


def test_canonical_url_normalizes_percent_encoding_and_dot_segments(spark):
    equivalent_urls = [
        "bad.com/%70",
        "b%41d.com/x/../p",
        "bad.com/../a/b/%2E%2e/.././p/",
        "bad.com/p/q/..",
    ]
    expected = [(url, "bad.com/p") for url in equivalent_urls]
    expected += [
        ("a.com/%2f%2570%zz%", "a.com/%2F%2570%zz%"),
        ("a.com/.x/..y", "a.com/.x/..y"),
    ]
    df = create_urls_df(spark, *(url for url, _ in expected))
    assert_same_rows(df.select("url", canonical_url("url")), expected)
