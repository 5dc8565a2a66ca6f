"""Tests for URL filter rules and their propagation to aliases. All URLs are synthetic."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from skymart.llm import urls
from skymart.llm.queries import URL_RULES, page_verdicts
from skymart.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tests.comparison import assert_same_rows, get_query_plan, values
from tests.llm.corpus import run_reference_query, with_conflicting_columns
from tests.made_up import frame

COLUMNS = "page_id long, url string, html string"


def make_canonical_link(target: str) -> str:
    return f'<link href="{target}" rel="canonical">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", BLOCK),
        ("http://example.com/den", "example.com", "/den", None, ALLOW),
        ("http://É.org/fr/a://b.net/", "É.org", "/fr/a://b.net/", "org/fr/", ALLOW),
        ("http://a.planet/?to=http://b.net/", "a.planet", "/", None, ALLOW),
        ("http://a.net#/", "a.net", "", None, ALLOW),
        ("a.net/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("http://tie.test/", "tie.test", "/", "tie.test/", ALLOW),
    ]
    rules = build_rule_table(
        spark, [*URL_RULES, (BLOCK, "tie.test", "/"), (ALLOW, "tie.test", "/")]
    )
    result_df = apply_url_rules(
        frame(spark, COLUMNS, [(i, case[0]) for i, case in enumerate(cases)]), rules
    )
    assert "Python" not in get_query_plan(result_df)
    expected = [(i, *case) for i, case in enumerate(cases)]
    assert (
        values(result_df, "page_id", "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_sample_page_rules_match_reference_query(spark, large_sample_dir):
    action = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("action")
    result_df = page_verdicts(spark, large_sample_dir).select(
        "page_id", "host", "path", "rule", action
    )
    assert_same_rows(
        result_df, run_reference_query("longest_url_rules", large_sample_dir, "pages")
    )


def test_blocks_propagate_to_all_aliases_unless_one_is_explicitly_allowed(
    spark, large_data_plans
):
    meta_refresh = """<META http-equiv=Refresh content="0; URL='{}'">"""
    cases = [
        ("http://a.test/", make_canonical_link("https://spam.net/x"), BLOCK, "net/"),
        (
            "http://a.test/deep/page",
            meta_refresh.format("../?utm_source=feed"),
            BLOCK,
            "net/",
        ),
        ("https://www.a.test/#top", None, BLOCK, "net/"),
        ("http://hop0.test/", None, BLOCK, "net/"),
        (
            "http://b.test/",
            f"<!-- {make_canonical_link('//spam.net/x')} --><script>{make_canonical_link('//spam.net/x')}",
            ALLOW,
            None,
        ),
        ("http://example.org/fr/", make_canonical_link("//other.net/"), ALLOW, None),
        ("http://other.net/", None, BLOCK, None),
        ("http://c.test/", make_canonical_link("http://other.net/"), ALLOW, "org/fr/"),
        ("http://d.test/", make_canonical_link("http://e.test/"), ALLOW, None),
        ("http://e.test/", meta_refresh.format("http://d.test/"), ALLOW, None),
    ]
    hops = [f"http://hop{i}.test/" for i in range(6)] + ["http://spam.net/x"]
    redirects = frame(
        spark, "url string, target string", [*zip(hops, hops[1:]), (None, hops[0])]
    )
    pages = frame(spark, COLUMNS, [(i, *case[:2]) for i, case in enumerate(cases)])
    result_df = apply_url_rules(pages, build_rule_table(spark, URL_RULES), redirects)
    assert values(result_df, "page_id", "verdict", "alias_rule") == [
        (i, *case[2:]) for i, case in enumerate(cases)
    ]


def test_resolve_url_matches_urljoin(spark):
    base = "https://site.test/a/b/c?q=1"
    references = [
        "d",
        "./d/",
        "../d?x=/../#y",
        "../../../d",
        "/d",
        "//other.test/d",
        "?r=2",
        "ftp://other.test/",
    ]
    df = frame(spark, "reference string", [(reference,) for reference in references])
    actual = df.select(
        "reference", urls.resolve_url(F.lit(base), F.col("reference"))
    ).collect()
    assert dict(actual) == {
        reference: urljoin(base, reference) for reference in references
    }


def test_applies_rules_to_edge_case_pages(spark):
    long_page = "<link <meta <p>" * 50_000 + make_canonical_link("http://a.net/")
    rows = [
        *[(1, "http://a.net/", "")] * 2,
        (2, "http://long.test/", long_page),
        (3, f"http://{'a.' * 5_000}net/", None),
        (4, "", make_canonical_link("http://a.net/")),
        (None, None, make_canonical_link("http://a.net/")),
    ]
    pages = with_conflicting_columns(frame(spark, COLUMNS, rows))
    rules = build_rule_table(spark, URL_RULES)
    expected = [
        (None, ALLOW),
        (1, BLOCK),
        (1, BLOCK),
        (2, BLOCK),
        (3, BLOCK),
        (4, ALLOW),
    ]
    assert values(apply_url_rules(pages, rules), "page_id", "verdict") == expected
    assert apply_url_rules(pages.limit(0), build_rule_table(spark, [])).collect() == []
