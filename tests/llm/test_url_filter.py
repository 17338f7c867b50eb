"""Tests for URL rules and block propagation across aliases. All URLs in this module are synthetic."""

import re

import pytest
from pyspark.errors import SparkRuntimeException

from landfall.llm import recipe, reports
from landfall.llm.corpus import TABLES, read_table
from landfall.llm.url_aliases import extract_url_aliases
from landfall.llm.url_filter import classify_urls, build_url_rules
from landfall.runtime import create_local_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import (
    lowercase_ascii,
    get_executed_plan,
    with_conflicting_columns,
)

RULES = dict.fromkeys(recipe.ALLOWED_URLS, "allow") | dict.fromkeys(
    recipe.BLOCKED_URLS, "block"
)
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "https://example.com",
        "https://example.com?x=/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/",
    ),
    *(
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
    ),
    "http://É.NET/fr/\n",
    *(
        "http://a.org/?to=http://b.net/es/",
        "http://net/es/",
        "http://" + "a." * 50_000 + "net/es/x",
    ),
]


def reference_filter_result(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    rule_parts = {rule: rule.partition("/") for rule in RULES}
    matching_rules = [
        rule
        for rule, (domain, _, path_prefix) in rule_parts.items()
        if f".{lowercase_ascii(host)}".endswith(f".{domain}")
        and path.startswith(f"/{path_prefix}")
    ]
    rule = max(matching_rules, key=len, default=None)
    return page_id, lowercase_ascii(host), path, rule, RULES.get(rule, "allow"), None


def canonical_link_tag(target):
    return f'<link rel="canonical" href="{target}">'


@pytest.fixture
def rules(spark):
    return build_url_rules(spark, recipe.ALLOWED_URLS, recipe.BLOCKED_URLS)


def test_sample_pages_match_brute_force(spark, sample_data):
    urls = collect_rows(
        read_table(spark, sample_data, "pages").select("page_id", "url")
    )
    verdicts_df = reports.url_verdicts(spark, sample_data)
    assert "hashpartitioning" not in get_executed_plan(
        verdicts_df
    ) and "html" not in get_executed_plan(verdicts_df)
    assert_rows(verdicts_df, [reference_filter_result(*row) for row in urls])


@pytest.mark.parametrize(
    "urls", [[*enumerate(EDGE_CASE_URLS), *[(None, "http://a.net/es/")] * 2], []]
)
def test_edge_cases_and_empty_input_match_brute_force(spark, rules, urls):
    pages_df = with_conflicting_columns(
        create_local_df(spark, [(*row, None) for row in urls], TABLES["pages"])
    )
    assert_rows(
        classify_urls(pages_df, rules), [reference_filter_result(*row) for row in urls]
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, rules):
    pages = [
        (1, "http://a.org/1", canonical_link_tag("https://B.org/2#part")),
        (
            2,
            "http://b.org/2",
            "<meta http-equiv=refresh content='0; url=//uncrawled.net/es/'>",
        ),
        (3, "http://allowed.com/3", canonical_link_tag("http://a.org/1")),
        (4, "http://short.org/4", None),
        (5, "http://a.org/1?other", canonical_link_tag("http://allowed.com/5")),
        (6, "http://blocked.net/fr/", canonical_link_tag("http://c.org/7")),
        (7, "http://c.org/7", canonical_link_tag("/7")),
    ]
    redirects = [
        ("http://short.org/4", "http://hop.org"),
        ("http://hop.org", "http://a.org/1"),
        (None, None),
    ]
    redirects_df = create_local_df(spark, redirects, "url STRING, target STRING")
    verdicts_df = classify_urls(
        create_local_df(spark, pages, TABLES["pages"]), rules, redirects_df
    )
    expected = [
        (page_id, "allow" if page_id == 3 else "block", "uncrawled.net/es/")
        for page_id in (1, 2, 3, 4)
    ]
    expected += [
        (5, "allow", None),
        (6, "block", "blocked.net/fr/"),
        (7, "block", "blocked.net/fr/"),
    ]
    assert_rows(verdicts_df.select("page_id", "verdict", "blocked_alias"), expected)


def test_alias_extraction_matches_browser_parsing(spark):
    target_by_html = {
        "<LINK HREF='../c?x=1&amp;y=2&copy=3' REL='next Canonical'/>": "http://h.org/c?x=1&y=2&copy=3",
        '<base href="//other.org/d/"><link title="a>b" rel=canonical href=e>': "http://other.org/d/e",
        "<p>" * 100_000
        + """<meta content="5;URL='f'" http-equiv="Refresh">""": "http://h.org/a/f",
        f"<!-- {canonical_link_tag('x')} --><script>'{canonical_link_tag('y')}'</script>": None,
        "<meta http-equiv=refresh content=30><link rel=icon href=canonical.png>": None,
        canonical_link_tag("http://[broken"): None,
    }
    pages_df = create_local_df(
        spark,
        [(0, "http://h.org/a/b", html) for html in target_by_html],
        TABLES["pages"],
    )
    assert_rows(
        extract_url_aliases(pages_df).select("target"),
        zip(filter(None, target_by_html.values())),
    )


def test_allow_rule_wins_ties_and_invalid_verdict_raises(spark):
    pages_df = create_local_df(spark, [(1, "http://a.b.org/x/", None)], TABLES["pages"])
    tied_rules_df = build_url_rules(
        spark, allow=["b.org/x/"], block=["a.b.org/", "b.org/x/"]
    )
    assert_rows(
        classify_urls(pages_df, tied_rules_df).select("rule", "verdict"),
        [("b.org/x/", "allow")],
    )
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        classify_urls(
            pages_df,
            create_local_df(spark, [("org/", "deny")], "rule STRING, verdict STRING"),
        ).collect()
