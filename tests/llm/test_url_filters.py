"""Tests for URL parsing, allow/block rules and learned URL templates."""

import pytest

from codecensus.llm import url_filters
from codecensus.llm.queries import URL_RULES
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows, create_df

LABELLED_URLS_SCHEMA = "url STRING, is_bad BOOLEAN"

# url: (host, path, rule, verdict)
URL_RULE_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/1": ("", "", None, "allow"),
    "http://WWW.Example.ORG/es/1?a#b": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://a.com/fr/http://b.com/de/": (
        "a.com",
        "/fr/http://b.com/de/",
        "com/fr/",
        "allow",
    ),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://\u00c4.telecom/de/\n": ("\u00c4.telecom", "/de/\n", None, "allow"),
    "http://a.com" + "/de" * 50_000: ("a.com", "/de" * 50_000, "com/de/", "block"),
}


def create_urls_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url STRING")


@pytest.fixture(scope="module")
def tree(spark):
    def make_labelled_urls(template, n_pages, n_bad):
        return [
            (f"https://{template.format(page)}", page < n_bad)
            for page in range(n_pages)
        ]

    labelled_urls = [
        *make_labelled_urls("shop.test/ads/{}", 30, 29),
        *make_labelled_urls("shop.test/tags/{}", 30, 27),
        *make_labelled_urls("shop.test/news/{}.html", 60, 3),
        *make_labelled_urls("shop.test/blog/{}", 60, 2),
        *make_labelled_urls("shop.test/blog/{}/print", 20, 19),
        *make_labelled_urls("shop.test/blog/{}/comments", 100, 0),
        *make_labelled_urls("even.test/a/{}", 40, 4),
        *make_labelled_urls("even.test/b/{}", 40, 5),
        *[(f"https://spam.test/{'x' * length}", True) for length in range(1, 30)],
        ("https://tiny.test/1", True),
        ("https://unlabelled.test/1", None),
        (None, True),
    ]
    return url_filters.fit_templates(
        create_df(spark, labelled_urls, LABELLED_URLS_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark):
    empty_tree = url_filters.fit_templates(create_df(spark, [], LABELLED_URLS_SCHEMA))
    result_df = url_filters.with_url_verdicts(
        create_urls_df(spark, [*URL_RULE_CASES, *URL_RULE_CASES]), empty_tree, URL_RULES
    )
    expected = [(url, *outcome) for url, outcome in URL_RULE_CASES.items()]
    assert_same_rows(result_df.drop("template", "purity"), expected * 2)


def test_similar_branches_merge_and_variable_segments_become_wildcards(tree):
    assert_same_rows(
        tree.templates.drop("purity"),
        [
            ("shop.test", "/ads|.../*", 60, 56),
            ("shop.test", "/blog|.../*", 120, 5),
            ("shop.test", "/blog|.../*/print", 20, 19),
            ("shop.test", "/blog|.../*/comments", 100, 0),
            ("even.test", "/*/*", 80, 9),
            ("spam.test", "/*", 29, 29),
            ("tiny.test", "/*", 1, 1),
        ],
    )


def test_unseen_urls_are_classified_by_template(spark, tree):
    expected = {
        "shop.test/ads/777?x=1": "block",
        "shop.test/tags/new-words/": "block",
        "shop.test/news/777/print": "block",
        "shop.test/blog/777": "allow",
        "shop.test/unknown/a/b/c/d/e/f/g/h": "allow",
        "shop.test/ads/1": "allow",
        "even.test/ads/1": "allow",
        "spam.test/anything": "block",
        "spam.test/deeper/down": "block",
        "unlabelled.test/1": "allow",
    }
    urls_df = create_urls_df(spark, [f"http://{url}" for url in expected])
    rules = [url_filters.Rule("allow", "shop.test", "/ads/1")]
    rows = url_filters.with_url_verdicts(urls_df, tree, rules).collect()
    assert {row.url.removeprefix("http://"): row.verdict for row in rows} == expected


def test_one_bad_page_does_not_block_its_host(spark, tree):
    row = url_filters.with_url_verdicts(
        create_urls_df(spark, ["http://tiny.test/2"]), tree
    ).first()
    smoothing = tree.settings.smoothing
    host_purity = (1 + smoothing * 119 / 410) / (1 + smoothing)
    assert row.purity == pytest.approx((1 + smoothing * host_purity) / (1 + smoothing))
    assert row.verdict == "allow"


def test_empty_input_and_conflicting_columns(spark, tree):
    assert (
        url_filters.with_url_verdicts(create_urls_df(spark, []), tree).collect() == []
    )
    urls_df = with_conflicting_columns(create_urls_df(spark, ["http://spam.test/a"]))
    result_df = url_filters.with_url_verdicts(urls_df, tree)
    assert_columns_preserved(result_df, ["host", "template"])
    assert result_df.first().verdict == "block"
