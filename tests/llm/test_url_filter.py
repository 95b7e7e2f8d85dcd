"""Tests for URL filtering rules and path templates. All hosts are fictitious."""

import random

from pyspark.sql.functions import col

from chalkline.llm.queries import URL_RULES, url_verdicts
from chalkline.llm.url_filter import filter_urls, fit_templates
from tests.llm.corpus import frame, with_conflicting_columns, word
from tests.results import assert_matches_sql_definition, collect_by_key, values

LABELLED_SCHEMA = "url string, unwanted boolean"


def test_rules_match_sql_definition_on_sample_pages(spark, sample_dir):
    verdicts = url_verdicts(spark, sample_dir).cache()
    assert_matches_sql_definition(
        verdicts.select("page_id", "host", "path", "rule"),
        "url_rule_matches",
        sample_dir,
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert set(values(verdicts, "rule", "verdict")) == {
        *verdict_by_rule.items(),
        (None, "allow"),
        (None, "block"),
    }


def test_templates_classify_unseen_urls_per_host(spark):
    rng = random.Random(13)
    rows = [("http://few.test/a", True), ("http://shop.test/tag/x", None)]
    for n in range(60):
        rows += [
            (f"http://shop.test/tag/{word(rng)}", True),
            (f"http://shop.test/search/{word(rng)}", n > 0),
            (f"http://shop.test/news/{n}/{word(rng)}", n == 0),
            *(
                (f"http://wiki.test/{word(rng)}/{view}", view == "edit")
                for view in ("edit", "read", "talk")
            ),
            *((f"http://blog.test/tag/{word(rng)}", False) for _ in range(4)),
        ]
    tree = fit_templates(frame(spark, rows, LABELLED_SCHEMA), col("unwanted"))
    expected = {
        "http://shop.test/tag/new": ("block", "/{search/ and 1 alike}*"),
        "http://SHOP.test/search/new?q=1": ("block", "/{search/ and 1 alike}*"),
        "http://shop.test/news/777/new": ("allow", "/news/*/*"),
        "http://wiki.test/unseen/edit": ("block", "/*/edit"),
        "http://wiki.test/unseen/read": ("allow", "/*/{read and 1 alike}"),
        "http://blog.test/tag/new/and/far/deeper": ("allow", "/*/"),
        "http://few.test/": ("allow", "/"),
        "http://few.test/b": ("allow", "/*"),
        "http://unknown.test/tag/new": ("allow", None),
    }
    result = filter_urls(frame(spark, [(url,) for url in expected], "url string"), tree)
    assert collect_by_key(result, "url", "verdict", "template") == expected


def test_handles_edge_case_urls_with_tree_fitted_without_labels(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "://NET/": ("net", "/", "net/", "block"),
        "x://É.Example.net/en/a\nb#/de/": (
            "É.example.net",
            "/en/a\nb",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://a.com?to=http://b.net/": ("a.com", "", None, "allow"),
        "http://a.org" + "/b" * 20_000: ("a.org", "/b" * 20_000, None, "allow"),
    }
    urls = with_conflicting_columns(
        frame(spark, [(url, None) for url in expected] * 2, LABELLED_SCHEMA),
        "HOST",
        "input",
        "a.b",
    )
    tree = fit_templates(urls, col("unwanted"))
    result = filter_urls(urls, tree, URL_RULES)
    assert result.columns[:5] == ["url", "unwanted", "input", "a.b", "host"]
    assert result.count() == 2 * len(expected)
    assert (
        collect_by_key(result.distinct(), "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert filter_urls(urls.limit(0), tree).isEmpty()
