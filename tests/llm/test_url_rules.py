"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from tallyhouse.llm.url_rules import apply_url_rules, build_rule_table
from tests.builders import collect_by_key
from tests.llm.samples import (
    with_conflicting_columns,
    canonicalize_rows,
    get_physical_plan,
)

PAGE_SCHEMA = "page_id long, url string"


def reference_url_decision(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), action, domain + path_prefix)
        for action, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, action, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, action


@pytest.mark.usefixtures("tiny_keys_are_hot")
def test_selects_longest_match_among_nested_rules(spark):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def generate_path():
        return (
            "/" + "".join(rng.choices("ab/é\U0010ffff", k=rng.randint(0, 4)))
            if rng.random() < 0.9
            else ""
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(200)
    ]
    pages = [
        (
            page_id,
            f"http://{generate_host()}{generate_path()}{rng.choice(['', '?a/b', '#b'])}",
        )
        for page_id in range(1500)
    ]
    rules_df = spark.createDataFrame(rules, "action string, host string, path string")
    actual = apply_url_rules(
        spark.createDataFrame(pages, PAGE_SCHEMA), rules_df
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        (page_id, *reference_url_decision(url, rules)) for page_id, url in pages
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rules = [
        ("allow", "org", "/"),
        ("block", "example.org", "/es/"),
        ("allow", "example.org", "/es/"),
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://EXAMPLE.org/es/",
        "http://example.org",
        "http://Éxample.org/es/",
    ]
    urls += [
        "http://badexample.org/es/",
        "http://example.org:80/es/",
        "http://a.net/?to=http://example.org/es/",
    ]
    urls += [
        "http://example.org/ES/",
        "http://example.org/es/" + "x" * 500_000,
        "http://" + "a." * 50_000 + "org/\n",
    ]
    pages = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, rules), carry=["page_id", "rule"]
    )
    assert result_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    expected = [
        (page_id, *reference_url_decision(url, rules)) for page_id, url in pages
    ]
    assert canonicalize_rows(result_df.collect()) == canonicalize_rows(expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_handles_incomplete_rules_and_bare_hosts(spark):
    rules = [
        ("block", "Bad.org", None),
        ("block", None, "/"),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    pages_df = spark.createDataFrame(
        [(1, "http://user@www.bad.org.:8080"), (2, "http://good.org/")], PAGE_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, rules), bare_hosts=True
    )
    assert collect_by_key(result_df, "host", "rule") == {
        "www.bad.org": "bad.org",
        "good.org": None,
    }
    assert collect_by_key(result_df, "page_id", "verdict") == {1: "block", 2: "allow"}


def test_handles_empty_rules_or_pages(spark):
    pages_df = spark.createDataFrame([(1, "http://a.org/")], PAGE_SCHEMA)
    assert collect_by_key(
        apply_url_rules(pages_df, build_rule_table(spark, []), default="block"),
        "page_id",
        "verdict",
    ) == {1: "block"}
    assert (
        apply_url_rules(
            pages_df.limit(0), build_rule_table(spark, [("allow", "org", "/")])
        ).collect()
        == []
    )
