"""The join on hash prefixes decides every URL as trying all rules would."""

import random
import re

import pytest
from kindred.llm.queries import URL_RULES
from kindred.llm.url_filter import apply_url_rules
from kindred.sources.tables import create_small_dataframe
from tests.llm.corpus import count_by_row, with_clashing_columns, get_executed_plan


def run_url_filter(spark, urls, rules, **options):
    pages = with_clashing_columns(
        create_small_dataframe(spark, [(url,) for url in urls], "url STRING")
    )
    found = apply_url_rules(
        pages,
        create_small_dataframe(
            spark, rules, "host STRING, path STRING, verdict STRING"
        ),
        **options,
    )
    return found.select("url", "host", "path", "rule", "verdict")


def brute_force_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    fitting = [
        (len(domain + start), len(domain), verdict, domain + start)
        for domain, start, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(start)
    ]
    *_, verdict, rule = max(fitting, default=("block", None))
    return url, host, path, rule, verdict


def test_worked_examples(spark):
    # These addresses are made up for the test.
    expected = [
        (
            "https://Blog.Example.com/en/a?b",
            "blog.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("ftp://É.NET/fr/x://y#z", "É.net", "/fr/x://y", "net/fr/", "block"),
        (
            f"a://{'a.' * 9000}net/es/{'b/' * 9000}",
            f"{'a.' * 9000}net",
            f"/es/{'b/' * 9000}",
            "net/es/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    found = run_url_filter(spark, [row[0] for row in expected], URL_RULES)
    assert count_by_row(found) == count_by_row(expected)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(found))


def test_incomplete_contradictory_and_missing_rules(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("b", "/", None),
    ]
    expected = [("s://a", "a", "", "a", "block"), ("s://b/", "b", "/", None, "allow")]
    assert count_by_row(
        run_url_filter(spark, ["s://a", "s://b/"], rules)
    ) == count_by_row(expected)
    assert count_by_row(run_url_filter(spark, ["s://b/"], [])) == count_by_row(
        expected[1:]
    )
    with pytest.raises(Exception, match="one of the verdicts"):
        run_url_filter(spark, [], [("a", "/", "deny")])
