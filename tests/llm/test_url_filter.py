"""Tests for URL filtering against a brute-force reference. All URLs are synthetic."""

from itertools import product

import pytest

from lodesift.llm.queries import URL_RULES
from lodesift.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.helpers import rows, table
from tests.llm import brute_force
from tests.llm.samples import sort_records, with_colliding_columns

HOSTS = [
    "org",
    "a.b.EXAMPLE.org",
    "badexample.org",
    "example.org:80",
    "x.com",
    "É.com",
    ".com",
    "",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/",
    "/en/12?x=/",
    "/fr/é",
    "/de/#x",
    "?/de/",
    "/a://b.org/\n",
]
PATHS += [
    "/./de/..",
    "/./de/a/..",
    "/../../de/.",
    "/a//../de/",
    "/a/%2E%2e/de/",
    "/..de/",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "://",
    "://" + "a." * 5_000 + "org/" + "b" * 50_000,
]


def pages(spark, records):
    return with_colliding_columns(table(spark, "page_id long, url string", records))


@pytest.mark.parametrize(
    "prefix_bytes", [4, 1], ids=["usual prefixes", "colliding prefixes"]
)
def test_verdicts_match_brute_force(spark, prefix_bytes):
    rules = [*URL_RULES, *[("block", f"host{n}.net", "/") for n in range(600)]]
    records = [*enumerate(URLS), (0, URLS[0]), (None, URLS[13])]
    inputs = pages(spark, records), table(spark, RULE_SCHEMA, rules)
    result_df = filter_urls(*inputs, prefix_bytes=prefix_bytes).drop("evaded_rule")
    assert rows(result_df) == sort_records(
        (n, *brute_force.url_verdict(url, rules)) for n, url in records
    )


def test_rule_precedence_prefers_longer_host_then_block(spark):
    rules = [("block", "net", "/ab"), ("allow", "X.net", "/"), ("allow", "y.net", None)]
    rules += [("block", "y.net", ""), ("block", None, "/"), (None, "net", "/abcdef")]
    urls = ["://x.net/abcdef", "://y.net", "://z.net/"]
    result_df = filter_urls(
        pages(spark, enumerate(urls)), table(spark, RULE_SCHEMA, rules), "ask"
    )
    expected = [(0, "x.net/", "allow"), (1, "y.net", "block"), (2, None, "ask")]
    assert rows(result_df, "page_id", "rule", "verdict") == expected


def test_obfuscated_url_gets_verdict_of_evaded_rule(spark):
    urls = [
        "://x.com:8080/de/",
        "://me@x.com./de/a",
        "://x.com//./de/",
        "://x.com/%64e/",
    ]
    urls += ["://x.com/a/../de/p", "://x.com/de/", "://x.com/%zz"]
    result_df = filter_urls(
        pages(spark, enumerate(urls)), table(spark, RULE_SCHEMA, URL_RULES)
    )
    assert rows(result_df.drop("host", "path")) == [
        *[(n, None, "block", "com/de/") for n in range(5)],
        (5, "com/de/", "block", None),
        (6, None, "allow", None),
    ]


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        rows(filter_urls(pages(spark, []), table(spark, RULE_SCHEMA, URL_RULES))) == []
    )
    result_df = filter_urls(
        pages(spark, [(1, "://a/b")]), table(spark, RULE_SCHEMA, [])
    )
    assert rows(result_df) == [(1, "a", "/b", None, "allow", None)]
