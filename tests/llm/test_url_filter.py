"""Tests for the URL filter's range join, checked against brute-force rule matching."""

import random
from collections import Counter

from fadeout.functions.frames import create_report_df
from fadeout.llm.queries import URL_RULES
from fadeout.llm.url_filter import RULE_SCHEMA, filter_allowed_pages, apply_url_rules
from tests.llm.support import collect_multiset
from tests.support import setting

CASES = [
    (None, "", "", None, "allow"),
    ("example.net/x", "", "", None, "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.network/", "a.network", "/", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    (
        "http://WWW.É.Example.NET/en/a?b#c",
        "www.É.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.com?x=http://a.net/", "example.com", "", None, "allow"),
    (
        "x://m.example.com/de/\n" + "😀" * 9000,
        "m.example.com",
        "/de/\n" + "😀" * 9000,
        "example.com/de/",
        "block",
    ),
    ("https://a.b.org/fr/#top", "a.b.org", "/fr/", "org/fr/", "allow"),
]


def make_pages_df(spark, rows):
    schema = "page_id long, url string, host string, page string, key string"
    return create_report_df(spark, [(*row, "h", "p", "k") for row in rows], schema)


def test_example_urls_match_expected_rules(spark):
    indexed_cases = [*enumerate(CASES), (3, CASES[3]), (None, CASES[3])]
    pages_df = make_pages_df(
        spark, [(page_id, case[0]) for page_id, case in indexed_cases]
    )
    rules_df = create_report_df(spark, URL_RULES, RULE_SCHEMA)
    assert collect_multiset(apply_url_rules(pages_df, rules_df)) == Counter(
        (page_id, *case) for page_id, case in indexed_cases
    )
    allowed = Counter(
        (page_id, case[0], "h", "p", "k")
        for page_id, case in indexed_cases
        if case[-1] == "allow"
    )
    assert collect_multiset(filter_allowed_pages(pages_df, rules_df)) == allowed


def test_url_variants_match_rules_after_normalisation(spark):
    cases = [
        ("http://a.net", "a.net", "/", "net/", "block"),
        ("http://A.net.:8080?x", "a.net", "/", "net/", "block"),
        ("http://b.org@a.net./fr/", "a.net", "/fr/", "net/", "block"),
        (
            "http://a.net@example.net:80/en/a@b:1",
            "example.net",
            "/en/a@b:1",
            "example.net/en/",
            "allow",
        ),
        ("http://[::1]:80", "[::1]", "/", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_pages_df(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    rules_df = create_report_df(spark, URL_RULES, RULE_SCHEMA)
    assert collect_multiset(
        apply_url_rules(pages_df, rules_df, normalise=True)
    ) == Counter((page_id, *case) for page_id, case in enumerate(cases))
    assert collect_multiset(
        filter_allowed_pages(pages_df, rules_df, normalise=True), "page_id"
    ) == Counter([(3,), (4,), (5,)])


def test_deeply_nested_rules_over_many_ranges_match_brute_force(spark):
    rng = random.Random(5)

    def make_host_and_path(depth):
        host = ".".join(rng.choices(["a", "ab", "a-"], k=rng.randint(1, depth)))
        return (
            host,
            ("/" + "".join(rng.choices("a/é", k=depth)))[: rng.randint(0, depth)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(4)) for _ in range(150)
    ]
    host_paths = [make_host_and_path(5) for _ in range(600)] + [("a.a", "/a")] * 300

    def find_expected_match(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (
            (best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (None, "block")
        )

    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ],
    )
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = apply_url_rules(
            pages_df,
            create_report_df(spark, [*rules, ("allow", None, "/")], RULE_SCHEMA),
            "block",
        )
    assert collect_multiset(result_df, "page_id", "rule", "verdict") == Counter(
        (page_id, *find_expected_match(*pair))
        for page_id, pair in enumerate(host_paths)
    )


def test_default_verdict_applies_when_rules_are_empty(spark):
    result_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://a.net/")]),
        create_report_df(spark, [], RULE_SCHEMA),
    )
    assert collect_multiset(result_df, "rule", "verdict") == {(None, "allow"): 1}
