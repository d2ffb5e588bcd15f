"""Test URL rules against known results and the rule index against brute force. All URLs are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.queries import SITES
from nightledger.llm.url_filter import (
    DEFAULT_RULES,
    join_candidate_rules,
    count_tokens,
    filter_urls,
    index_rules,
    pattern_rule,
    parse_rule_list,
    build_site_rules,
)

EXPECTED_URL_RESULTS = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://my-casino.example.com/": (
        "my-casino.example.com",
        "/",
        "host:casino",
        "block",
    ),
    "http://roads.example.net/casino": ("roads.example.net", "/casino", None, "allow"),
    "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "http://É.net/x.com/de/?u=http://com/de/": ("É.net", "/x.com/de/", None, "allow"),
    "http://a.net/WP-Admin/": ("a.net", "/WP-Admin/", "/wp-admin/", "block"),
    "example.org/es/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def make_pages_df(spark, urls):
    rows = [(url, "old", 1) for url in urls]
    return spark.createDataFrame(rows, "url string, host string, _judged int")


def test_expected_verdicts_with_duplicate_rows_and_column_name_collisions(spark):
    result = filter_urls(
        make_pages_df(spark, [*EXPECTED_URL_RESULTS] * 2),
        [*build_site_rules(SITES), *DEFAULT_RULES],
    )
    assert result.columns == ["url", "host", "_judged", "path", "rule", "verdict"]
    rows = result.collect()
    assert len(rows) == 2 * len(EXPECTED_URL_RESULTS)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == EXPECTED_URL_RESULTS


@pytest.mark.parametrize(
    "pattern, fitting, other",
    [
        ("||ads.net^", "x.ads.net/a", "roads.net/a"),
        ("/banner/*/img^", "a.net/banner/1/2/IMG?x", "a.net/banner/1/imgs"),
        (".exe|", "a.net/x.exe/y.exe", "a.net/x.exe?y"),
        ("a*b*c|", "n/abcabc", "n/abcab"),
    ],
)
def test_pattern_rule_supports_adblock_syntax(pattern, fitting, other):
    rule = pattern_rule(pattern)
    assert re.search(rule.regex, fitting) and not re.search(rule.regex, other)
    assert (rule.verdict, pattern_rule(f"@@{pattern}").verdict) == ("block", "allow")


@given(
    st.lists(st.from_regex(r"(\|\|)?[abA./^*]{1,5}\|?", fullmatch=True), max_size=12),
    st.lists(st.from_regex(r"[ab.]{1,4}(/[ab/]{0,3})?", fullmatch=True), max_size=6),
    st.lists(st.text("abA./?", max_size=8), min_size=10, max_size=10),
)
@settings(deadline=None)
def test_rule_index_has_no_false_negatives(patterns, sites, addresses):
    rules = [
        *build_site_rules(("block", site) for site in sites),
        *map(pattern_rule, patterns),
    ]
    index = index_rules(rules, {"a": 9})
    for address in addresses:
        matching_ids = {
            rule_id
            for rule_id, rule in enumerate(rules)
            if re.search(rule.regex, address)
        }
        tokens = ["", *re.findall("[a-z0-9]+", address.lower())]
        assert matching_ids <= {
            rule_id for token in tokens for rule_id in index.get(token, ())
        }


def test_selected_rules_match_brute_force(spark):
    rng = random.Random(6)

    def make_random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(3, max_length)))

    prefixes = ["", "||", "@@", "@@||"] * 3
    suffixes = ["", "", "|"]
    patterns = [
        prefix + make_random_string("abcA./^*", 7) + suffix
        for prefix in prefixes
        for suffix in suffixes
    ]
    rules = [*map(pattern_rule, patterns)]
    addresses = {make_random_string("abc./?", 12) for _ in range(2000)}
    result = filter_urls(
        make_pages_df(spark, [f"http://{address}" for address in addresses]), rules
    )
    assert {row.url[7:]: row.rule for row in result.collect()} == {
        address: next(
            (rule.name for rule in rules if re.search(rule.regex, address)), None
        )
        for address in addresses
    }


def test_parses_rule_list_and_reports_unsupported_lines(spark):
    lines = [
        "[Adblock Plus 2.0]",
        "! A comment",
        "",
        "||ads.example^",
        "@@||ads.example/fair/",
    ]
    lines += ["# Another", "0.0.0.0 bad.example worse.example # and a third"]
    unsupported = [
        "||x.example^$script,third-party",
        "|https://y.",
        "a.example##.ad",
        "/ad\\d+/",
    ]
    rules, skipped = parse_rule_list("\n".join(lines + unsupported))
    assert list(skipped) == [8, 9, 10, 11] and "options" in skipped[8]
    urls = ["ads.example/x", "ads.example/fair/x", "www.worse.example", "x.example/"]
    result = filter_urls(
        make_pages_df(spark, [f"https://{url}" for url in urls]), rules
    )
    assert [row.verdict for row in result.collect()] == [
        "block",
        "allow",
        "block",
        "allow",
    ]


def test_rules_are_indexed_by_least_frequent_url_token(spark):
    rules = [pattern_rule(f"||shop{n}.example.com^") for n in range(2000)]
    pages = make_pages_df(spark, [f"http://shop{n}.example.com/com" for n in range(3)])
    counts = count_tokens(pages, rules)
    assert counts == {"example": 3, "com": 3, "shop0": 1, "shop1": 1, "shop2": 1}
    candidates_df = join_candidate_rules(pages, rules).select("address", "number")
    assert sorted(candidates_df.collect()) == [
        (f"shop{n}.example.com/com", n) for n in range(3)
    ]


def test_handles_long_urls_empty_rules_and_empty_input(spark):
    long_url = "http://" + "a." * 50_000 + "net/" + "a/b/" * 50_000
    rules = [pattern_rule("/a/*/b/*/a/*/c^")]
    verdicts = (
        filter_urls(make_pages_df(spark, [long_url, f"{long_url}c"]), rules)
        .select("verdict")
        .collect()
    )
    assert verdicts == [("allow",), ("block",)]
    assert (
        filter_urls(make_pages_df(spark, [long_url]), [], default="block")
        .first()
        .verdict
        == "block"
    )
    assert filter_urls(make_pages_df(spark, [])).isEmpty()
