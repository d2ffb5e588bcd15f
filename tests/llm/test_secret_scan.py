"""Compare secret scanning with a plain regex scan. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    candidate_texts,
    find_secrets,
    redact_secrets,
    trigram_postings,
)
from nightledger.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_trigram_query,
    trigrams_of,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_prose,
)

HEX = "0123456789abcdef" * 2
FAKE_SECRETS = {
    "assign": 'API_Key" : "made.up/value"',
    "access": "AKIA" + "MADEUP" * 2,
    "hex": HEX,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "MadeUp" * 6,
    "slack_token": "xoxb-" + "made-up-" * 2,
    "google_key": "AIza" + "MadeUp_" * 5,
    "stripe_key": "sk_live_" + "MadeUp" * 3,
    "web_token": "eyJmadeup000.eyJmadeup000.madeup000",
    "bearer": "Bearer " + "madeup" * 4,
    "url_login": "https://user:madeup@example.org/",
}


def brute_force(text, rules=DEFAULT_RULES):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def admits(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        admits(part, text) for part in query.parts
    )


def test_builds_expected_trigram_queries():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    alternation = AnyOf(frozenset({"abc", "xyz"}))
    assert build_trigram_query(r"(abc|xyz)+\d*key") == AllOf(
        frozenset({alternation, "key"})
    )
    for pattern in (
        "[0-9a-f]{32,}",
        "abc|x",
        "(abc)?",
        r"\p{L}abc",
        "[a[b]]def",
        "(?x)abc",
        "éab",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    unindexed = [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]


ATOMS = st.sampled_from(r"a B ab cab abc [ab] [^a] [a-c] . \b (?=a)".split())
QUANTIFIERS = st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4}"])
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds("(?:{}){}".format, inner, QUANTIFIERS),
    ),
    max_leaves=6,
)


@given(PATTERNS, st.lists(st.text("abBc ", max_size=10), min_size=20, max_size=20))
@settings(deadline=None, max_examples=300)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        admits(query, match[0])
        for text in texts
        for match in re.finditer(pattern, text)
    )


def test_spans_match_brute_force_scan(spark):
    rng = random.Random(0)
    parts = [
        *FAKE_SECRETS.values(),
        "token",
        "PASSWD",
        "=",
        " = ",
        "'",
        "short",
        "😀 ",
        " é ",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=n % 12)) for n in range(300)]
    texts += [
        "token=token = abcdefghij",
        HEX[:31],
        "AKIA" + "A" * 11,
        "to\u212aen=abcdefghij",
    ]
    texts += ["😀" * offset + " secret=abcdefgh" for offset in range(1015, 1026)]
    texts += [
        f"{generate_prose(1, 30_000)} {HEX}",
        f"é {HEX} " * 3000,
        *FAKE_SECRETS.values(),
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = collect_by_id(find_secrets(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id].secrets == brute_force(text), text[:200]
    assert all(brute_force(text)[0][-1] == kind for kind, text in FAKE_SECRETS.items())


def test_private_keys_are_fully_redacted(spark):
    body = "bWFkZSB1cA" * 6 + "\n" + "bWFkZSB1cA" * 6 + "\nbWFkZQ=="
    encrypted = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00AA\n\n{body}"

    def make_armored_key(label, content, include_footer=True):
        return (
            f"-----BEGIN {label}-----\n{content}"
            + f"\n-----END {label}-----" * include_footer
        )

    keys = [
        make_armored_key(label, content, include_footer).replace("\n", line_break)
        for label, content in [
            ("PRIVATE KEY", body),
            ("RSA PRIVATE KEY", encrypted),
            ("PGP PRIVATE KEY BLOCK", f"Version: Made-Up 1.0\n\n{body}\n=AbCd"),
        ]
        for include_footer in (True, False)
        for line_break in ("\n", "\r\n  ", "\\n")
    ]
    prefix = "Žofie sent "
    suffix = "\nThat is all - for now.\n" + make_armored_key("PUBLIC KEY", body)
    docs = make_documents_df(
        spark, [f"{prefix}{key}{suffix}" for key in [*keys, keys[3] + "\nAA" * 50_000]]
    )
    assert {row.text for row in redact_secrets(docs).collect()} == {
        f"{prefix}[SECRET]{suffix}"
    }
    rows_by_id = collect_by_id(find_secrets(docs))
    assert [rows_by_id[n].secrets for n in range(len(keys))] == [
        [(11, 3, 11 + len(key), "private_key")] for key in keys
    ]


def test_base_rules_find_expected_spans(spark):
    expected = {
        "😀 PassWd': 'abcd.efg' token=1234567": [(2, 20, "assign")],
        "apikey = a/b+c=d_e-f api-key=abcdefgh": [(0, 20, "assign")],
        "xAKIAMADEUPMADEUP0x AKIAMADEUPMADEU": [(1, 18, "access")],
        f"G{HEX}0G {HEX[1:]} {HEX.upper()}": [(1, 34, "hex")],
    }
    rows_by_id = collect_by_id(
        find_secrets(make_documents_df(spark, expected), BASE_RULES)
    )
    spans = [
        [(span.start, span.end, span.kind) for span in rows_by_id[n].secrets]
        for n in range(4)
    ]
    assert spans == list(expected.values())


def test_only_texts_with_all_trigrams_are_candidates(spark):
    queries = [build_trigram_query("secret"), build_trigram_query("AKIA")]
    docs = make_documents_df(
        spark, ["SECRET", "sec ecr cre ret", "secre", "akia", "plain", "akia"]
    )
    postings = trigram_postings(docs, set().union(*map(trigrams_of, queries)))
    actual = sorted(row.admits for row in candidate_texts(postings, queries).collect())
    assert actual == [[False, True], [True, False], [True, False]]


def test_scan_plan_has_no_python_udfs(spark):
    docs = make_documents_df(spark, ["a"])
    for result in (redact_secrets(docs), trigram_postings(docs, ["abc"])):
        assert not re.search("Python|Pandas|MapInArrow", get_executed_plan(result))


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected = {
        f"😀 token={HEX}\ufeff and {HEX}": "😀 [SECRET]\ufeff and [SECRET]",
        f"secret=x{HEX}y{HEX}z!": "[SECRET]!",
        f"{HEX}AKIAMADEUPMADEUP": "[SECRET][SECRET]",
        "\ufeffclean": "\ufeffclean",
        "": "",
        None: None,
    }
    docs = make_documents_df(
        spark, expected, n_chars=[-1] * 6, secrets=[1] * 6, _secrets=[2] * 6
    )
    result = redact_secrets(docs, length="n_chars")
    assert result.schema == docs.schema
    assert sorted(result.collect()) == [
        (n, redacted, -1 if original == redacted else len(redacted), 1, 2)
        for n, (original, redacted) in enumerate(expected.items())
    ]


@pytest.mark.parametrize("rules", [BASE_RULES, [SecretRule("pin", r"\d{4}")], []])
def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, rules):
    texts = [f"token={HEX}"] * 3 + [None]
    colliding_columns = dict.fromkeys(
        ("secrets", "text_key", "_candidate", "col", "start"), [0] * 4
    )
    rows = find_secrets(
        make_documents_df(spark, texts, [1, 1, None, None], **colliding_columns), rules
    ).collect()
    assert sorted(row.secrets for row in rows) == sorted(
        brute_force(t, rules) for t in texts
    )
