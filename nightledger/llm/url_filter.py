"""Allow or block URLs using pattern rules, each indexed by its rarest literal token.

A *token* is a maximal run of ASCII letters and digits, lowercased. Spark counts how many URLs
contain each rule token, and every rule is indexed by the rarest of its required tokens. Joining
each URL's tokens to this inverted index yields a few candidate rules, and only their regexes are
evaluated. The index has one entry per rule, and all URL processing stays in the JVM.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import evaluate_once
from nightledger.llm.frames import materialize_lookup, unique_column_name, sanitize_text
from nightledger.llm.sieve import look_up

ALLOW, BLOCK = "allow", "block"

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
TOKEN = "[A-Za-z0-9]+"

# Catch-all join key for rules without tokens, which makes them candidates for every URL.
EVERY_URL = ""

# Matches the part of a normalized URL before the host or one of its parent domains.
SUBDOMAIN_PREFIX = r"\A(?:[^/?#]*\.)?"
END = r"(?![\s\S])"
SEPARATOR = f"(?:[^A-Za-z0-9]|{END})"

# Ad-block list syntax that cannot be evaluated against a normalized URL.
UNSUPPORTED_SYNTAX = {
    r"\A(?:[!#\[]|\s*\Z)": "a comment",
    r"#[@?$%]?#": "a rule for page elements",
    r"\$~?[\w-]+(?:=|,|\Z)": "a rule with options",
    r"\A(?:@@)?\|(?!\|)": "a rule anchored at the scheme",
    r"\A(?:@@)?/.*[\\\[({+].*/\Z": "a regular expression",
    r"\s": "text with white space",
}
HOSTS_FILE_LINE = re.compile(r"(?:0\.0\.0\.0|127\.0\.0\.1)\s+([^#]*)")

# Words that mark a host as gambling, adult content, drug sales, spam or advertising.
BLOCKED_HOST_WORDS = (
    *("bets", "betting", "casino", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("linkfarm", "spam", "warez"),
    *("ads", "adserver", "popunder", "tracker"),
)

# Path patterns for non-content pages.
BLOCKED_PATHS = (
    "/wp-admin/",
    "/wp-login.php^",
    "/cgi-bin/",
    "/checkout/*?",
    "^add-to-cart=",
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns ``verdict`` to any normalized URL with a match of the Java ``regex``.

    A normalized URL starts at the lowercased host. Every match must contain all ``tokens``.
    """

    name: str
    verdict: str
    regex: str
    tokens: frozenset[str]


def build_site_rules(sites: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Build rules from pairs such as ``("block", "example.org/forum/")``, longest site first.

    Each rule matches its host and all subdomains when the URL's path starts with the rule's path.
    """
    rules = []
    for verdict, site in sorted(sites, key=lambda rule: -len(rule[1])):
        host, slash, path = site.partition("/")
        regex = (
            SUBDOMAIN_PREFIX
            + re.escape(host.lower())
            + r"(?![^/?#])"
            + re.escape(slash + path)
        )
        rules.append(UrlRule(site, verdict, regex, _whole_tokens(f"{host}/{path}*")))
    return rules


def pattern_rule(pattern: str) -> UrlRule:
    """Parse an ad-block pattern into a rule that matches ASCII letters case-insensitively.

    The rule blocks by default and allows with a leading ``@@``. ``||`` anchors it at the host or a
    parent domain, and a trailing ``|`` at the end. ``*`` matches any text, and ``^`` the end or any
    non-alphanumeric character. Patterns matching ``UNSUPPORTED_SYNTAX`` raise ``ValueError``.
    """
    for syntax_regex, description in UNSUPPORTED_SYNTAX.items():
        if re.search(syntax_regex, pattern):
            raise ValueError(f"{pattern!r} is {description}, which is not supported.")
    body = pattern.removeprefix("@@")
    host_anchor = body.startswith("||")
    end_anchor = body.endswith("|")
    body = body.removeprefix("||").removesuffix("|")
    first, *rest = (
        SEPARATOR.join(map(re.escape, part.split("^"))) for part in body.split("*")
    )
    groups = [
        (SUBDOMAIN_PREFIX if host_anchor else r"\A.*?") + first,
        *(f".*?{part}" for part in rest),
    ]
    groups[-1] += END if end_anchor else ""
    # Atomic groups avoid backtracking: a part's earliest match is never worse than a later one.
    regex = "(?is)" + "".join(f"(?>{group})" for group in groups)
    tokens = _whole_tokens(
        ("" if host_anchor else "*") + body + ("" if end_anchor else "*")
    )
    return UrlRule(pattern, ALLOW if pattern.startswith("@@") else BLOCK, regex, tokens)


class RuleList(NamedTuple):
    """Parsed ``rules``, plus the reason for each ``skipped`` line, keyed by line number."""

    rules: list[UrlRule]
    skipped: dict[int, str]


def parse_rule_list(text: str) -> RuleList:
    """Parse an ad-block list or hosts file. Allow rules sort first, so they take precedence."""
    rules, skipped = [], {}
    for line_number, line in enumerate(
        map(str.strip, text.lstrip("\N{BOM}").splitlines()), 1
    ):
        if hosts_match := HOSTS_FILE_LINE.match(line):
            rules += build_site_rules((BLOCK, host) for host in hosts_match[1].split())
        elif line and not re.match(r"[!\[]|#(?![@?$%]?#)", line):
            try:
                rules.append(pattern_rule(line))
            except ValueError as error:
                skipped[line_number] = str(error)
    return RuleList(sorted(rules, key=lambda rule: rule.verdict != ALLOW), skipped)


def host_word_rule(word: str) -> UrlRule:
    """Build a rule that blocks hosts containing ``word`` as a whole token."""
    regex = rf"(?i)\A[^/?#]*?(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])"
    return UrlRule(f"host:{word}", BLOCK, regex, _whole_tokens(word))


def _whole_tokens(pattern: str) -> frozenset[str]:
    """Return the tokens in ``pattern``, skipping those next to a ``*`` as they may be partial."""
    candidates = re.findall("[A-Za-z0-9*]+", pattern)
    return frozenset(token.lower() for token in candidates if "*" not in token)


DEFAULT_RULES = (
    *map(host_word_rule, BLOCKED_HOST_WORDS),
    *map(pattern_rule, BLOCKED_PATHS),
)


def parse_url(url_col: str = "url") -> dict[str, Column]:
    """Split a URL into ``host``, ``path`` and ``rest``; all empty if it is null or lacks ``://``."""
    host, path, rest = (
        F.regexp_extract(sanitize_text(url_col), URL_PARTS, i) for i in (1, 2, 3)
    )
    return {
        "host": F.translate(host, UPPER_CASE, UPPER_CASE.lower()),
        "path": path,
        "rest": rest,
    }


def count_tokens(
    df: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> dict[str, int]:
    """Count the URLs that contain each token used by ``rules``."""
    tokens = pa.array(
        sorted(set().union(*(rule.tokens for rule in rules))), pa.string()
    )
    lookup_df = df.sparkSession.createDataFrame(pa.table({"token": tokens}))
    tokens_df = df.select(F.explode(_tokenize(_normalize_url(url_col))).alias("token"))
    return dict(
        tokens_df.join(materialize_lookup(lookup_df), "token", "semi")
        .groupBy("token")
        .count()
        .collect()
    )


def index_rules(
    rules: Sequence[UrlRule], url_counts: Mapping[str, int]
) -> dict[str, list[int]]:
    """Group rule indices by each rule's rarest token, breaking ties by fewest indexed rules."""
    index = defaultdict(list)

    def cost(token: str) -> tuple[int, int, str]:
        return url_counts.get(token, 0), len(index.get(token, ())), token

    for rule_id, rule in enumerate(rules):
        index[min(rule.tokens, key=cost, default=EVERY_URL)].append(rule_id)
    return dict(index)


def join_candidate_rules(
    df: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Join each normalized URL (``address``) to its candidate rules' ``number`` and fields."""
    index = index_rules(rules, count_tokens(df, rules, url_col))
    entries = [
        (
            token,
            rule_id,
            rules[rule_id].name,
            rules[rule_id].verdict,
            rules[rule_id].regex,
        )
        for token, rule_ids in index.items()
        for rule_id in rule_ids
    ]
    schema = "token string, number int, name string, verdict string, regex string"
    index_df = materialize_lookup(df.sparkSession.createDataFrame(entries, schema))
    urls_df = df.select(evaluate_once(_normalize_url(url_col)).alias("address"))
    token = F.explode(F.array_append(_tokenize(F.col("address")), EVERY_URL))
    return urls_df.withColumn("token", token).join(index_df, "token").drop("token")


def filter_urls(
    df: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_RULES,
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, first matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and the path from there
    to ``?``, ``#`` or the end. If no rule matches, ``rule`` is null and the verdict is ``default``,
    except that null URLs and URLs without a host are blocked. All rows are kept, including
    duplicates, and existing columns with these names are replaced. Empty input returns no rows.
    """
    matches_df = join_candidate_rules(df, rules, url_col).filter(
        F.regexp_like("address", F.col("regex"))
    )
    first_match = F.min(F.struct("number", "name", "verdict")).alias("rule")
    parts = parse_url(url_col)
    match_col = unique_column_name(df, "judged")
    joined_df = look_up(
        df,
        _normalize_url(url_col),
        matches_df.groupBy("address").agg(first_match),
        match_col,
    )
    rule = F.col(match_col)["rule"]
    fallback = F.when(parts["host"] == "", BLOCK).otherwise(default)
    new_columns = {
        "host": parts["host"],
        "path": parts["path"],
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], fallback),
    }
    return joined_df.withColumns(new_columns).drop(match_col)


def _tokenize(normalized_url: Column) -> Column:
    tokens = F.regexp_extract_all(normalized_url, F.lit(TOKEN), 0)
    return F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))


def _normalize_url(url_col: str) -> Column:
    return F.concat(*parse_url(url_col).values())
