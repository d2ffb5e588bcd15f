"""Detect and redact secrets using a trigram inverted index, in pure Spark SQL.

A single pass indexes the trigrams the rules reference, at a cost independent of the number of
rules. Intersecting the postings gives the candidate texts for each rule, and its regex runs only
on those. A rule with no required trigrams runs on every text.
"""

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.columns import evaluate_once, alias_columns
from nightledger.llm.frames import unique_column_name, sanitize_text
from nightledger.llm.sieve import look_up
from nightledger.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)

# Index text in chunks that overlap by two characters, so that exploding into trigrams never
# copies a long text onto each row.
OVERLAPPING_CHUNK_PATTERN = r"(?s)(?=(.{1,1026})).{1,1024}"

SPANS_TYPE = "array<struct<start:int, rule:int, end:int, kind:string>>"
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects the leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` is
    shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

_KEY_LABEL = "[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY_WITH_FOOTER = f"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"

# For a truncated key, the match covers headers, long base64 runs and base64-only lines.
# Line breaks may be escaped, as in JSON.
_LINE_BREAK = r"(?:[\r\n]|\\[nr])"
_KEY_LINES = (
    r"(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset): [^\r\n\\]*+"
    r"|(?:\s|\\[nr])*+[A-Za-z0-9+/=]{24,}+"
    rf"""|(?:[ \t]*+{_LINE_BREAK})++[ \t]*+[A-Za-z0-9+/=]++(?=[ \t]*+(?:{_LINE_BREAK}|["']|\.\.\.|$)))*+"""
)

# Rules for the documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_KEY_BODY_WITH_FOOTER}|{_KEY_LINES})",
    ),
    SecretRule(
        "github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}|\bgithub_pat_[A-Za-z0-9_]{22,}"
    ),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def trigram_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build an inverted index of ASCII ``trigrams`` as distinct (``trigram``, ``text_key``) rows.

    Texts are keyed by hash and lowercased for indexing, so duplicates share their postings. A hash
    collision can only add false-positive candidates.
    """
    chunk = F.explode(
        F.regexp_extract_all(sanitize_text(), F.lit(OVERLAPPING_CHUNK_PATTERN), 1)
    )
    chunks = docs.select(_text_key().alias("text_key"), "text").select(
        "text_key", chunk
    )
    # Cast to binary: slicing by byte takes constant time, unlike slicing by character.
    content = F.lower("col").cast("binary")
    chunks = chunks.select("text_key", evaluate_once(content).alias("content"))
    start = F.explode(F.sequence(F.lit(1), F.length("content")))
    return (
        chunks.withColumn("start", start)
        .select(
            F.expr("string(substring(content, start, 3))").alias("trigram"), "text_key"
        )
        .filter(F.col("trigram").isin(sorted(trigrams)))
        .distinct()
    )


def candidate_texts(postings: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``text_key`` matching any query, with one match flag per query in ``admits``."""

    def to_expr(query: Query) -> Column:
        if isinstance(query, str):
            return F.array_contains("held", query)
        exprs = [
            to_expr(part)
            for part in sorted(query.parts, key=lambda p: sorted(trigrams_of(p)))
        ]
        return reduce(
            operator.and_ if isinstance(query, AllOf) else operator.or_, exprs
        )

    return (
        postings.groupBy("text_key")
        .agg(F.collect_list("trigram").alias("held"))
        .select("text_key", F.array(*map(to_expr, queries)).alias("admits"))
        .filter(F.array_contains("admits", True))
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    column: str = "secrets",
) -> DataFrame:
    """Add ``column`` with the ``start``, ``end``, ``kind`` and ``rule`` index of every secret.

    Each span covers a full match, as 0-based, end-exclusive code point offsets into the full text.
    Spans are sorted by start, then rule, and spans from different rules may overlap. Null or empty
    text has no spans. Only ``text`` is read; all rows are kept, including duplicates, and an
    existing column of the same name is replaced. Empty input returns no rows.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    indexed = [query for query in queries if query != MATCH_ALL]
    candidate_col = unique_column_name(docs, "candidate")
    if indexed:
        postings = trigram_postings(docs, set().union(*map(trigrams_of, indexed)))
        docs = look_up(
            docs, _text_key(), candidate_texts(postings, indexed), candidate_col
        )

    no_spans = F.array().cast(SPANS_TYPE)
    rule_spans = []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = (
            F.lit(True)
            if query == MATCH_ALL
            else F.col(candidate_col)["admits"][indexed.index(query)]
        )
        has_match = is_candidate.eqNullSafe(True) & sanitize_text().rlike(rule.pattern)
        rule_spans.append(
            F.when(has_match, _find_rule_spans(rule, rule_index)).otherwise(no_spans)
        )
    spans = F.sort_array(F.concat(no_spans, *rule_spans))
    return docs.withColumn(column, evaluate_once(spans)).drop(candidate_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
    length: str | None = None,
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, merging overlapping secrets into one mask.

    If ``length`` names a column, it is updated with the new character count. All rows and columns
    are kept. Rows without secrets, including those with null text, are unchanged.
    """
    spans_col = unique_column_name(docs, "secrets")
    changed = F.size(spans_col) > 0
    masked = _let(
        F.encode(sanitize_text(), "UTF-32"),
        lambda utf32: _mask_spans(utf32, F.col(spans_col), mask),
    )
    docs = find_secrets(docs, rules, spans_col)
    docs = docs.withColumn("text", F.when(changed, masked).otherwise(F.col("text")))
    if length:
        docs = docs.withColumn(
            length, F.when(changed, F.length("text")).otherwise(F.col(length))
        )
    return docs.drop(spans_col)


def _find_rule_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans. End offsets are the cumulative sum of gap and match lengths."""

    def lengths(group: int) -> Column:
        matches = F.regexp_extract_all(sanitize_text(), F.lit(rule.pattern), group)
        return F.transform(matches, lambda match: F.length(match))

    def to_spans(sizes: Column) -> Column:
        gaps = F.slice(F.split(sanitize_text(), rule.pattern), 1, F.size(sizes))
        strides = F.zip_with(gaps, sizes, lambda gap, size: F.length(gap) + size)
        return F.zip_with(_prefix_scan(strides, operator.add), sizes, build_span)

    def build_span(end: Column, size: Column) -> Column:
        fields = {
            "start": end - size,
            "rule": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*alias_columns(fields))

    def null_if_short(span: Column, size: Column) -> Column:
        return F.when(size >= rule.min_length, span)

    return F.array_compact(
        F.zip_with(_let(lengths(0), to_spans), lengths(rule.group), null_if_short)
    )


def _mask_spans(utf32: Column, spans: Column, mask: str) -> Column:
    """Decode ``utf32`` (four bytes per code point), replacing each merged span with ``mask``."""

    def extract_gap(prev_end: Column, start: Column) -> Column:
        end = F.coalesce(4 * start, F.length(utf32))
        gap = F.substring(utf32, 4 * prev_end + 1, end - 4 * prev_end)
        # Prepend a BOM so the decoder does not mistake a gap's leading U+FEFF for one.
        return F.when(
            4 * prev_end <= end,
            F.decode(F.concat(F.lit(BYTE_ORDER_MARK), gap), "UTF-32"),
        )

    prev_ends = F.array_prepend(_prefix_scan(spans["end"], F.greatest), 0)
    return F.array_join(F.zip_with(prev_ends, spans["start"], extract_gap), mask)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of non-negative ``values``, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda total, i: combine(total, F.nvl(F.get(acc, i - stride), F.lit(0))),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array.cast("array<int>"), scan_step)

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _text_key() -> Column:
    return F.xxhash64(sanitize_text())
