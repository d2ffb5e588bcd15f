"""Build trigram index queries from regular expressions.

This follows Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are
lowercase ASCII. Unsupported constructs are treated as matching anything, so a query may return
false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of exact strings to track for a subpattern.
MAX_EXACT_STRINGS = 16

# Syntax that differs between Java, which runs the patterns, and Python, which analyses them:
# nested and intersected classes, \v, and the flags for comments and for Unicode case folding.
JAVA_SPECIFIC_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-z]*[xuU]")


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches if all of its ``parts`` match."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches if any of its ``parts`` matches."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text matching ``pattern``, falling back to ``MATCH_ALL``."""
    if JAVA_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by ``query``."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Build the query for concatenated regex nodes, expanding runs of exact nodes into strings."""
    queries, prefixes = [], {""}
    for node in sequence:
        node_strings = _exact_strings([node])
        if (
            node_strings is not None
            and len(prefixes) * len(node_strings) <= MAX_EXACT_STRINGS
        ):
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in node_strings
            }
            continue
        queries.append(_query_from_strings(prefixes))
        prefixes = node_strings or {""}
        if node_strings is None:
            queries.append(_node_query(*node))
    return _combine(AllOf, [*queries, _query_from_strings(prefixes)])


def _node_query(opcode: object, operand: tuple) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _combine(AnyOf, map(_sequence_query, operand[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, _, subpattern = operand
        return _sequence_query([*subpattern] * min(min_repeats, 3))
    return MATCH_ALL


def _exact_strings(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all strings ``sequence`` can match, lowercased, or None if too many or unknown."""
    strings = {""}
    for opcode, operand in sequence:
        alternatives = _expand_alternatives(opcode, operand)
        if None in alternatives:
            return None
        strings = {
            prefix + suffix
            for prefix in strings
            for alt in alternatives
            for suffix in alt
        }
        if len(strings) > MAX_EXACT_STRINGS:
            return None
    return strings


def _expand_alternatives(opcode: object, operand: object) -> list[set[str] | None]:
    """Return the exact strings for each alternative of a regex node, or None where unknown."""
    if opcode is syntax.LITERAL:
        return [{chr(operand).lower()} if operand < 128 else None]
    if opcode is syntax.RANGE and operand[1] < 128:
        return [
            {
                chr(code_point).lower()
                for code_point in range(operand[0], operand[1] + 1)
            }
        ]
    if opcode is syntax.IN:
        return [_exact_strings([member]) for member in operand]
    if opcode is syntax.SUBPATTERN:
        return [_exact_strings(operand[-1])]
    if opcode is syntax.BRANCH:
        return [_exact_strings(branch) for branch in operand[-1]]
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and operand[1] <= 3:
        min_repeats, max_repeats, subpattern = operand
        return [
            _exact_strings([*subpattern] * n)
            for n in range(min_repeats, max_repeats + 1)
        ]
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return [{""}]
    return [None]


def _query_from_strings(strings: set[str]) -> Query:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in strings
    )
    return _combine(AnyOf, (_combine(AllOf, trigrams) for trigrams in trigram_lists))


def _combine(query_type: type[AllOf | AnyOf], queries: Iterable[Query]) -> Query:
    parts = set()
    for query in queries:
        if query_type is AnyOf and query == MATCH_ALL:
            return MATCH_ALL
        parts |= query.parts if isinstance(query, query_type) else {query}
    return parts.pop() if len(parts) == 1 else query_type(frozenset(parts))
