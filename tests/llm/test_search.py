"""Tests for BM25 search against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import search as search_module
from nightledger.llm.arrays import find_sorted_positions
from nightledger.llm.block_max import (
    SCORE_UNIT,
    Bm25,
    Document,
    Hits,
    Shard,
    encode_shard,
)
from nightledger.llm.search import build_index, search, term_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_prose,
)


def extract_terms(text):
    return re.findall(r"[^\x20\x09-\x0D!-/:-@\[-`{-~]+", (text or "").lower())


def brute_force_search(ids, texts, query, k):
    term_freqs = [Counter(extract_terms(text)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score(tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (2.2 * tf[term] / (tf[term] + length_norm))
            for term in query_terms & tf.keys()
        )

    query_terms = set(extract_terms(query))
    ranked = sorted((-score(tf), doc_id) for doc_id, tf in zip(ids, term_freqs))
    return [
        (doc_id, pytest.approx(-neg_score, abs=1e-6))
        for neg_score, doc_id in ranked[:k]
        if neg_score
    ]


def hits_by_query(result_df):
    hits = {}
    for row in sorted(result_df.collect()):
        hits.setdefault(row.query_id, []).append((row.doc_id, row.score))
        assert row.rank == len(hits[row.query_id])
    return hits


def to_queries(docs):
    return docs.withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize("shard_postings, block_terms", [(10**6, 10**6), (500, 700)])
def test_hits_match_brute_force_across_shard_and_block_sizes(
    spark, shard_postings, block_terms
):
    texts = [generate_prose(n, 5 + n % 90, ("en", "de")[n % 2]) for n in range(200)]
    texts += [texts[50]] * 15 + [
        replace_random_words(texts[80], n, 3) for n in range(5)
    ]
    texts += [generate_prose(7, 30_000), *EDGE_CASE_TEXTS]
    query_texts = [
        *texts[::10],
        *EDGE_CASE_TEXTS,
        "unheard",
        "TH, er!",
        generate_prose(7, 30_000),
    ]
    index = build_index(make_documents_df(spark, texts), shard_postings)
    queries_df = to_queries(make_documents_df(spark, query_texts))
    hits = hits_by_query(search(index, queries_df, 7, block_terms=block_terms))
    for query_id, query in enumerate(query_texts):
        assert hits.get(query_id, []) == brute_force_search(
            range(len(texts)), texts, query, 7
        )


def test_query_blocks_are_bounded_and_contain_each_query_once(spark):
    queries_df = spark.range(200).selectExpr(
        "id AS query_id", "sequence(0, id % 20) AS asked"
    )
    blocks = list(search_module._iter_query_blocks(queries_df, 250))
    assert sorted(n for block in blocks for n in block["query_id"].to_pylist()) == [
        *range(200)
    ]
    assert max(sum(map(len, block["asked"].to_pylist())) for block in blocks) < 250 + 20


def test_pruning_skips_most_documents_and_preserves_top_k():
    texts = [generate_prose(n, 20 + n % 150) for n in range(1500)]
    doc_term_counts = term_counts(pa.array(texts))
    row = encode_shard(
        [Document(n, *term_vector) for n, term_vector in enumerate(doc_term_counts)]
    ).to_struct_array()[0]
    terms, doc_freqs = (row[name].values.to_numpy() for name in ("terms", "list_sizes"))
    shard = Shard(
        row,
        Bm25(len(texts), np.mean([counts.sum() for _, counts in doc_term_counts])),
        doc_freqs,
    )
    for query in (texts[3], texts[700], "th er whouly"):
        term_indices = find_sorted_positions(
            terms, term_counts(pa.array([query]))[0][0]
        )
        hits = shard.search(term_indices[term_indices >= 0], Hits(), 5)
        expected = brute_force_search(range(len(texts)), texts, query, 5)
        assert list(zip(hits.doc_ids, hits.scores * SCORE_UNIT)) == expected
    assert shard.n_evaluated < 0.1 * 3 * len(texts)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    conflicting_columns = dict.fromkeys(("terms", "score", "shard", "rank"), [0] * 4)
    docs = make_documents_df(
        spark, ["a b", "a b", "a", "b c"], [1, 1, None, 2], **conflicting_columns
    )
    queries_df = to_queries(
        make_documents_df(
            spark, ["a", "a", "c", "b"], [5, 5, 5, None], **conflicting_columns
        )
    )
    expected = brute_force_search([1, 1, 2], ["a b", "a b", "b c"], "a c", 10)
    assert hits_by_query(search(build_index(docs), queries_df)) == {5: expected}


def test_empty_corpus_or_query_set_returns_no_hits(spark):
    non_empty_df = make_documents_df(spark, ["a b"])
    empty_df = make_documents_df(spark, [])
    assert search(build_index(empty_df), to_queries(non_empty_df)).isEmpty()
    assert search(
        build_index(make_documents_df(spark, [None, ""])), to_queries(non_empty_df)
    ).isEmpty()
    assert search(build_index(non_empty_df), to_queries(empty_df)).isEmpty()
