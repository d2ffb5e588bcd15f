"""Exact top-k BM25 search: run block-max WAND per shard with global statistics, then merge.

Each task builds inverted index shards from the documents it reads, so text is never shuffled. At
search time the shards are read in place, and the queries are broadcast in size-bounded *blocks*,
one at a time. Each task runs the block against its partition of shards (a *lane*), carrying each
query's score threshold from shard to shard. Only the top hits of each partition are shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.arrays import segment_offsets, find_sorted_positions, unique_counts
from nightledger.llm.block_max import (
    MAX_SHARD_DOCUMENTS,
    SCORE_UNIT,
    SHARD_SCHEMA,
    Bm25,
    Document,
    Hits,
    Shard,
    encode_shard,
)
from nightledger.llm.frames import measure_texts, stored, sanitize_text
from nightledger.llm.words import (
    WHITE_SPACE,
    WordSpans,
    byte_lookup_table,
    chunk_batches,
)
from nightledger.session import create_scratch_folder

TERM_SEPARATORS = WHITE_SPACE | byte_lookup_table(string.punctuation.encode())

SHARD_POSTINGS = 1 << 21
LANE_POSTINGS = 1 << 23
BLOCK_TERMS = 1 << 21


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards, per-term document frequencies (``holders``) and corpus totals."""

    shards: DataFrame
    terms: DataFrame
    n_shards: int
    n_docs: int
    n_tokens: int
    n_postings: int


def term_counts(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct term hashes of each text and their term frequencies."""
    return [
        unique_counts(terms)
        for terms in WordSpans(pc.utf8_lower(texts), TERM_SEPARATORS).hashes_by_text()
    ]


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> SearchIndex:
    """Index the full ``text`` of every row that has a ``doc_id``; other columns are ignored.

    Text is lowercased and split on whitespace and ASCII punctuation, and terms are compared by
    64-bit hash. Null or empty text counts toward the statistics but matches nothing. Duplicate rows
    are indexed separately. Rows with a null ``doc_id`` are dropped, since hits need an ID.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_postings = [], 0
        for chunk in chunk_batches(batches):
            term_freqs = term_counts(chunk["text"])
            for doc_id, (terms, counts) in zip(chunk["doc_id"].to_pylist(), term_freqs):
                buffer.append(Document(doc_id, terms, counts.astype(np.uint32)))
                n_postings += len(terms)
                if n_postings >= shard_postings or len(buffer) == MAX_SHARD_DOCUMENTS:
                    yield encode_shard(buffer)
                    buffer, n_postings = [], 0
        if buffer:
            yield encode_shard(buffer)

    shards = _select_texts_with_id(docs, "doc_id").mapInArrow(
        build_shards, SHARD_SCHEMA
    )
    shards = stored(shards.withColumn("shard", F.monotonically_increasing_id()))
    list_sizes = shards.select(F.inline(F.arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    terms = stored(list_sizes.groupBy("term").agg(F.sum("size").alias("holders")))
    doc_lengths = shards.select(F.explode("lengths").alias("length"))
    n_docs, n_tokens = doc_lengths.agg(F.count("*"), F.sum("length")).first()
    n_postings = terms.agg(F.sum("holders")).first()[0]
    return SearchIndex(
        shards, terms, shards.count(), n_docs, n_tokens or 0, n_postings or 0
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``doc_id``, ``score``.

    A query is the set of terms in the full ``text`` of all rows with its ``query_id``, so duplicate
    rows have no effect. A hit must share a term with the query: null, empty or out-of-vocabulary
    text has no hits, nor does a null ``query_id``. Ties are broken by ascending ``doc_id``.
    Other columns are ignored. An empty index or empty ``queries`` returns no rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    formula = Bm25(
        index.n_docs, index.n_tokens / max(index.n_docs, 1), float(k1), float(b)
    )
    spark = queries.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shards = index.shards.coalesce(
        cores * max(ceil(index.n_postings / (LANE_POSTINGS * cores)), 1)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    results_dir = create_scratch_folder(spark)
    for block_id, block in enumerate(
        _iter_query_blocks(_with_term_statistics(queries, index), block_terms)
    ):
        broadcast = spark.sparkContext.broadcast(block)
        hits = shards.mapInArrow(
            partial(_search_lane, broadcast, formula, k),
            "query_id long, doc_id long, score double",
        )
        top_hits = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
        top_hits.write.parquet(f"{results_dir}/{block_id}")
        broadcast.destroy()
    reader = spark.read.schema("query_id long, rank int, doc_id long, score double")
    return reader.parquet(results_dir, recursiveFileLookup=True)


def _iter_query_blocks(query_terms: DataFrame, block_terms: int) -> Iterator[pa.Table]:
    """Yield blocks of queries, each exceeding ``block_terms`` terms by at most one query."""
    query_terms = stored(query_terms)
    n_terms = F.size("asked")
    # Hash buckets are slightly skewed, so leave headroom; a bucket that still overflows is split.
    n_buckets = ceil(
        1.1 * (query_terms.agg(F.sum(n_terms)).first()[0] or 1) / block_terms
    )
    term_offset = (
        F.sum(n_terms).over(Window.partitionBy("bucket").orderBy("query_id")) - n_terms
    )
    bucketed = query_terms.withColumn(
        "bucket", F.pmod(F.hash("query_id"), F.lit(n_buckets))
    )
    bucketed = stored(bucketed.withColumn("cut", F.floor(term_offset / block_terms)))
    for bucket, split_id in bucketed.select("bucket", "cut").distinct().collect():
        yield bucketed.filter(
            (F.col("bucket") == bucket) & (F.col("cut") == split_id)
        ).toArrow()


def _select_texts_with_id(df: DataFrame, id_col: str) -> DataFrame:
    texts = df.select(
        F.col(id_col).cast("long").alias(id_col), sanitize_text().alias("text")
    )
    return texts.filter(F.col(id_col).isNotNull())


def _with_term_statistics(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Return each query's indexed terms (``asked``) and document frequencies (``holders``)."""

    def extract_terms(texts: pa.Array) -> dict[str, pa.Array]:
        return {"terms": pa.array([terms for terms, _ in term_counts(texts)])}

    term = F.explode(measure_texts(lambda: extract_terms, "terms array<long>")["terms"])
    return (
        _select_texts_with_id(queries, "query_id")
        .select("query_id", term.alias("term"))
        .join(index.terms, "term")
        .groupBy("query_id")
        .agg(F.collect_set(F.struct("term", "holders")).alias("found"))
        .selectExpr("query_id", "found.term AS asked", "found.holders AS holders")
    )


def _search_lane(
    queries: Broadcast, formula: Bm25, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top hits for a block of ``queries`` within one partition of shards."""
    block = _QueryBlock()
    for query_batch in queries.value.combine_chunks().to_batches():
        block.add(query_batch)
    for batch in batches:
        for row in batch.to_struct_array():
            if block.ids and len(row["terms"]):
                block.search(row, formula, k)
    if block.ids:
        doc_ids, scores = map(np.concatenate, zip(*block.hits))
        query_ids = np.repeat(block.ids, [len(hits.scores) for hits in block.hits])
        yield pa.record_batch(
            {"query_id": query_ids, "doc_id": doc_ids, "score": scores * SCORE_UNIT}
        )


class _QueryBlock:
    """A task's queries and their running top-k hits."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.hits: list[Hits] = []
        self._parts: list[tuple[np.ndarray, ...]] = []

    def add(self, batch: pa.RecordBatch) -> None:
        """Add a batch of queries, deduplicating the terms they share."""
        terms, first_indices, term_ids = np.unique(
            batch["asked"].flatten().to_numpy(), return_index=True, return_inverse=True
        )
        doc_freqs = batch["holders"].flatten().to_numpy()[first_indices]
        offsets = segment_offsets(batch["asked"].value_lengths().to_numpy())
        self._parts.append((terms, doc_freqs, term_ids.astype(np.int32), offsets))
        self.ids += batch["query_id"].to_pylist()
        self.hits += [Hits()] * len(batch)

    def search(self, row: pa.StructScalar, formula: Bm25, k: int) -> None:
        """Search the shard in ``row`` and update each query's top-k hits."""
        shard_terms = row["terms"].values.to_numpy()
        list_ids_by_batch = [
            find_sorted_positions(shard_terms, terms) for terms, *_ in self._parts
        ]
        # Document frequencies stay zero only for posting lists that no query reads.
        all_doc_freqs = np.zeros(len(shard_terms), np.int64)
        for list_ids, (_, doc_freqs, *_) in zip(list_ids_by_batch, self._parts):
            all_doc_freqs[list_ids[list_ids >= 0]] = doc_freqs[list_ids >= 0]
        shard = Shard(row, formula, all_doc_freqs)
        prev_hits, self.hits = iter(self.hits), []
        for list_ids, (*_, term_ids, offsets) in zip(list_ids_by_batch, self._parts):
            for start, end in pairwise(offsets.tolist()):
                query_lists = list_ids[term_ids[start:end]]
                self.hits.append(
                    shard.search(query_lists[query_lists >= 0], next(prev_hits), k)
                )
