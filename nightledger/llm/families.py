"""Group texts into families (blocks) so that similar texts land in the same or adjacent families.

This uses prefix filtering, with shingles sorted by ascending frequency. Two similar sets must share
several shingles in their *prefixes*, roughly the first 30% of each. If they must share k, each text
can drop k - 1, so it drops the most frequent ones, typically boilerplate. Texts that no longer
share a shingle with any other are pruned. Each remaining text is assigned a *family*: the minimum
key among the texts it shares a shingle with, itself included.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.arrays import find_sorted_positions, unique_counts
from nightledger.llm.frames import heavy_hitters, stored
from nightledger.llm.shingles import SimilarityConfig
from nightledger.llm.words import CHUNK_BYTES, chunk_slices

# A shingle is common if it reaches the minimum document frequency within one chunk of this size.
# The counts only affect ordering: any order gives the same matches, a good one fewer candidates.
COUNTING_CHUNK_BYTES = 1 << 23
COMMON_MIN_DOC_FREQ = 3
MAX_COMMON_SHINGLES = 1 << 21


def find_families(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's ``key`` and ``family``, with one row per adjacent family (``other``).

    ``other`` includes the text's own family. The more texts contain a shingle, the lower their
    minimum key, and the fewer of them find a lower one through another shingle. Even a very
    frequent shingle therefore spans only a few families.
    """
    prefix_df = stored(_prefix_shingles(texts, similarity))
    min_keys_df = prefix_df.groupBy("shingle").agg(
        F.min("key").alias("first"), F.count("*").alias("n")
    )
    family = F.min("first").over(Window.partitionBy("key")).alias("family")
    shared_df = prefix_df.join(stored(min_keys_df.filter("n > 1")), "shingle")
    shared_df = stored(shared_df.select("key", "shingle", family))
    families_df = stored(
        shared_df.select("shingle", F.col("family").alias("other")).distinct()
    )
    return (
        shared_df.join(families_df, "shingle")
        .select("key", "family", "other")
        .distinct()
    )


def _prefix_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select a few prefix shingles per ``key`` such that similar texts share at least one.

    The rarest prefix shingle shared by two similar texts has ``rank > slack`` in both.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("key").orderBy(F.desc("holders"), "shingle")
    )
    ranked_df = find_shared_prefixes(texts, similarity).withColumn("rank", rank)
    return ranked_df.filter("rank > slack").select("key", "shingle")


def find_shared_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's ``key`` and ``slack`` for every prefix ``shingle`` with ``holders > 1``.

    Exact duplicates are removed while the rows are partitioned by shingle, so each key has at most
    one row per prefix shingle, no matter how often its text occurs in the corpus.
    """
    common_bc = texts.sparkSession.sparkContext.broadcast(
        _common_shingles(texts, similarity)
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = common_bc.value
        counts = np.append(counts, 0)
        for chunk in _iter_distinct_chunks(batches):
            prefixes, prefix_freqs, slacks = [], [], []
            for shingle_set in similarity.shingle_sets(chunk["text"]):
                freqs = counts[find_sorted_positions(shingles, shingle_set)]
                rarest = freqs.argsort(kind="stable")[
                    : similarity.prefix_size(len(shingle_set))
                ]
                prefixes.append(shingle_set[rarest])
                prefix_freqs.append(freqs[rarest])
                slacks.append(similarity.slack(len(shingle_set)))
            sizes = [len(prefix) for prefix in prefixes]
            yield pa.record_batch(
                {
                    "key": np.repeat(chunk["key"].to_numpy(), sizes),
                    "slack": np.repeat(slacks, sizes),
                    "known": np.concatenate(prefix_freqs),
                    "shingle": np.concatenate(prefixes),
                }
            )

    # Common shingles are assumed to be shared, so they can be salted to avoid partition skew.
    is_common = F.col("known") > 0
    shingle_window = Window.partitionBy("shingle", "salt")
    doc_freq = F.when(is_common, F.col("known")).otherwise(
        F.count("*").over(shingle_window)
    )
    return (
        texts.mapInArrow(
            extract_prefixes, "key long, slack long, known long, shingle long"
        )
        .withColumn("salt", F.when(is_common, F.col("key")))
        .select("key", "slack", "shingle", "salt", doc_freq.alias("holders"))
        .filter("holders > 1")
        .distinct()
    )


def _common_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by value, and a lower bound on each one's count."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_distinct_chunks(batches, COUNTING_CHUNK_BYTES):
            shingles, doc_freqs = unique_counts(
                np.concatenate([*similarity.shingle_sets(chunk["text"])])
            )
            is_common = doc_freqs >= COMMON_MIN_DOC_FREQ
            yield pa.record_batch(
                {"shingle": shingles[is_common], "count": doc_freqs[is_common]}
            )

    partial_counts_df = texts.mapInArrow(count_shingles, "shingle long, count long")
    counts_df = stored(
        partial_counts_df.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    top_shingles = heavy_hitters(counts_df, total, MAX_COMMON_SHINGLES).sort_by(
        "shingle"
    )
    return top_shingles["shingle"].to_numpy(), top_shingles["count"].to_numpy()


def _iter_distinct_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks deduplicated by ``key`` within each batch, to reduce shuffle volume."""
    for batch in batches:
        is_first = np.zeros(len(batch), bool)
        is_first[np.unique(batch["key"].to_numpy(), return_index=True)[1]] = True
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            if is_first[row_slice].any():
                yield batch[row_slice].filter(is_first[row_slice])
