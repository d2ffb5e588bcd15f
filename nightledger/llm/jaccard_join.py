"""Exact n-gram Jaccard self-join that uses signature trees to group near-duplicate documents.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes
saturate. Spark therefore first decides which trees to build and which to traverse together:

1. Identical texts are deduplicated into one *node* by their 128-bit digest.
2. ``families`` filters out texts that cannot match any other and groups the remaining candidates.
3. ``meetings`` runs the dual-tree traversal of ``signature_tree`` on candidate family pairs.
4. ``components`` computes the connected components of the resulting links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.components import connected_components
from nightledger.llm.families import find_families
from nightledger.llm.frames import (
    materialize_lookup,
    measure_texts,
    stored,
    unique_column_name,
    sanitize_text,
)
from nightledger.llm.meetings import link_texts
from nightledger.llm.shingles import SimilarityConfig
from nightledger.llm.sieve import look_up

# Maximum number of hot (heavily duplicated) texts that are deduplicated before shingling.
MAX_HOT_TEXTS = 1 << 16


def jaccard_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Words are lowercased (ASCII only). A text with fewer words than the shingle size forms a single
    shingle. A text that is null or has no words has no shingles and no links. ``component_id`` is
    the minimum ``doc_id`` in the connected component, and ``n_links`` is the number of other
    similar rows, including identical texts and duplicate rows. Links depend only on the text, so a
    null or duplicate ``doc_id`` does not affect them. Other columns are ignored, and empty input
    produces empty output.

    Counting links in a loose cluster of near-duplicates is quadratic in the cluster size. With
    ``count_links=False``, ``n_links`` is omitted and the same groups take roughly linear time.
    """
    grouped = _assign_groups(docs, similarity, count_links)
    return grouped.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group, preserving all columns.

    Exactly one row per group is kept, even if that ID is null or duplicated. Rows without links
    are always kept, including those with no words.
    """
    linked = stored(
        _assign_groups(docs, similarity, count_links=False).filter("n_links > 0")
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    canonical_keys = (
        linked.filter(has_min_id).groupBy("root").agg(F.min("key").alias("leader"))
    )
    is_canonical = has_min_id & (F.col("key") == F.col("leader"))
    duplicates = stored(
        linked.join(materialize_lookup(canonical_keys), "root")
        .groupBy(F.struct("doc_id", "digest").alias("row"), is_canonical.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    match_col = unique_column_name(docs, "listed")
    row_key = F.struct("doc_id", _digest().alias("digest"))
    deduped = look_up(docs, row_key, duplicates.select("row"), match_col).filter(
        F.col(match_col).isNull()
    )
    tied_keys = duplicates.filter("stays").select("row")
    if not tied_keys.isEmpty():
        tied_rows = look_up(docs, row_key, tied_keys, match_col).filter(
            F.col(match_col).isNotNull()
        )
        deduped = deduped.union(tied_rows.dropDuplicates([match_col]))
    return deduped.drop(match_col)


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Compute the ``jaccard_groups`` columns plus ``digest``, ``key`` and the group's ``root``."""

    def count_shingles(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"size": np.fromiter(map(len, similarity.shingle_sets(texts)), np.int64)}

    keyed_docs = docs.select(
        "doc_id",
        _short_key().alias("key"),
        _digest().alias("digest"),
        sanitize_text().alias("text"),
    )
    n_shingles = measure_texts(lambda: count_shingles, "size long")["size"]
    doc_stats = stored(keyed_docs.withColumn("n_shingles", n_shingles).drop("text"))
    nodes = stored(
        doc_stats.filter("n_shingles > 0")
        .groupBy("key", "digest", "n_shingles")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    texts = _deduplicate_hot_texts(keyed_docs, nodes, doc_stats.count()).select(
        "key", "text"
    )
    candidates = stored(find_families(texts, similarity).join(nodes, "key"))
    links = link_texts(
        keyed_docs.select("digest", "text"), candidates, similarity, count_links
    )
    link_counts = links.groupBy("node").agg(F.sum("n_similar").alias("n_similar"))
    nodes = stored(
        nodes.join(link_counts, "node", "left")
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("n_similar", F.lit(0)))
        .filter("n_links > 0")
        .join(connected_components(links), "node", "left")
        .select(
            "digest", "first_id", "n_links", F.coalesce("root", "node").alias("root")
        )
    )
    component_ids = materialize_lookup(
        nodes.groupBy("root").agg(F.min("first_id").alias("least_id"))
    )
    return doc_stats.join(
        materialize_lookup(nodes.join(component_ids, "root")), "digest", "left"
    ).withColumns(
        {
            "component_id": F.coalesce("least_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _deduplicate_hot_texts(
    keyed_docs: DataFrame, nodes: DataFrame, n_rows: int
) -> DataFrame:
    """Drop all but the first document of each text that makes up a large fraction of the rows.

    This avoids skew: a heavily duplicated text would otherwise send each of its shingles from every
    batch to one task. Fewer than ``MAX_HOT_TEXTS`` texts can qualify, regardless of table size.
    """
    hot_nodes = nodes.filter(F.col("copies") > max(n_rows // MAX_HOT_TEXTS, 1))
    first_ids = F.broadcast(hot_nodes.select(F.col("digest").alias("hot"), "first_id"))
    is_not_first = ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    return keyed_docs.join(
        first_ids, (F.col("digest") == F.col("hot")) & is_not_first, "anti"
    )


def _digest() -> Column:
    return F.unhex(F.md5(sanitize_text()))


def _short_key() -> Column:
    """Return a 64-bit alternative to the digest. Collisions only make texts share candidates."""
    return F.xxhash64(sanitize_text())
