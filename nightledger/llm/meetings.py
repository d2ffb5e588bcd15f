"""Text comparison for candidate family pairs, by dual traversal of signature trees.

The texts of one family that are candidates for another form a *side*, which is hash-partitioned
into *cells* of bounded size. Each pair of cells from opposite sides is a *candidate group*, keyed
by the ``meeting`` column, so each pair of texts is compared in at most one group. A candidate group
emits one row per linked text, never one per pair.

A family too large for one cell is usually a cluster of near-duplicates. Its *core* consists of the
texts close enough to its centroid to be guaranteed similar, so comparisons among them are skipped.

Counting links in a looser cluster still requires comparing every pair of cells. If only connected
components are needed, a first pass compares each cell with just itself and the first cell of the
opposite side. This links most of the cluster, so the second pass can skip comparisons within the
largest component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import unique_counts
from nightledger.llm.components import connected_components, local_roots
from nightledger.llm.frames import materialize_lookup, stored
from nightledger.llm.shingles import SimilarityConfig
from nightledger.llm.sieve import split_by_bloom_filter
from nightledger.llm.signature_tree import similar_pairs

# Fixed weight added to each text's shingle count. Bounds the texts, and thus the pairs, per cell.
TEXT_WEIGHT = 512


def link_texts(
    texts: DataFrame, calls: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return edges from ``node`` to an ``other`` node in its component, with ``n_similar``.

    Summing ``n_similar`` per node gives its link count. ``texts`` holds the ``digest`` and ``text``
    of all rows. ``calls`` holds the candidates from ``find_families``, joined with each text's
    ``digest``, ``node``, ``copies`` and ``n_shingles``. With ``count_links=False`` the components
    are the same, but ``n_similar`` only indicates whether a text has any links.
    """
    core = materialize_lookup(
        _find_cores(texts, calls.filter("family = other"), similarity)
    )
    core_totals = core.groupBy("family").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n")
    )
    core_links = core.join(materialize_lookup(core_totals), "family")
    core_links = core_links.select("node", "other", F.col("n") - F.col("copies"))
    core_flags = core.select(
        "node", F.col("family").alias("other"), F.lit(True).alias("core")
    )
    calls = calls.join(core_flags, ["node", "other"], "left").fillna({"core": False})
    sides = _count_cells(calls, similarity)
    assignments = _plan_visits(calls, sides, count_links)
    links = stored(
        _join_candidate_groups(texts, assignments, similarity).union(core_links)
    )
    if count_links:
        return links

    multi_cell_sides = sides.filter("n_cells > 1")
    pending_pairs = (
        _join_opposite_sides(multi_cell_sides, multi_cell_sides)
        .select("family", "other")
        .distinct()
    )
    if pending_pairs.isEmpty():
        return links
    calls = _with_largest_group(calls.join(pending_pairs, ["family", "other"]), links)
    assignments = _plan_visits(calls, _count_cells(calls, similarity), True)
    return links.union(stored(_join_candidate_groups(texts, assignments, similarity)))


def _with_largest_group(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Flag the largest connected component of each family pair in ``calls`` as its ``core``."""
    family_pair = F.sort_array(F.array("family", "other"))
    grouped = calls.join(connected_components(links), "node", "left")
    grouped = stored(
        grouped.withColumns({"root": F.coalesce("root", "node"), "pair": family_pair})
    )
    sizes = grouped.groupBy("pair", "root").count()
    largest = sizes.groupBy("pair").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    return grouped.join(materialize_lookup(largest), "pair").withColumn(
        "core", F.expr("root = largest")
    )


def _join_candidate_groups(
    texts: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def link_group(candidates: pa.Table) -> pa.Table:
        return _link_candidate_group(
            candidates.sort_by([("guest", "ascending"), ("node", "ascending")]),
            similarity,
        )

    assignments = materialize_lookup(assignments)
    candidates = (
        _deduplicate_by_digest(texts, assignments)
        .join(assignments, "digest")
        .drop("digest")
    )
    return candidates.groupBy("meeting").applyInArrow(
        link_group, "node long, other long, n_similar long"
    )


def _deduplicate_by_digest(texts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per digest in ``keys_df``, plus a few Bloom filter false positives.

    Duplicates are combined map-side, before the shuffle.
    """
    probable_matches, _ = split_by_bloom_filter(
        texts, F.col("digest"), keys_df.select("digest")
    )
    return probable_matches.dropDuplicates(["digest"])


def _n_cells(similarity: SimilarityConfig) -> Column:
    weight = F.least(F.col("n_shingles") + TEXT_WEIGHT, F.lit(similarity.cell_weight))
    return F.ceil(F.sum(weight) / similarity.cell_weight).alias("n_cells")


def _find_cores(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``family``, ``node`` and ``copies`` for the core texts of each multi-cell family.

    The centroid is the set of shingles found in a majority of one cell's texts. Links are correct
    for any centroid, but a representative one avoids the most comparisons.
    """
    columns = ["family", "node", "copies"]
    large_families = (
        members.groupBy("family").agg(_n_cells(similarity)).filter("n_cells > 1")
    )
    members = stored(members.join(materialize_lookup(large_families), "family"))
    if members.isEmpty():
        return members.select(columns)

    def compute_centroid(cell: pa.Table) -> pa.Table:
        shingle_sets = [*similarity.shingle_sets(cell["text"].combine_chunks())]
        shingles, doc_freqs = unique_counts(np.concatenate(shingle_sets))
        centroid = shingles[2 * doc_freqs > len(shingle_sets)]
        return pa.table({"family": cell["family"][:1], "centre": [centroid]})

    def filter_core_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centroids = (centroid.values.to_numpy() for centroid in batch["centre"])
            is_central = map(
                similarity.is_central, similarity.shingle_sets(batch["text"]), centroids
            )
            yield batch.select(columns).filter(np.fromiter(is_central, bool))

    members = stored(_deduplicate_by_digest(texts, members).join(members, "digest"))
    first_cells = members.filter(F.pmod("key", "n_cells") == 0).select("family", "text")
    centroids = first_cells.groupBy("family").applyInArrow(
        compute_centroid, "family long, centre array<long>"
    )
    return (
        members.join(materialize_lookup(centroids), "family")
        .select(*columns, "text", "centre")
        .mapInArrow(filter_core_texts, "family long, node long, copies long")
    )


def _count_cells(calls: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute ``n_cells`` for each side, keyed by ``family``, ``other`` and the ``core`` flag."""
    return materialize_lookup(
        calls.groupBy("family", "other", "core").agg(_n_cells(similarity))
    )


def _join_opposite_sides(df: DataFrame, sides: DataFrame) -> DataFrame:
    """Join each row to the opposite ``sides`` of its family pair, excluding core-to-core pairs."""
    opposite_sides = sides.toDF("other", "family", "other_core", "n_other_cells")
    return df.join(opposite_sides, ["family", "other"]).filter(
        "NOT (core AND other_core)"
    )


def _plan_visits(calls: DataFrame, sides: DataFrame, all_cells: bool) -> DataFrame:
    """Assign texts to candidate groups (``meeting``), flagging the right-hand cell as ``guest``."""
    cell = F.pmod("key", "n_cells")
    cell_key = F.struct("family", "core", cell.alias("cell"))
    other_key = F.struct(
        F.col("other").alias("family"), F.col("other_core").alias("core"), "cell"
    )
    group_key = F.struct(
        F.least(cell_key, other_key).alias("host"),
        F.greatest(cell_key, other_key).alias("guest"),
    )
    self_join_cell = F.when(F.expr("family = other AND core = other_core"), cell)
    other_cells = F.when(
        (cell == 0) | all_cells, F.sequence(F.lit(0), F.col("n_other_cells") - 1)
    )
    return (
        _join_opposite_sides(calls.join(sides, ["family", "other", "core"]), sides)
        .withColumn(
            "cell",
            F.explode(
                other_cells.otherwise(
                    F.array_compact(F.array(F.lit(0), self_join_cell))
                )
            ),
        )
        .select(
            "digest",
            "node",
            "copies",
            group_key.alias("meeting"),
            (cell_key > other_key).alias("guest"),
        )
    )


def _link_candidate_group(
    candidates: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Run the similarity join for one candidate group and count each text's links.

    Rows of the left (``host``) cell must precede those of the right (``guest``) cell.
    """
    group_key = candidates["meeting"][0].as_py()
    shingle_sets = [*similarity.shingle_sets(candidates["text"].combine_chunks())]
    n_left = len(shingle_sets) - pc.sum(candidates["guest"]).as_py()
    if group_key["host"] == group_key["guest"]:
        left_idx, right_idx = similar_pairs(shingle_sets, None, similarity.percent)
    elif 0 < n_left < len(shingle_sets):
        left_idx, right_idx = similar_pairs(
            shingle_sets[:n_left], shingle_sets[n_left:], similarity.percent
        )
        right_idx = right_idx + n_left
    else:
        left_idx = right_idx = np.empty(0, np.int64)

    nodes = candidates["node"].to_numpy()
    copies = candidates["copies"].to_numpy()
    n_similar = np.zeros(len(nodes), np.int64)
    np.add.at(n_similar, left_idx, copies[right_idx])
    np.add.at(n_similar, right_idx, copies[left_idx])
    roots = nodes[local_roots(len(nodes), left_idx, right_idx)]
    return pa.table({"node": nodes, "other": roots, "n_similar": n_similar}).filter(
        n_similar > 0
    )
