"""Tests for water-filling allocation and document resampling against an iterative reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightledger.llm.mixing import (
    assign_repeats,
    cyclic_weights,
    plan_mix,
    repeat_documents,
)

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget, max_epochs):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining = budget - sum(capped_targets.values())
        allocations = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | allocations
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sorted_sources = [
        "",
        "B",
        *(f"a{n:03}" for n in range(300)),
        "é",
        "\uffff",
        "😀",
        None,
    ]
    docs = spark.createDataFrame(
        [(source,) for source in sorted_sources[::-1] * 2], "source string"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = dict(cyclic_weights(docs, (5, 2, 1)).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }


def test_targets_match_water_filling_and_are_met_within_half_a_document(spark):
    rng = random.Random(0)
    n_docs = {"hot": 20_000, "a": 400, "b": 3000, "c": 5000, None: 6000, "d": 1}
    sources = [source for source, n in n_docs.items() for _ in range(n)]
    rows = [(n, source, rng.randint(0, 100)) for n, source in enumerate(sources)]
    weights = {"hot": 1.0, "a": 5.0, "b": 2.0, "c": 1.0, None: 0.1, "d": 2.0}
    doc_sizes_df = spark.createDataFrame(rows, DOC_SIZES_SCHEMA)
    plan = plan_mix(
        doc_sizes_df,
        spark.createDataFrame(list(weights.items()), WEIGHTS_SCHEMA),
        1.2,
        2,
    )
    assignments = assign_repeats(doc_sizes_df, plan).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in assignments:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.repeats
    targets = reference_targets(source_sizes, weights, 1.2 * source_sizes.total(), 2)
    assert {row.source: row.target for row in assignments} == pytest.approx(targets)
    assert {row.source: row.source_size for row in assignments} == source_sizes
    assert all(abs(sampled_sizes[source] - targets[source]) <= 50 for source in targets)
    assert {row.repeats for row in assignments if row.source == "hot"} == {1, 2}
    assert {row.repeats for row in assignments if row.source is None} == {0, 1}
    assert {row.repeats for row in assignments if row.source == "a"} == {2}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    doc_sizes_df = spark.range(500).selectExpr(
        "id AS doc_id", "'web' AS source", "10L AS size"
    )

    def sample_doc_ids(docs, seed):
        plan = plan_mix(docs, cyclic_weights(docs, [1]), budget_share=0.5, seed=seed)
        return sorted(row.doc_id for row in repeat_documents(docs, plan).collect())

    baseline_ids = sample_doc_ids(doc_sizes_df, 1)
    assert len(baseline_ids) == 250
    assert (
        baseline_ids
        == sample_doc_ids(doc_sizes_df.repartition(7), 1)
        != sample_doc_ids(doc_sizes_df, 2)
    )


def test_targets_are_met_with_long_documents_and_duplicate_ids(spark):
    rng, rows = random.Random(3), []
    for source in range(30):
        sizes = [3000, 2500, *(rng.randint(5, 300) for _ in range(48))]
        rows += [
            (100 * source + n, f"long {source}", size) for n, size in enumerate(sizes)
        ]
    rows += [(7, "one row", 4)] * 1000 + [(None, "no ids", n % 9) for n in range(1000)]
    doc_sizes_df = spark.createDataFrame(rows, DOC_SIZES_SCHEMA)
    sizes = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("weight"))
    plan = plan_mix(doc_sizes_df, sizes, budget_share=1.5)
    assignments = assign_repeats(doc_sizes_df, plan).collect()
    sampled_sizes = Counter()
    for row in assignments:
        sampled_sizes[row.source] += row.size * row.repeats
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in assignments}, rel=0.002
    )
    assert sampled_sizes["one row"] == 6000 and {
        row.repeats for row in assignments
    } == {1, 2}
    assert Counter(
        assign_repeats(doc_sizes_df.repartition(5), plan).collect()
    ) == Counter(assignments)


def test_handles_edge_case_sources_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, "empty", None), (2, "empty", 0), (3, "unlisted", 9), (4, "zero", 9)]
    rows += [(5, "a", 4), (5, "a", 4), (None, "a", 2)]
    docs = spark.createDataFrame(rows, DOC_SIZES_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("repeats", "target", "_plan", "key", "row")}
    )
    weights = [("empty", 1.0), ("zero", 0.0), ("a", 1.0), ("a", None), ("absent", 3.0)]
    plan = plan_mix(
        docs,
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        budget_share=10,
        max_epochs=3,
    )
    targets = {row.source: row.target for row in plan.collect()}
    assert targets == {"empty": 0, "unlisted": 0, "zero": 0, "a": 30}
    assert Counter(repeat_documents(docs, plan).collect()) == Counter(
        docs.collect()[4:] * 3
    )
    unmatched_row = assign_repeats(
        docs.withColumn("source", F.lit("new")), plan
    ).first()
    assert (unmatched_row.source_size, unmatched_row.target, unmatched_row.repeats) == (
        None,
        None,
        0,
    )
