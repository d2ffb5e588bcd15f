"""Tests for the Bloom filter and for operator plans on tables too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightledger.llm import frames, sieve
from nightledger.llm.jaccard_join import drop_near_duplicates
from nightledger.llm.meetings import _deduplicate_by_digest
from nightledger.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    generate_prose,
)
from tests.llm.test_secret_scan import FAKE_SECRETS
from tests.llm.test_secret_scan import brute_force as secrets_in

# Mimic a default Spark session at scale by treating a few kilobytes as a large input.
SMALL_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


@pytest.fixture
def beyond_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    original_conf = {name: spark.conf.get(name) for name in SMALL_SCALE_SETTINGS}
    for name, value in SMALL_SCALE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def count_shuffled_text_rows(df):
    """Count the rows with a string column that were shuffled when ``df`` was collected."""

    def count_in_subtree(node):
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        shuffled_rows = sum(
            count_in_subtree(children.apply(n)) for n in range(children.size())
        )
        if node.nodeName() == "Exchange" and "string" in node.schema().catalogString():
            shuffled_rows += node.metrics().apply("shuffleRecordsWritten").value()
        return shuffled_rows

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "max_blocks, most_strays", [(1 << 13, 800), (2, 20_000), (1, 80_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, max_blocks, most_strays
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    splits = sieve.split_by_bloom_filter(
        spark.range(100_000), F.col("id"), spark.range(0, 100_000, 5)
    )
    candidate_ids, unmatched_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(100_000))
    assert all(key % 5 for key in unmatched_ids)
    assert len(candidate_ids) <= 20_000 + most_strays


def test_bloom_filter_handles_nulls_duplicates_column_name_collisions_and_no_keys(
    spark,
):
    colliding_columns = dict.fromkeys(
        ("_hashed", "_block", "_bitmap", "place", "a.b"), [0] * 4
    )
    docs = make_documents_df(
        spark, ["a", "a", None, "b"], [1, 1, 2, 3], **colliding_columns
    )
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        docs, F.col("text"), docs.filter("doc_id < 3").select("text")
    )
    assert candidates_df.columns == unmatched_df.columns == docs.columns
    assert sorted(row.doc_id for row in candidates_df.collect()) == [1, 1, 2]
    assert [row.doc_id for row in unmatched_df.collect()] == [3]
    splits = sieve.split_by_bloom_filter(
        docs, F.col("text"), docs.filter("doc_id > 3").select("text")
    )
    assert [df.count() for df in splits] == [0, 4]


def test_secret_scan_shuffles_only_candidates_and_splits_skewed_partitions(
    spark, beyond_broadcast
):
    secret_texts = [*FAKE_SECRETS.values(), *[FAKE_SECRETS["assign"]] * 3000]
    texts = [
        *secret_texts,
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 10) for seed in range(6000)),
    ]
    result = find_secrets(frames.stored(make_documents_df(spark, texts)))
    actual = sorted((row.doc_id, row.secrets) for row in result.collect())
    assert actual == list(enumerate(map(secrets_in, texts)))
    assert "skew=true" in get_executed_plan(result)
    assert 3000 < count_shuffled_text_rows(result) <= len(secret_texts) + 10


def test_texts_are_filtered_and_deduplicated_per_task_before_shuffle(
    spark, beyond_broadcast
):
    texts = ["copied"] * 3000 + [f"text {number}" for number in range(6000)]
    docs = frames.stored(
        make_documents_df(spark, texts).withColumn("digest", F.unhex(F.md5("text")))
    )
    result = _deduplicate_by_digest(
        docs.drop("doc_id"), docs.filter("doc_id BETWEEN 2999 AND 3009")
    )
    assert sorted(row.text for row in result.collect()) == sorted(texts[2999:3010])
    assert 11 <= count_shuffled_text_rows(result) <= 13


def test_drop_near_duplicates_keeps_one_row_per_cluster_without_broadcast(
    spark, beyond_broadcast
):
    first = generate_prose(1, 300)
    second = generate_prose(2, 300)
    rows = [
        (1, first),
        (1, first),
        (2, first),
        (3, replace_random_words(first, 0, 2)),
        (None, second),
    ]
    rows += [(None, second), (4, None), (4, None), (5, generate_prose(3, 300))]
    ids, texts = zip(*rows)
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, texts, ids)
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter([rows[0], *rows[5:]])
