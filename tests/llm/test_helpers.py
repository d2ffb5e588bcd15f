"""Tests for tokenization, word hashing and the DataFrame helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightledger.llm import frames
from nightledger.llm.arrays import segment_sums
from nightledger.llm.words import WordSpans, chunk_slices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    split_words,
)

TEXTS = st.lists(st.text("ab\x00é😀 \t\n\r\v\f\x1c\u00a0", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_reference_and_hashes_are_unique_per_word(texts):
    words = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spelled(np.arange(len(expected))) == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(WordSpans(pa.array(variants)).hashes())) == 100


def test_chunk_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * 100] * 50 + ["y" * 5000] + [""] * 500)
    slices = chunk_slices(texts, 1000)
    assert [row for chunk in slices for row in range(chunk.start, chunk.stop)] == list(
        range(551)
    )
    assert max(chunk.stop - chunk.start for chunk in slices) <= 16


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.arange(1, 4), np.array([0, 2, 0, 1, 0])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_word_count_handles_edge_cases_and_invalid_utf8(spark):
    counts_df = make_documents_df(spark, EDGE_CASE_TEXTS).select(
        "doc_id", frames.word_count()
    )
    assert dict(counts_df.collect()) == {
        n: len(split_words(text)) for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    # These bytes are intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF20C3' AS STRING) AS text")
    assert invalid_df.select(frames.word_count()).first()[0] == 2


def test_with_fields_overwrites_only_matching_columns(spark):
    df = spark.sql("SELECT 1 AS SCORE, 2 AS _record, 3 AS `a.b`")
    result_df = frames.with_fields(
        df, F.struct(F.lit(7).alias("score"), F.lit(8).alias("more"))
    )
    assert result_df.first().asDict() == {"score": 7, "_record": 2, "a.b": 3, "more": 8}


def test_materialize_lookup_adds_broadcast_hint_only_within_size_limits(
    spark, monkeypatch
):
    def has_broadcast_hint() -> bool:
        lookup_df = frames.materialize_lookup(spark.range(100))
        return (
            "strategy=broadcast"
            in lookup_df._jdf.queryExecution().analyzed().toString()
        )

    assert has_broadcast_hint()
    assert "Broadcast" in get_executed_plan(
        spark.range(9).join(frames.materialize_lookup(spark.range(9)), "id")
    )
    with monkeypatch.context() as patch:
        patch.setattr(frames, "MAX_BROADCAST_ROWS", 99)
        assert not has_broadcast_hint()
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10)
    assert not has_broadcast_hint()
