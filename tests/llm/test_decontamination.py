"""Test benchmark decontamination and its FM-index against brute-force implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import fm_index
from nightledger.llm.decontamination import (
    find_contamination,
    index_corpus,
    compute_item_exposure,
    remove_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    get_executed_plan,
    generate_prose,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SYMBOL_SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), max_size=90), min_size=1, max_size=4
)


def concatenate_texts(texts):
    return np.array(
        [symbol for text in texts for symbol in (*text, fm_index.END)], np.int32
    )


@given(SYMBOL_SEQUENCES)
@settings(deadline=None)
def test_suffixes_are_sorted(texts):
    symbols = concatenate_texts(texts * 2)
    sort_keys = [
        (symbol, 0 if symbol else position) for position, symbol in enumerate(symbols)
    ]
    expected = sorted(range(len(symbols)), key=lambda start: sort_keys[start:])
    assert fm_index.suffix_array(symbols).tolist() == expected


@given(st.lists(st.integers(0, 70), min_size=1, max_size=200))
@settings(deadline=None)
def test_wavelet_tree_access_and_rank(values):
    symbols = np.array(values)
    positions = np.arange(len(values))
    tree = fm_index.WaveletTree(fm_index.wavelet_levels(symbols), len(values))
    assert tree.at(positions).tolist() == values
    (counts,) = tree.rank(symbols[::-1], positions + 1)
    assert counts.tolist() == [values[: n + 1].count(values[-n - 1]) for n in positions]


@given(SYMBOL_SEQUENCES, st.lists(st.integers(1, 3), min_size=1, max_size=5))
@settings(deadline=None)
def test_locates_all_phrase_occurrences(texts, phrase):
    symbols = concatenate_texts([*texts, [3]])
    index = fm_index.FmIndex(fm_index.build_parts(symbols))
    (first,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        n
        for n in range(len(symbols))
        if symbols[n : n + len(phrase)].tolist() == phrase
    ]
    assert sorted(index.locate(first + np.arange(count))) == expected


def brute_force_contamination(text, items, window=10):
    """Return the word count, matched word positions and matching benchmark item IDs."""
    words = re.findall(WORD_PATTERN, lower_ascii(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = re.findall(WORD_PATTERN, lower_ascii(item))
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + width])
            for n in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def make_benchmark_df(spark, items):
    ids, texts = zip(*items) if items else ((), ())
    table = pa.table(
        {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


PASSAGES = [
    generate_prose(seed, 30, language)
    for seed, language in enumerate(["en", "de", "ru"] * 2)
]
BENCHMARK_ITEMS = [
    *enumerate(PASSAGES),
    (10, PASSAGES[0]),
    (10, PASSAGES[0]),
    (None, "lone item without an id"),
    (2, "One, two; three"),
    (11, "ON"),
    (12, "again again"),
    (13, "İstanbul"),
    *((20 + n, text) for n, text in enumerate([None, "", "... !!!"])),
]


def make_contaminated_texts():
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(60):
        words = rng.choice(PASSAGES).split()[rng.randrange(10) :][: rng.randint(8, 30)]
        passage = rng.choice([" ", ",\n", "_"]).join(words)
        texts.append(
            f"{generate_prose(100 + seed, 40)} {passage.title()} {generate_prose(200 + seed, seed)}"
        )
    halves = " ".join(PASSAGES[1].split()[:9]), " ".join(PASSAGES[1].split()[9:18])
    return [
        *texts,
        *halves,
        "again " * 9000,
        "a lone item without an id",
        *[PASSAGES[3]] * 50,
    ]


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (2000, 1200)])
def test_hits_spans_and_items_match_brute_force(spark, shard_bytes, block_bytes):
    texts = make_contaminated_texts()
    index_df = index_corpus(make_documents_df(spark, texts), shard_bytes)
    rows = find_contamination(
        index_df, make_benchmark_df(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            texts[row.doc_id], BENCHMARK_ITEMS
        )
        assert row.n_hit == len(hit_positions)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_saved_index_is_queried_without_shuffle(spark, folder):
    index_corpus(make_documents_df(spark, PASSAGES)).write.parquet(f"{folder}/index")
    index_df = spark.read.parquet(f"{folder}/index")
    contamination_df = find_contamination(
        index_df, make_benchmark_df(spark, [(7, PASSAGES[2])]), window=30
    )
    assert "Exchange" not in get_executed_plan(contamination_df)
    matched_df = contamination_df.where("n_hit > 0").select(
        "doc_id", "n_hit", "item_ids"
    )
    assert matched_df.collect() == [(2, 30, [7])]


def test_remove_spans_handles_duplicate_rows_and_null_ids(spark):
    texts = [
        "Žofie: one, TWO three! Kept. one two three",
        None,
        "one two",
        "one two three",
    ] * 2
    docs_df = make_documents_df(
        spark, texts, [None, None, 1, 1] * 2, spans=["mine"] * 8, _found=range(8)
    )
    contamination_df = find_contamination(
        index_corpus(docs_df), make_benchmark_df(spark, [(1, "one two three")])
    )
    cleaned_df = remove_spans(docs_df, contamination_df, "…")
    assert cleaned_df.columns == docs_df.columns and contamination_df.count() == 8
    expected = ["Žofie: …! Kept. …", None, "one two", "…"] * 2
    assert [row.text for row in cleaned_df.sort("_found").collect()] == expected


def test_empty_tables(spark):
    index_df = index_corpus(make_documents_df(spark, ["some words", None]))
    contamination_df = find_contamination(index_df, make_benchmark_df(spark, [])).drop(
        "doc_key"
    )
    assert sorted(contamination_df.collect()) == [(0, 2, 0, [], []), (1, 0, 0, [], [])]
    empty_index_df = index_corpus(make_documents_df(spark, []))
    assert (
        find_contamination(
            empty_index_df, make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_item_exposure_aggregates_matching_documents_per_item(spark):
    items = [
        (1, "red fox"),
        (1, "blue jay"),
        (2, "grey owl"),
        (3, None),
        (4, "jay"),
        (None, "red"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    texts = [
        "A red fox, a blue jay.",
        "RED FOX",
        "RED FOX",
        "red-fox",
        "owl grey",
        None,
    ]
    docs_df = make_documents_df(spark, texts, [8, 5, 5, None, 1, 2])
    contamination_df = find_contamination(index_corpus(docs_df), benchmark_df)
    expected = [(1, 4, 5), (2, 0, None), (3, 0, None), (4, 1, 8)]
    assert (
        sorted(compute_item_exposure(contamination_df, benchmark_df).collect())
        == expected
    )
