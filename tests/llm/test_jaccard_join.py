"""Tests for the Jaccard join, signature trees and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import frames, jaccard_join, meetings, signature_tree
from nightledger.llm.components import connected_components, local_roots
from nightledger.llm.families import find_shared_prefixes
from nightledger.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from nightledger.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    lower_ascii,
    generate_prose,
    split_words,
)

SETS = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25)


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return [min(component) for component in components]


def brute_force_clusters(texts, width=5, percent=75):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    sets = [build_shingles(split_words(lower_ascii(text))) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], percent)]
    degrees = Counter(node for edge in edges for node in edge)
    roots = reference_connected_components(len(sets), edges)
    return [(n, len(sets[n]), roots[n], degrees[n]) for n in range(len(sets))]


def to_sorted_arrays(sets):
    return [np.array(sorted(tokens)) for tokens in sets]


@given(SETS, SETS, st.sampled_from([1, 50, 75, 100]))
@settings(deadline=None)
def test_similar_pairs_match_brute_force(left, right, percent):
    cross_matches = signature_tree.similar_pairs(
        to_sorted_arrays(left), to_sorted_arrays(right), percent
    )
    pairs = product(range(len(left)), range(len(right)))
    expected = [(a, b) for a, b in pairs if is_similar(left[a], right[b], percent)]
    assert sorted(zip(*cross_matches)) == expected
    self_join_matches = signature_tree.similar_pairs(
        to_sorted_arrays(left), None, percent
    )
    pairs = combinations(range(len(left)), 2)
    expected = [[a, b] for a, b in pairs if is_similar(left[a], left[b], percent)]
    assert sorted(map(sorted, zip(*self_join_matches))) == expected


def test_signature_tree_prunes_low_overlap_sets_early(monkeypatch):
    comparison_counts = []
    original_may_be_similar = signature_tree.may_be_similar

    def spy_may_be_similar(left, right, nodes, percent):
        comparison_counts.append(len(nodes[0]))
        return original_may_be_similar(left, right, nodes, percent)

    monkeypatch.setattr(signature_tree, "may_be_similar", spy_may_be_similar)
    sets = [
        np.concatenate([np.arange(50), 100 * n + np.arange(50)]) for n in range(1, 513)
    ]
    assert not len(signature_tree.similar_pairs(sets, None, 75)[0])
    assert sum(comparison_counts) < 4 * len(sets)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, n) for n in range(70, 99)),
        (5, 5),
        (100, 100),
    ]
    edges += [(rng.randrange(101, 200), rng.randrange(101, 200)) for _ in range(70)]
    expected = reference_connected_components(200, edges)
    assert local_roots(200, *np.array(edges).T).tolist() == expected
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert sorted(result_df.collect()) == [
        (n, root) for n, root in enumerate(expected) if n != root
    ]


def make_edge_case_texts():
    shared_passage = generate_prose(1000, 60)
    long_text = generate_prose(1001, 20_000)
    texts = [generate_prose(n, 10 + 3 * n) for n in range(40)]
    texts += [replace_random_words(texts[n], n, 1 + n % 6) for n in range(10, 40)]
    texts += [replace_random_words(texts[39], n, n % 5) for n in range(80)]
    texts += [f"{shared_passage} {generate_prose(n, n % 30)}" for n in range(100, 160)]
    texts += [texts[5]] * 100 + [texts[5].upper(), texts[5].replace(" ", "\n  ")]
    mutated_text = generate_prose(1002, 100)
    for step in range(12):
        texts.append(mutated_text := replace_random_words(mutated_text, step, 2))
    # A Jaccard similarity of 3/4 is exactly at the default threshold; 5/7 is just below it.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "k l m n o p q r s",
        "k l m n o p q r s t u",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 200),
        "one two three",
        "É",
        "é",
        "z " * 5,
        "z " * 50,
        "z " * 4,
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.Random(2).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 50, cell_weight=6000)]
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity, monkeypatch):
    if similarity != SimilarityConfig():
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = make_edge_case_texts()
    result_df = jaccard_groups(make_documents_df(spark, texts), similarity)
    assert sorted(result_df.collect()) == brute_force_clusters(
        texts, similarity.width, similarity.percent
    )


def test_two_pass_clustering_without_link_counts_matches_brute_force(spark, n_visits):
    template = generate_prose(0, 150)
    texts = make_edge_case_texts() + [
        replace_random_words(template, n, 2 + n % 5) for n in range(200)
    ]
    result_df = jaccard_groups(
        make_documents_df(spark, texts),
        SimilarityConfig(cell_weight=3000),
        count_links=False,
    )
    assert sorted(result_df.collect()) == [
        row[:3] for row in brute_force_clusters(texts, 5, 75)
    ]
    assert len(n_visits) == 2


def test_replication_is_bounded_for_large_cluster_of_loosely_similar_texts(
    spark, n_visits
):
    texts = [
        replace_random_words(" ".join(f"word{n}" for n in range(150)), n, 2)
        for n in range(3000)
    ]
    small_cell_config = SimilarityConfig(cell_weight=40_000)
    result_df = jaccard_groups(
        make_documents_df(spark, texts), small_cell_config, count_links=False
    )
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    # Each text is compared within its own cell and against two leading cells (3 copies).
    # Each leading cell is also replicated to the ~50 other cells (about 2 more per text).
    assert sum(n_visits) < (3 + 2) * len(texts)


@pytest.fixture
def n_visits(monkeypatch):
    """Record the number of text replicas shuffled by each comparison plan."""
    counts = []
    original_plan_visits = meetings._plan_visits

    def spy_plan_visits(*args):
        counts.append((replicas_df := original_plan_visits(*args)).count())
        return replicas_df

    monkeypatch.setattr(meetings, "_plan_visits", spy_plan_visits)
    return counts


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, n_visits):
    template = generate_prose(0, 150)
    texts = [replace_random_words(template, n, 1) for n in range(10_000)] + [
        replace_random_words(template, -1, 2)
    ]
    result_df = jaccard_groups(
        make_documents_df(spark, [*texts, generate_prose(1, 150), texts[5]])
    )
    clusters = result_df.groupBy("component_id", "n_links").count().collect()
    assert sorted(clusters) == [(0, 10_001, 10_002), (10_001, 0, 1)]
    assert n_visits[0] < 2 * len(texts)


def test_shared_prefixes_are_deduplicated_across_partitions(spark):
    docs = make_documents_df(
        spark, [" ".join(f"word{n}" for n in range(104))] * 300
    ).repartition(12)
    prefixes_df = find_shared_prefixes(
        docs.selectExpr("xxhash64(text) AS key", "text"), SimilarityConfig()
    )
    assert prefixes_df.count() == SimilarityConfig().prefix_size(100)


def test_hot_text_is_shingled_once_and_preserves_link_counts(spark, monkeypatch):
    text_counts = []
    original_find_families = jaccard_join.find_families

    def spy_find_families(texts_df, similarity):
        text_counts.append(texts_df.count())
        return original_find_families(texts_df, similarity)

    monkeypatch.setattr(jaccard_join, "find_families", spy_find_families)
    monkeypatch.setattr(jaccard_join, "MAX_HOT_TEXTS", 10)
    hot_text = generate_prose(1, 100)
    rare_text = generate_prose(2, 100)
    texts = [replace_random_words(hot_text, 0, 1), *[hot_text] * 60, *[rare_text] * 3]
    result_df = jaccard_groups(make_documents_df(spark, texts).repartition(12))
    assert sorted(result_df.collect()) == brute_force_clusters(texts, 5, 75)
    assert text_counts == [1 + 1 + 3]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a = generate_prose(1, 80)
    text_b = generate_prose(2, 80)
    text_c = generate_prose(3, 80)
    rows = [
        (4, text_a),
        (4, text_a),
        (4, replace_random_words(text_a, 0, 1)),
        (9, text_a),
        (None, text_a),
        (9, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (6, None), (7, ""), (7, "")]
    ids, texts = zip(*rows)
    conflicting_columns = dict.fromkeys(
        ("digest", "key", "root", "_verdict", "n_links"), [1] * len(rows)
    )
    docs = make_documents_df(spark, texts, ids, **conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        4: 1,
        9: 1,
        None: 1,
        6: 1,
        7: 2,
    }
    assert deduplicated_df.where("doc_id = 9").first().text == text_b


def test_similarity_config_rejects_invalid_percent():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
