"""Test the metric-space similarity join against an all-pairs comparison of unhashed shingles."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from signalsieve.llm import queries
from signalsieve.llm.components import connected_components
from signalsieve.llm.jaccard_join import find_similar_pairs, cluster_near_duplicates
from signalsieve.llm.jaccard_space import JaccardSpace
from signalsieve.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_documents_df,
    make_empty_documents_df,
    make_corpus,
    make_random_text,
    read_texts,
)

BASE = make_random_text(1, 150)
BOILERPLATE = make_random_text(2, 400)
TEXTS = make_corpus(
    make_random_text(3, 23),
    " ".join(make_random_text(3, 23).split()[:20]),
    " ".join(make_random_text(3, 23).split()[4:]),
    "two words",
    "Two\n\tWORDS",
    "Élan",
    "élan",
    make_random_text(4, 30_000),
    replace_random_words(make_random_text(4, 30_000), 0, 50),
    *([BASE] * 20),
    *(replace_random_words(BASE, n, 1 + n % 4) for n in range(70)),
    *(f"{BOILERPLATE} {make_random_text(100 + n, 5 + 3 * n)}" for n in range(25)),
    *(" ".join(BOILERPLATE.split()[5 * n : 5 * n + 90]) for n in range(60)),
)


def build_shingle_sets(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + bool(words))
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + width]) for start in starts
        }
    return shingle_sets


def all_links(shingle_sets, threshold):
    edges = set()
    for left, right in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and Fraction(intersection_size, union_size) >= Fraction(
            str(threshold)
        ):
            edges.add((left, right, intersection_size, union_size))
    return edges


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right, *_ in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_clusters(texts, width, threshold):
    shingle_sets = build_shingle_sets(texts, width)
    roots = find_connected_components(shingle_sets, all_links(shingle_sets, threshold))
    return {
        doc_id: (len(shingles), roots[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


@pytest.mark.parametrize(
    "width, threshold, task_load", [(4, 0.85, 25_000), (5, 0.8, 2**20)]
)
def test_clusters_match_brute_force(spark, width, threshold, task_load):
    result_df = cluster_near_duplicates(
        make_documents_df(spark, TEXTS), width, threshold, task_load
    )

    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == compute_expected_clusters(TEXTS, width, threshold)


def test_pairs_and_membership_cover_all_edges(spark):
    shingle_sets = build_shingle_sets(TEXTS, 4)
    representatives = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingles
            )
            if shingles
            else doc_id
        )
        for doc_id, shingles in shingle_sets.items()
    }

    result = find_similar_pairs(
        make_documents_df(spark, TEXTS), 4, 0.85, task_load=25_000
    )

    degrees = Counter(
        node for edge in all_links(shingle_sets, 0.85) for node in edge[:2]
    )
    actual = collect_by_id(result.link_counts(), "representative", "n_links")
    assert actual == {
        doc_id: (representatives[doc_id], degrees[doc_id]) for doc_id in shingle_sets
    }
    expected = all_links(
        {doc_id: shingle_sets[doc_id] for doc_id in representatives.values()}, 0.85
    )
    assert (
        sorted(result.pairs.collect()) == sorted(expected)
        and (-5, 2**62, 17, 20) in expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75, 0.85, 0.95, 1])
def test_join_finds_pairs_across_partition_boundaries(threshold):
    rng = np.random.default_rng(0)
    ranges = zip(rng.integers(0, 300, 400), rng.integers(20, 60, 400))
    shingle_sets = [
        np.arange(start, start + size, dtype=np.uint64) for start, size in ranges
    ]

    batches = JaccardSpace(Fraction(str(threshold))).join(
        shingle_sets, np.zeros(len(shingle_sets), bool)
    )

    edges = {tuple(edge) for batch in batches for edge in batch.T.tolist()}
    assert edges == all_links(dict(enumerate(map(set, shingle_sets))), threshold)


def test_pivots_partition_disjoint_clusters_without_replication():
    shingle_sets = [
        np.arange(100, dtype=np.uint64) + 1000 * (n % 5) + n // 5 for n in range(20)
    ]

    membership, pivots, connected = JaccardSpace(Fraction(17, 20)).split(
        shingle_sets[:4], shingle_sets
    )

    assert len(pivots) == 4 and membership.sum(axis=1).tolist() == [4] * 5
    assert (connected == membership[:4]).all()


def test_contracts_components_spanning_multiple_tasks(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 160)),
        (7, 7),
        (2000, 2000),
    ]

    result_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task=25
    )

    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert collect_by_id(result_df, "parent") == {
        node: root for node, root in roots.items() if node != root
    }


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_empty_documents_df(spark)).collect() == []


def test_query_clusters_every_document(spark, tiny_dir):
    result_df = queries.near_duplicate_classes(spark, tiny_dir)

    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == compute_expected_clusters(read_texts(tiny_dir), 4, 0.85)
