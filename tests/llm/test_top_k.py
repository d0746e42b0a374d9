"""Tests for M-tree top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from airledger.llm.mtree import TopKSearch, build_tree
from airledger.llm.top_k import build_index, quantise, search_index
from tests.comparison import assert_rows_equal
from tests.llm.texts import make_df


def brute_force(vectors, queries, k):
    for query_id, query in queries:
        candidates = (row for row in vectors if row[0] != query_id)
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def make_clustered_vectors(rng, count):
    centres = rng.integers(-1_000, 1_000, (30, 6))
    return centres[rng.integers(30, size=count)] + rng.integers(-20, 20, (count, 6))


@pytest.mark.parametrize(
    "make",
    [
        lambda rng: make_clustered_vectors(rng, 600),
        lambda rng: rng.integers(-1, 2, (600, 3)),
        lambda rng: rng.integers(-9, 9, (600, 4)) * rng.choice([0, 1, 500], (600, 1)),
        lambda rng: 10**9 + rng.integers(3, size=(600, 4)),
        lambda rng: np.ones((600, 2), int),
    ],
    ids=["clusters", "ties", "unequal lengths", "beyond exact doubles", "all equal"],
)
def test_tree_search_returns_exact_neighbours(make):
    rng = np.random.default_rng(1)
    vectors, ids = make(rng), rng.permutation(600)
    search = TopKSearch(
        build_tree(ids, vectors, page_size=4), ids[:20], vectors[:20], k=5
    )
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [row[2:] for row in brute_force(rows, rows[:20], 5)]
    assert (
        list(zip(search.ids.ravel().tolist(), search.scores.ravel().tolist()))
        == expected
    )


def test_stored_bounds_prune_most_distance_computations():
    vectors = make_clustered_vectors(np.random.default_rng(2), 5_000)
    ids = np.arange(5_000)
    pages = build_tree(ids, vectors, page_size=16)
    assert max(len(page.targets) for page in pages) <= 16
    assert TopKSearch(pages, ids[:50], vectors[:50], k=5).computed < 0.15 * 50 * 5_000


def test_search_matches_brute_force_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(3)
    valid_rows = list(enumerate(rng.normal(size=(300, 5)).astype(np.float32).tolist()))
    valid_rows += [(n, valid_rows[0][1]) for n in range(300, 450)]
    valid_rows += [
        valid_rows[10],
        (450, []),
        (460, [9.0]),
        (470, [0.0] * 5),
        (480, [1.0] * 7),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
    ]
    rows = [
        *valid_rows,
        (None, [5.0]),
        *((500 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]

    vectors = quantise(
        make_df(spark, "embeddings", rows).selectExpr("*", "1 vector", "2 shard")
    )
    index = build_index(vectors, page_size=8, shard_values=600)
    result = search_index(
        index, vectors.filter("vec_id % 10 = 0"), k=3, block_values=150
    )
    quantised_rows = [
        (n, tuple(math.floor(256 * x) for x in vector)) for n, vector in valid_rows
    ]
    assert_rows_equal(
        result,
        brute_force(
            quantised_rows, {row for row in quantised_rows if row[0] % 10 == 0}, 3
        ),
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = quantise(make_df(spark, "embeddings", [(0, [1.0]), (1, [-0.001])]))
    result = search_index(build_index(vectors), vectors, k=5)
    assert_rows_equal(result, [(0, 1, 1, -256), (1, 1, 0, -256)])
