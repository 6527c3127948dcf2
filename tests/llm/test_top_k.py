import math
from operator import mul

import numpy as np
import pytest

from tallyreel.llm import top_k
from tallyreel.llm.top_k import SearchConfig, quantized, top_inner_products
from tallyreel.llm.vectors import Axes
from tests.llm.support import create_embeddings_df, with_conflicting_columns
from tests.support import INF, NAN, assert_rows


def brute_force_top_k(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    int_vectors = {
        i: [math.floor(64 * x) for x in vector] for i, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        scores = {
            i: sum(map(mul, int_vectors[query_id], int_vectors[i]))
            for i in int_vectors
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        rows += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize(
    "layout", [SearchConfig(), SearchConfig(0.5, 12, block_values=400)]
)
def test_top_k_matches_brute_force(spark, layout):
    rng = np.random.default_rng(8)
    samples = (
        rng.normal(size=(400, 8)) * 0.7 ** np.arange(8) * rng.lognormal(-1, 1, (400, 1))
    )
    matrix = np.vstack([samples, np.tile(samples[0], (200, 1)), np.zeros((20, 8))])
    vectors = dict(zip((rng.permutation(620) - 300).tolist(), matrix.tolist()))
    vectors_df = quantized(
        create_embeddings_df(
            spark, [(i, vector, None) for i, vector in vectors.items()]
        )
    )
    top_k_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, layout
    )
    assert_rows(
        top_k_df, brute_force_top_k(vectors, [i for i in vectors if i % 5 == 0], 7)
    )


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_vectors = {
        1: [3e7, 0.02],
        2: [3e7, 0.04],
        3: [3e7, 0.05],
        4: [-1.0],
        5: [],
        6: [1.0, 2.0, 3.0],
    }
    invalid_rows = [
        (7, None),
        (8, [None]),
        (9, [NAN]),
        (10, [-INF]),
        (11, [1e300]),
        (None, [1.0]),
    ]
    rows = [
        (*row, 0)
        for row in [*valid_vectors.items(), *invalid_rows, (4, [-1.0]), (4, [5.0])]
    ]
    vectors_df = quantized(with_conflicting_columns(create_embeddings_df(spark, rows)))
    assert_rows(
        top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_vectors, list(valid_vectors), 20),
    )


def test_bounds_prune_most_inner_products(monkeypatch):
    rng = np.random.default_rng(9)
    matrix = (
        rng.normal(0, 99, (5000, 16))
        * 0.6 ** np.arange(16)
        * rng.lognormal(0, 1, (5000, 1))
    )
    matrix = matrix.astype(np.int64)
    matrix = matrix[np.argsort(-(matrix**2).sum(axis=1))]
    axes = Axes(np.eye(16)[:, :3], np.ones(3))
    rows = list(zip(matrix.tolist(), range(5000)))
    queries, candidates = (
        top_k._VectorBlock(top_k._pack_vectors(block_rows), axes)
        for block_rows in (rows[::100], rows)
    )

    n_products = []
    original_exact_scores = top_k._exact_scores

    def exact_scores_spy(left, i, right, j):
        n_products.append(i.size)
        return original_exact_scores(left, i, right, j)

    monkeypatch.setattr(top_k, "_exact_scores", exact_scores_spy)
    assert (
        len(top_k._search_top_k(queries, np.full(50, top_k._NO_FLOOR), candidates, 5))
        == 50 * 5
    )
    assert sum(n_products) < 0.02 * 50 * 5000


def test_empty_input(spark):
    vectors_df = quantized(create_embeddings_df(spark, []))
    assert top_inner_products(vectors_df, vectors_df).collect() == []
