import numpy as np
import pytest

from tallyreel.llm.grid_join import (
    GridJoinConfig,
    _find_candidate_block_pairs,
    _iter_candidate_intervals,
    cluster_embeddings,
)
from tallyreel.sources.literals import create_literal_df
from tests.llm.support import (
    create_embeddings_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import INF, NAN, assert_rows


@pytest.mark.parametrize(
    ("width", "join"),
    [
        (4, GridJoinConfig(block_values=32, leaf_rows=3)),
        (24, GridJoinConfig(leaf_rows=16)),
    ],
)
def test_clusters_match_brute_force(spark, width, join):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, width))
    samples = centres[rng.integers(0, 40, 300)] + rng.normal(0, 0.27, (300, width))
    matrix = np.vstack(
        [samples * rng.uniform(0.1, 9, (300, 1)), np.tile(centres[0], (150, 1))]
    )
    ids = rng.permutation(450) - 200
    labels = rng.integers(0, 3, 450)

    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    df = create_embeddings_df(
        spark, zip(ids.tolist(), matrix.tolist(), labels.tolist())
    )
    expected = [(i, degree, roots[i], roots[i] == i) for i, degree in degrees]
    assert_rows(cluster_embeddings(df, join=join), expected)


def test_handles_edge_case_rows(spark, large_scale):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(120, [1.0, 1.0], None), (121, [1.0, 1.0], None), (122, [1.0, 1.0], 2)]
    rows += [(123, [1.0, 1.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1e-320, 1e-320], 1), (2, [1e308, 1e308], 1), (None, [1.0, 1.0], 1)]
    rows += [(3, [1.0, 1.0], 1), (3, [1.0, 1.0], 1), (3, None, 1)]
    expected += [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    # The second vector has norm 100, so the pair's cosine similarity is exactly the threshold.
    rows += [(8, [1.0, 0.0, 0.0, 0.0, 0.0], 1), (9, [93.0, 35.0, 11.0, 2.0, 1.0], 1)]
    expected += [(8, 1, 8, True), (9, 1, 8, False)]
    assert_rows(
        cluster_embeddings(with_conflicting_columns(create_embeddings_df(spark, rows))),
        expected,
    )


def test_compares_all_vectors_without_grouping_column(spark):
    df = create_embeddings_df(spark, [(1, [1.0, 0.1], 1), (2, [1.0, 0.0], None)])
    assert_rows(
        cluster_embeddings(df, within=None), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_prunes_distant_block_pairs(spark):
    rows = [("a", [float(block)], [block + 0.8], b"", block) for block in range(300)]
    schema = "group string, low array<double>, high array<double>, content binary, block bigint"
    pairs = _find_candidate_block_pairs(
        create_literal_df(spark, rows, schema), n_axes=1, epsilon=0.3
    )
    assert_rows(pairs, [(i, j) for i in range(300) for j in (i, i + 1) if j < 300])


def test_prunes_distant_interval_pairs():
    points = np.arange(64.0)[:, None]
    all_indices = range(64)
    leaves = list(
        _iter_candidate_intervals(
            points, all_indices, all_indices, GridJoinConfig(leaf_rows=4)
        )
    )
    assert leaves == [(slice(start, start + 4),) * 2 for start in range(0, 64, 4)]


def test_empty_input(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).collect() == []
