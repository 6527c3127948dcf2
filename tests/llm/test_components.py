import random

import numpy as np
import pytest

from tallyreel.llm.components import connected_components
from tallyreel.llm.linking import link_within_groups
from tallyreel.sources.literals import create_literal_df
from tests.llm.support import reference_connected_components
from tests.support import MAX_LONG, MIN_LONG, collect_rows


def test_handles_chains_hubs_self_loops_and_duplicate_edges(spark, either_scale):
    rng = random.Random(1)
    chain = rng.sample(range(100, 124), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        *((rng.randrange(40), rng.randrange(40)) for _ in range(25)),
        *[(MIN_LONG, MAX_LONG), (MAX_LONG, MIN_LONG), (77, 77)],
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_rows(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input(spark):
    assert connected_components(
        create_literal_df(spark, [], "a bigint, b bigint")
    ).isEmpty()


@pytest.mark.parametrize("n_blocks", [1, 12])
def test_split_group_preserves_connectivity_with_few_edges(spark, n_blocks):
    def build_matcher(values):
        points = np.array(values)
        return lambda index, candidates: abs(points[candidates] - points[index]) <= 1

    rng = random.Random(2)
    values = (
        [0] * 200 + [1, 2, 3] + [50] * 30 + [rng.randrange(100, 250) for _ in range(70)]
    )
    rng.shuffle(values)
    rows = [
        (7, node, value, len(values), n_blocks) for node, value in enumerate(values)
    ]
    schema = "group bigint, node bigint, payload int, n_members bigint, n_blocks bigint"
    edges = collect_rows(
        link_within_groups(create_literal_df(spark, rows, schema), build_matcher)
    )

    nodes = range(len(values))
    pairs = [(i, j) for i in nodes for j in range(i) if abs(values[i] - values[j]) <= 1]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)
    assert len(edges) < 3 * len(values) < len(pairs)
