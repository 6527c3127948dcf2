"""Find near-duplicate embeddings with the epsilon grid order join (Böhm et al., 2001).

Unit vectors have cosine similarity of at least ``t`` if and only if their distance is at most
``epsilon = sqrt(2 - 2t)``. Vectors are projected onto the leading principal axes and sorted by
cell in a grid of that cell width. Pairs of intervals whose bounding boxes are more than epsilon
apart cannot contain a match and are pruned; the rest are split and joined recursively. Spark
recurses down to block pairs, and each task continues within its pair. The result is exact. Pruning
depends on the data: for vectors spread evenly over many dimensions, the join degrades to a blocked
matrix multiplication within each label.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.llm.batches import map_rows
from tallyreel.llm.components import connected_components, with_components
from tallyreel.llm.vectors import (
    Axes,
    iter_vector_blocks,
    is_finite,
    pack_arrays,
    principal_axes,
    unpack_arrays,
)
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.ordering import with_global_row_number
from tallyreel.workspace import materialize_parquet

_FAN_OUT = 16
_FINGERPRINT_COLUMNS = ["hash_1", "hash_2"]


@dataclass(frozen=True)
class GridJoinConfig:
    """The cosine similarity threshold, plus tuning parameters that do not affect the result.

    The grid has ``n_axes`` dimensions. A block holds at most ``block_values`` vector elements, and
    intervals of up to ``leaf_rows`` vectors are compared directly.
    """

    threshold: float = 0.93
    n_axes: int = 8
    block_values: int = 131_072
    leaf_rows: int = 256

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError(
                f"A cosine lies between -1 and 1; {self.threshold} does not."
            )

    @property
    def epsilon(self) -> float:
        """The distance threshold, with a rounding tolerance so that no matching pair is pruned."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-6


DEFAULT_GRID_JOIN_CONFIG = GridJoinConfig()


def cluster_embeddings(
    embeddings: DataFrame,
    within: str | None = "label",
    join: GridJoinConfig = DEFAULT_GRID_JOIN_CONFIG,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Vectors are linked if their double-precision cosine similarity meets the threshold and they have
    the same dimension and ``within`` value. ``n_links`` counts direct links, ``component_id`` is
    the smallest id in the connected component, and that vector is marked ``kept``. Identical vectors
    are searched once and weighted by their count; the full list of pairs is never materialized.

    A vector that is null, empty or zero, has a null or non-finite element or has a null label gets
    no links. Rows with a null id are dropped. Duplicate ids resolve to the valid row with the
    smallest label and vector.
    """
    vectors = materialize_parquet(_deduplicate_by_vec_id(embeddings, within), "vectors")
    valid = vectors.filter(F.col("vector").isNotNull())
    grouped = valid.groupBy("group", "vector", *_FINGERPRINT_COLUMNS).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    distinct = materialize_parquet(grouped, "distinct-vectors")
    axes = principal_axes(
        distinct.select(_l2_normalize(F.col("vector")).alias("vector")), centred=True
    )
    blocks = materialize_parquet(
        _build_grid_blocks(distinct, axes.leading(join.n_axes), join), "grid-blocks"
    )
    tiles = _find_candidate_block_pairs(
        blocks, min(join.n_axes, axes.shares.size), join.epsilon
    )
    for side in ("left", "right"):
        tiles = tiles.join(
            blocks.select("block", "content").toDF(side, f"{side}_content"), side
        )
    links = materialize_parquet(_link_tiles(tiles, join), "vector-links")

    degrees = links.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("first_id", "label"))
    clustered = with_components(
        distinct.join(degrees, "first_id", "left"), "first_id", roots
    ).select(
        *_FINGERPRINT_COLUMNS,
        (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
        "component_id",
    )
    cluster_lookup = materialize_parquet(
        clustered.filter(F.col("n_links") > 0), "vector-classes"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(vectors, cluster_lookup, _FINGERPRINT_COLUMNS, "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _deduplicate_by_vec_id(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return one row per ``vec_id``, with ``group``, ``vector`` and fingerprint if it is valid."""
    vector = F.col("embedding").cast("array<double>")
    label = F.lit("") if within is None else F.col(within).cast("string")
    prepared = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.concat(F.array_size(vector).cast("string"), F.lit(" "), label).alias("group"),
        vector.alias("vector"),
        F.when(is_finite(vector), F.array_max(F.transform(vector, F.abs))).alias(
            "largest"
        ),
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    exponent = F.least(F.floor(F.log2("largest")), F.lit(1023))
    scaled = _divide_by_scalar(F.col("vector"), F.pow(F.lit(2.0), exponent))
    is_valid = (F.col("largest") > 0) & F.col("group").isNotNull()
    entry = F.when(is_valid, F.struct("group", scaled.alias("vector")))
    deduplicated = (
        prepared.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min(entry).alias("entry"))
    )
    hashes = (
        F.xxhash64(F.lit(name), "entry").alias(name) for name in _FINGERPRINT_COLUMNS
    )
    return deduplicated.select("vec_id", "entry.*", *hashes)


def _build_grid_blocks(
    vectors: DataFrame, axes: Axes, join: GridJoinConfig
) -> DataFrame:
    """Pack vectors into blocks in grid order, with bounding box corners ``low`` and ``high``."""

    def project_block(block: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        matrix = np.array([row[1] for row in block])
        return matrix, axes.project(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        )

    def assign_cells(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in iter_vector_blocks(rows, join.block_values):
            cells = np.floor(project_block(block)[1] / join.epsilon).astype(np.int32)
            yield from ((*row[1:], cell) for row, cell in zip(block, cells))

    def pack_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in iter_vector_blocks(rows, join.block_values):
            matrix, points = project_block(block)
            ids, n_copies = np.array([row[2:] for row in block], np.int64).T
            content = pack_arrays(ids, n_copies, matrix, points)
            yield block[0][0], points.min(axis=0), points.max(axis=0), content

    by_dimension = vectors.select(
        F.size("vector"), "vector", "group", "first_id", "n_copies"
    )
    schema = "vector array<double>, group string, first_id long, n_copies long, cell array<int>"
    with_cells = materialize_parquet(
        map_rows(by_dimension, assign_cells, schema), "grid-cells"
    )
    sort_keys = ("group", "cell", "first_id")
    ordered = with_cells.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "group string, low array<double>, high array<double>, content binary"
    blocks = map_rows(
        ordered.select("group", "vector", "first_id", "n_copies"), pack_blocks, schema
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _find_candidate_block_pairs(
    blocks: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the ``left`` and ``right`` ids of block pairs that may contain a match.

    Each group's full range is first paired with itself. Each step splits both intervals of a pair
    into ``_FAN_OUT`` children and keeps the child pairs whose bounding boxes are within ``epsilon``.
    """
    boxes = with_global_row_number(blocks.drop("content"), ["block"]).withColumn(
        "pos", F.col("pos") - 1
    )
    boxes = materialize_parquet(boxes, "grid-boxes")
    spans, n_blocks = [1], boxes.count()
    while spans[0] * _FAN_OUT < n_blocks:
        spans.insert(0, spans[0] * _FAN_OUT)

    def axis_distance(axis: int) -> Column:
        gap_above = F.col("left_low")[axis] - F.col("right_high")[axis]
        gap_below = F.col("right_low")[axis] - F.col("left_high")[axis]
        return F.greatest(gap_above, gap_below, F.lit(0.0))

    is_within_epsilon = (
        sum(axis_distance(axis) ** 2 for axis in range(n_axes)) <= epsilon**2
    )
    root = F.lit(0).cast("bigint")
    pairs = boxes.select("group", root.alias("left"), root.alias("right")).distinct()
    for span in spans:
        intervals = boxes.groupBy("group", F.expr(f"pos div {span}")).agg(
            F.min("block"),
            F.array(*(F.min(F.col("low")[axis]) for axis in range(n_axes))),
            F.array(*(F.max(F.col("high")[axis]) for axis in range(n_axes))),
        )
        pairs = pairs.select("group", "left", "right")
        for side in ("left", "right"):
            first_child = F.col(side) * _FAN_OUT
            children = F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            renamed = intervals.toDF(
                "group", side, f"{side}_block", f"{side}_low", f"{side}_high"
            )
            pairs = pairs.withColumn(side, children).join(renamed, ["group", side])
        pairs = pairs.filter((F.col("left") <= F.col("right")) & is_within_epsilon)
    return pairs.select("left_block", "right_block").toDF("left", "right")


def _link_tiles(tiles: DataFrame, join: GridJoinConfig) -> DataFrame:
    """Return each linked vector's link count and local component ``label`` per block pair."""

    def find_links(rows: Iterator[tuple]) -> Iterator[tuple]:
        for contents in rows:
            blocks = [list(unpack_arrays(content)) for content in contents if content]
            ids, n_copies, matrix, points = map(np.concatenate, zip(*blocks))
            left = range(len(blocks[0][0]))
            right = range(left.stop, ids.size) or left
            norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
            n_links = np.zeros(ids.size)
            roots = np.arange(ids.size)
            for lhs, rhs in _iter_candidate_intervals(points, left, right, join):
                cosines = matrix[lhs] @ matrix[rhs].T / np.outer(norms[lhs], norms[rhs])
                i, j = np.nonzero(cosines >= join.threshold)
                i, j = i + lhs.start, j + rhs.start
                i, j = i[i < j], j[i < j]
                n_links += np.bincount(i, n_copies[j], ids.size)
                n_links += np.bincount(j, n_copies[i], ids.size)
                _union_sets(roots, i, j)
            labels = ids.copy()
            np.minimum.at(labels, roots, ids)
            linked = np.stack([ids, n_links.astype(np.int64), labels[roots]], axis=1)[
                n_links > 0
            ]
            yield from linked.tolist()

    right_content = F.when(
        F.col("left") != F.col("right"), F.col("right_content")
    ).alias("other")
    schema = "first_id bigint, n_links bigint, label bigint"
    return map_rows(tiles.select("left_content", right_content), find_links, schema)


def _iter_candidate_intervals(
    points: np.ndarray, left: range, right: range, join: GridJoinConfig
) -> Iterator[tuple[slice, slice]]:
    """Bisect two intervals to leaf size, pruning distant pairs. No row pair is yielded twice."""
    if left.start >= right.stop:
        return
    lhs = slice(left.start, left.stop)
    rhs = slice(right.start, right.stop)
    gap_above = points[lhs].min(axis=0) - points[rhs].max(axis=0)
    gap_below = points[rhs].min(axis=0) - points[lhs].max(axis=0)
    if np.linalg.norm(np.maximum(gap_above, gap_below).clip(min=0)) > join.epsilon:
        return
    if max(len(left), len(right)) <= join.leaf_rows:
        yield lhs, rhs
    elif len(left) >= len(right):
        for half in (left[: len(left) // 2], left[len(left) // 2 :]):
            yield from _iter_candidate_intervals(points, half, right, join)
    else:
        for half in (right[: len(right) // 2], right[len(right) // 2 :]):
            yield from _iter_candidate_intervals(points, left, half, join)


def _union_sets(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Union the sets of each ``(i, j)`` pair in place, with full path compression."""
    while (is_disjoint := roots[i] != roots[j]).any():
        i, j = i[is_disjoint], j[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[i], roots[j]), np.minimum(roots[i], roots[j])
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _l2_normalize(vector: Column) -> Column:
    return _divide_by_scalar(
        vector, F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    )


def _divide_by_scalar(vector: Column, divisor: Column) -> Column:
    """Divide element-wise. ``array_repeat`` stops Spark re-evaluating the divisor per element."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )
