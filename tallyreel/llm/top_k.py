"""Exact top-k inner product search with norm pruning and SVD rotation (Li et al., 2017).

Candidates are scanned in descending norm order while each query tracks a threshold: its k-th best
score so far. The Cauchy-Schwarz inequality then prunes candidates at two levels:

* ``|q| |p|`` is an upper bound on the score, so once it falls below the threshold, all remaining
  candidates can be skipped;
* after rotation onto the singular axes, the leading terms account for most of the score, and their
  partial sum plus the product of the two residual norms is another upper bound.

The remaining pairs are scored exactly in integer arithmetic. The highest-norm candidates give each
query an initial threshold, which determines the candidate blocks it is joined with. For uniformly
distributed vectors of equal norm, this degrades to a cross join of query and candidate blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.limits import max_tasks
from tallyreel.llm.batches import map_rows
from tallyreel.llm.vectors import (
    Axes,
    as_matrix,
    iter_vector_blocks,
    pack_arrays,
    principal_axes,
    unpack_arrays,
)
from tallyreel.operators.ordering import top_rows_per_group, with_global_row_number
from tallyreel.workspace import materialize_parquet

_NO_FLOOR = np.iinfo(np.int64).min
_MAX_SQUARED_LENGTH = 2.0**62
_PAIRS_AT_ONCE = 8192
_FIRST_STEP, _LARGEST_STEP = 32, 512
_MAX_BLOCK_QUERIES = 2048

# Fraction of |q| |p| added to the upper bounds to allow for floating-point rounding error.
_SLACK = 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Performance settings for the search. They never affect its results.

    Partial sums use the leading axes that capture ``head_energy`` of the candidates' energy.
    Initial thresholds come from the ``n_longest`` highest-norm candidates. Each block holds at most
    ``block_values`` vector components.
    """

    head_energy: float = 0.8
    n_longest: int = 4096
    block_values: int = 2_097_152


DEFAULT_LAYOUT = SearchConfig()


def quantized(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component ``x`` quantized to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a scaled norm of
    2^31 or more, whose scores could overflow 64 bits. The remaining rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    scaled_df = embeddings.select(
        F.col("vec_id").cast("bigint"), scaled.alias("scaled")
    )
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    # Null, NaN and infinite components propagate to the norm, so this filter drops them too.
    valid_df = scaled_df.dropna().filter(squared_norm < _MAX_SQUARED_LENGTH)
    vector = F.transform("scaled", lambda x: F.floor(x))
    return materialize_parquet(
        valid_df.groupBy("vec_id").agg(F.min(vector).alias("vector")), "quantized"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    config: SearchConfig = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantized`. A query never matches its own
    id, and ties are broken by ascending id. If there are fewer than ``k`` candidates, all are
    returned. Vectors with fewer dimensions are treated as zero-padded, so an empty or zero vector
    always scores 0.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    axes = principal_axes(candidates, centred=False)
    axes = axes.leading(
        int(np.searchsorted(np.cumsum(axes.shares), config.head_energy)) + 1
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0).cast("bigint"), lambda acc, x: acc + x * x
    )
    sort_keys = (squared_norm.desc(), F.col("vec_id"))
    sorted_candidates = candidates.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = materialize_parquet(
        _build_candidate_blocks(sorted_candidates, config), "candidate-blocks"
    )
    seed = _collect_top_norm_candidates(blocks, config.n_longest)
    query_blocks = materialize_parquet(
        _build_query_blocks(queries, seed, axes, k, config), "query-blocks"
    )

    def search_tiles(tiles: Iterator[tuple]) -> Iterator[tuple]:
        for packed_queries, thresholds, packed_candidates in tiles:
            query_block = _VectorBlock(packed_queries, axes)
            candidate_block = _VectorBlock(packed_candidates, axes)
            hits = _search_top_k(
                query_block, next(unpack_arrays(thresholds)), candidate_block, k
            )
            hits[:, 0] = query_block.ids[hits[:, 0]]
            yield from hits.tolist()

    hits = map_rows(
        _build_tiles(query_blocks, blocks),
        search_tiles,
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_hits = top_rows_per_group(hits, ["query_id"], k, [F.desc("score"), "vec_id"])
    return top_hits.withColumn("rank", F.col("rank").cast("int"))


class _VectorBlock:
    """A block of vectors with precomputed norms, leading coordinates and residual norms."""

    def __init__(self, packed: bytes, axes: Axes):
        self.ids, self.vectors = unpack_arrays(packed)
        values = self.vectors.astype(np.float64)
        self.lengths = np.linalg.norm(values, axis=1)
        projected = axes.project(values)
        residual_norms = np.sqrt(
            (self.lengths**2 - (projected**2).sum(axis=1)).clip(min=0)
        )
        # The inner product of two of these rows is the partial sum plus the residual upper bound.
        self.bounds = np.column_stack(
            [projected, residual_norms, self.lengths * _SLACK**0.5]
        )


def _search_top_k(
    queries: _VectorBlock, thresholds: np.ndarray, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return each query's top ``k`` hits that score at or above its threshold.

    Each row is (query index, candidate id, score). Candidates must be sorted by descending norm.
    ``thresholds`` is updated in place.
    """
    hits = np.empty((0, 3), np.int64)
    start, step = 0, _FIRST_STEP
    while start < candidates.ids.size:
        norm_bounds = queries.lengths * candidates.lengths[start] * (1 + _SLACK)
        [active] = np.nonzero(norm_bounds >= thresholds)
        if not active.size:
            break
        pair_bounds = queries.bounds[active] @ candidates.bounds[start : start + step].T
        i, j = np.nonzero(pair_bounds >= thresholds[active, None])
        i, j = active[i], j + start
        scores = _exact_scores(queries.vectors, i, candidates.vectors, j)
        is_hit = (scores >= thresholds[i]) & (queries.ids[i] != candidates.ids[j])
        if is_hit.any():
            hits = np.vstack(
                [hits, np.column_stack([i, candidates.ids[j], scores])[is_hit]]
            )
            hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
            ranks = np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0])
            thresholds[hits[ranks == k - 1, 0]] = hits[ranks == k - 1, 2]
            hits = hits[ranks < k]
        start = start + step
        step = min(2 * step, _LARGEST_STEP)
    return hits


def _exact_scores(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    scores = np.empty(i.size, np.int64)
    for start in range(0, i.size, _PAIRS_AT_ONCE):
        chunk = slice(start, start + _PAIRS_AT_ONCE)
        operands = left[i[chunk], :n_dims], right[j[chunk], :n_dims]
        scores[chunk] = np.einsum("ij,ij->i", *operands, dtype=np.int64)
    return scores


def _build_candidate_blocks(
    sorted_candidates: DataFrame, config: SearchConfig
) -> DataFrame:
    def pack_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in iter_vector_blocks(rows, config.block_values):
            max_norm = np.linalg.norm(np.array(block[0][1], np.float64))
            yield len(block), max_norm, _pack_vectors([row[1:] for row in block])

    vectors_df = sorted_candidates.select(F.lit(0), "vector", "vec_id")
    blocks = map_rows(
        vectors_df, pack_blocks, "size int, longest double, candidates binary"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _collect_top_norm_candidates(blocks: DataFrame, n: int) -> bytes:
    """Pack the ``n`` highest-norm candidates into one block, collecting only the blocks needed."""
    last_block_id, n_selected = -1, 0
    for block_id, size in blocks.select("block", "size").orderBy("block").take(n):
        if n_selected < n:
            last_block_id = block_id
            n_selected = n_selected + size
    first_blocks = blocks.filter(F.col("block") <= last_block_id).select(
        "block", "candidates"
    )
    rows = []
    for _, packed in sorted(first_blocks.collect()):
        ids, vectors = unpack_arrays(packed)
        rows += zip(vectors[:n], ids)
    return _pack_vectors(rows[:n])


def _build_query_blocks(
    queries: DataFrame, seed: bytes, axes: Axes, k: int, config: SearchConfig
) -> DataFrame:
    """Pack queries into blocks with their initial score thresholds (``floors``).

    ``needs`` is the minimum norm a candidate must have to reach any threshold in the block.
    """

    def pack_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        seed_block = _VectorBlock(seed, axes)
        keyed_rows = (
            (index // _MAX_BLOCK_QUERIES, *row) for index, row in enumerate(rows)
        )
        for block in iter_vector_blocks(keyed_rows, config.block_values):
            packed = _pack_vectors([row[1:] for row in block])
            query_block = _VectorBlock(packed, axes)
            thresholds = np.full(len(block), _NO_FLOOR)
            _search_top_k(query_block, thresholds, seed_block, k)
            min_norm = (thresholds / query_block.lengths.clip(min=1)).min()
            yield min_norm, packed, pack_arrays(thresholds)

    schema = "needs double, queries binary, floors binary"
    blocks = map_rows(queries.select("vector", "vec_id"), pack_blocks, schema)
    return blocks.withColumn("query_block", F.monotonically_increasing_id())


def _build_tiles(query_blocks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each query block with the candidate blocks that meet its minimum norm."""
    block_norms = with_global_row_number(blocks.select("block", "longest"), ["block"])
    block_positions = F.explode(F.sequence(F.lit(0), F.lit(blocks.count()))).alias(
        "pos"
    )
    pairs = query_blocks.select("query_block", "needs", block_positions).join(
        block_norms, "pos"
    )
    eligible_pairs = pairs.filter(F.col("longest") * (1 + _SLACK) >= F.col("needs"))
    tiles = eligible_pairs.select("query_block", "block").join(
        query_blocks, "query_block"
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    repartitioned = tiles.repartition(max_tasks(blocks.sparkSession), "block")
    return repartitioned.join(blocks, "block").select("queries", "floors", "candidates")


def _pack_vectors(rows: list[tuple]) -> bytes:
    """Serialize (vector, id) rows, using the smallest integer dtype that fits the components."""
    matrix = as_matrix([vector for vector, _ in rows], np.int64)
    dtype = np.min_scalar_type(-np.abs(matrix).max(initial=0) - 1)
    return pack_arrays(
        np.array([row[1] for row in rows], np.int64), matrix.astype(dtype)
    )
