"""Shared helpers for embedding operators: validation, principal axes and block serialization."""

import io
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.llm.batches import map_batches


class Axes(NamedTuple):
    """Orthonormal axes (as columns) and each axis's share of total energy, in descending order."""

    directions: np.ndarray
    shares: np.ndarray

    def leading(self, n_axes: int) -> "Axes":
        return Axes(self.directions[:, :n_axes], self.shares[:n_axes])

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Project rows onto the axes, truncating or zero-padding them to the axes' dimension."""
        dim = min(matrix.shape[1], len(self.directions))
        return matrix[:, :dim] @ self.directions[:dim]


def is_finite(vector: Column) -> Column:
    """Return false if the vector is null or has a null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def principal_axes(vectors: DataFrame, centred: bool) -> Axes:
    """Compute the right singular vectors of the ``vector`` values with the most common dimension.

    Each task computes a partial Gram matrix; only their sum is collected to the driver.
    """
    dim_counts = (
        vectors.groupBy(F.size("vector").alias("width"))
        .count()
        .filter(F.col("width") > 0)
    )
    most_common = dim_counts.orderBy(F.desc("count"), "width").first()
    if most_common is None:
        return Axes(np.ones((1, 1)), np.ones(1))
    dim = most_common.width

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim))
        for batch in batches:
            matrix = (
                batch["vector"].flatten().to_numpy().reshape(-1, dim).astype(np.float64)
            )
            moments += np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    same_dim_df = vectors.select("vector").filter(F.size("vector") == dim)
    cell_sums = (
        map_batches(same_dim_df, sum_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = (
        cell_sums.toArrow().sort_by("cell").column(1).to_numpy().reshape(dim + 1, dim)
    )
    gram, column_sums = moments[:-1], moments[-1]
    if centred:
        gram = gram - np.outer(column_sums, column_sums) / most_common["count"]
    directions, eigenvalues, _ = np.linalg.svd(gram)
    return Axes(directions, eigenvalues / (eigenvalues.sum() or 1))


def iter_vector_blocks(rows: Iterator[tuple], max_values: int) -> Iterator[list[tuple]]:
    """Batch consecutive (group, vector, ...) rows of the same group into blocks.

    A padded block holds at most ``max_values`` values, unless a single vector exceeds that limit.
    """
    for _, group in groupby(rows, lambda row: row[0]):
        block, max_dim = [], 1
        for row in group:
            if block and (len(block) + 1) * max(max_dim, len(row[1])) > max_values:
                yield block
                block, max_dim = [], 1
            block.append(row)
            max_dim = max(max_dim, len(row[1]))
        yield block


def as_matrix(vectors: Sequence[Sequence], dtype: type) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    matrix = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one binary value, so Spark can move a block of vectors as one row."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(packed)
    while buffer.tell() < len(packed):
        yield np.load(buffer)
