"""NumPy kernels that a task applies to one block of ratings."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module with the job, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate batch sizes, in ratings or linear systems, that keep work arrays in the CPU cache.
_RATINGS_PER_STEP = 8192
_SYSTEMS_PER_STEP = 512


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def matrix_to_binary_array(
    matrix: np.ndarray, n_rows: np.ndarray | None = None
) -> pa.Array:
    """Serialise a matrix of doubles to a binary column, which Spark treats as opaque bytes.

    Each value holds one row, or the corresponding number of rows in ``n_rows``.
    """
    starts = (
        np.arange(len(matrix) + 1) if n_rows is None else np.append(0, n_rows.cumsum())
    )
    offsets = pa.array(starts * 8 * matrix.shape[1], pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)


def from_bytes(values: pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialise a matrix written by :func:`matrix_to_binary_array`."""
    arrays = [np.empty(0)]
    for chunk in filter(len, values.chunks):
        _, offsets, data = chunk.buffers()
        start = np.frombuffer(offsets, np.int32, count=chunk.offset + 1)[-1]
        arrays.append(
            np.frombuffer(data, count=chunk.total_values_length // 8, offset=start)
        )
    return np.concatenate(arrays).reshape(-1, width)


def scatter_add_rows(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to ``totals`` at ``indices``; duplicate indices are added in separate passes."""
    order = np.argsort(indices, kind="stable")
    counts = np.bincount(indices)
    starts = counts.cumsum() - counts
    for offset in range(counts.max(initial=0)):
        pending = np.flatnonzero(counts > offset)
        totals[pending] += rows[order[starts[pending] + offset]]


def random_unit_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Generate a random unit vector for each id, determined only by the id and the seed."""

    def splitmix64(bits: np.ndarray) -> np.ndarray:
        """Apply the SplitMix64 mixing function (Steele, Lea and Flood, 2014)."""
        bits = bits + np.uint64(0x9E3779B97F4A7C15)
        bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return bits ^ (bits >> np.uint64(31))

    keys = splitmix64(splitmix64(ids.astype(np.uint64)) + np.uint64(seed % 2**64))
    vectors = np.empty((len(ids), rank))
    for start in range(0, len(ids), _SYSTEMS_PER_STEP):
        batch = slice(start, start + _SYSTEMS_PER_STEP)
        bits = splitmix64(keys[batch, None] + np.arange(2 * rank, dtype=np.uint64))
        uniform = ((bits >> np.uint64(12)) + 0.5) / 2**52
        normal = np.sqrt(-2 * np.log(uniform[:, :rank])) * np.cos(
            2 * np.pi * uniform[:, rank:]
        )
        vectors[batch] = normal / np.linalg.norm(normal, axis=1, keepdims=True)
    return vectors


def equation_width(rank: int) -> int:
    """Return the number of values in the packed normal equations of one vector."""
    return rank * (rank + 3) // 2


class _PaddedBatch(NamedTuple):
    """Owners with similar rating counts; the matrices have one padded row per owner."""

    owners: np.ndarray
    partner: np.ndarray
    rating: np.ndarray
    repeated: tuple[np.ndarray, ...]
    scale: np.ndarray


class Regressions:
    """Batched least-squares problems that regress each owner's ratings on its partners' vectors.

    Owners are the side being solved for (users or movies) and partners are the side held fixed;
    both are given as indices. A rating counts ``weight`` times. Owners with similar rating counts
    are padded to one length and batched, so a block takes a few matrix products and no owner loop.
    """

    def __init__(
        self,
        n_owners: int,
        owner: np.ndarray,
        partner: np.ndarray,
        rating: np.ndarray,
        weight: np.ndarray,
    ):
        repeated = np.flatnonzero(weight > 1)
        n_repeats = np.bincount(owner[repeated], weight[repeated] - 1, n_owners).astype(
            np.int64
        )
        self.n_rows = np.bincount(owner, minlength=n_owners)
        self.n_ratings = self.n_rows + n_repeats
        self._columns = owner, partner, rating, weight
        self._stacks = None

    def of(self, mask: np.ndarray) -> "Regressions":
        """Return the problems of the owners selected by the boolean ``mask``."""
        owner, *others = (column[mask[self._columns[0]]] for column in self._columns)
        return Regressions(mask.sum(), (mask.cumsum() - 1)[owner], *others)

    def examples(self, vectors: list[np.ndarray]) -> np.ndarray:
        """Return the weighted rows [V1 V2 ... r], sorted by owner, for building equations."""
        order = np.argsort(self._columns[0], kind="stable")
        _, partner, rating, weight = (column[order] for column in self._columns)
        rows = np.column_stack([*(matrix[partner] for matrix in vectors), rating])
        rows *= np.sqrt(weight)[:, None]
        return rows

    def equations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each owner's normal equations as the upper triangle of V'[V r], ready to sum."""
        packed = np.zeros((len(self.n_ratings), equation_width(vectors.shape[1])))
        self.add_equations(vectors, packed, np.arange(len(packed)))
        return packed

    def add_equations(
        self, vectors: np.ndarray, totals: np.ndarray, indices: np.ndarray
    ) -> None:
        """Add each owner's :meth:`equations` to the row of ``totals`` given by ``indices``."""
        rank = vectors.shape[1]
        upper = np.ravel_multi_index(
            np.triu_indices(rank, m=rank + 1), (rank, rank + 1)
        )
        for owners, design in self._designs(vectors):
            products = design[..., :rank].mT @ design
            totals[indices[owners]] += products.reshape(len(owners), -1).take(
                upper, axis=1
            )

    def solve(self, vectors: np.ndarray, reg_param: float) -> np.ndarray:
        """Solve for each owner's vector, assuming its ratings are complete; zero if it has none."""
        rank = vectors.shape[1]
        ridge = reg_param * self.n_ratings
        solutions = np.zeros((len(self.n_ratings), rank))
        # Batches of long rows have few owners each, so buffer their systems and solve together.
        pending = []

        def solve_pending() -> None:
            owners, products = map(np.concatenate, zip(*pending))
            solutions[owners] = _solve_ridge(
                _move_batch_axis_last(products), ridge[owners]
            )
            pending.clear()

        for owners, design in self._designs(vectors):
            features = design[..., :rank]
            length = design.shape[1]
            if length < rank:
                solutions[owners] = _solve_dual(
                    _move_batch_axis_last(design), ridge[owners]
                )
                continue
            pending.append((owners, features.mT @ design))
            if (
                sum(len(batch_owners) for batch_owners, _ in pending)
                >= _SYSTEMS_PER_STEP
            ):
                solve_pending()
        if pending:
            solve_pending()
        return solutions

    def _designs(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's owners and their weighted, augmented design matrices [V r]."""
        padded = np.pad(vectors, (0, 1))
        if self._stacks is None:
            self._stacks = list(_iter_padded_batches(self.n_rows, *self._columns))
        for batch in self._stacks:
            design = padded.take(batch.partner, axis=0)
            design[..., -1] = batch.rating
            design[batch.repeated] *= batch.scale
            yield batch.owners, design


def solve_equations(packed: np.ndarray, rank: int, ridge: np.ndarray) -> np.ndarray:
    """Solve summed :meth:`Regressions.equations` for the factor vectors."""
    indices = np.zeros((rank + 1, rank + 1), dtype=int)
    indices[np.triu_indices(rank, m=rank + 1)] = np.arange(equation_width(rank))
    solutions = np.empty((len(packed), rank))
    for start in range(0, len(packed), _SYSTEMS_PER_STEP):
        batch = slice(start, start + _SYSTEMS_PER_STEP)
        solutions[batch] = _solve_ridge(
            _move_batch_axis_last(packed[batch])[indices[:rank]], ridge[batch]
        )
    return solutions


def _iter_padded_batches(
    counts: np.ndarray,
    owner: np.ndarray,
    partner: np.ndarray,
    rating: np.ndarray,
    weight: np.ndarray,
) -> Iterator[_PaddedBatch]:
    """Lay out all ratings once, with owners sorted by padded length, and yield batch slices."""
    # Round lengths up to three significant bits, so padding adds less than 25%.
    granularity = 2 ** (np.log2(np.maximum(counts, 4)).astype(int) - 2)
    lengths = -(-counts // granularity) * granularity
    order = _stable_argsort(lengths)
    sorted_lengths = lengths[order]
    starts = np.empty_like(lengths)
    starts[order] = sorted_lengths.cumsum() - sorted_lengths
    offsets = _compute_row_offsets(owner, counts, starts)

    # Pad with zero ratings from a sentinel partner (-1), which maps to the zero vector.
    partners = np.full(lengths.sum(), -1, dtype=np.int32)
    ratings = np.zeros(lengths.sum())
    partners[offsets], ratings[offsets] = partner, rating
    repeated = np.flatnonzero(weight > 1)
    repeated = repeated[np.argsort(offsets[repeated])]
    repeated_offsets = offsets[repeated]
    scales = np.sqrt(weight[repeated])[:, None]

    lo = np.searchsorted(sorted_lengths, 1)
    while lo < len(order):
        length = sorted_lengths[lo]
        hi = min(
            lo + max(1, _RATINGS_PER_STEP // length),
            sorted_lengths.searchsorted(length + 1),
        )
        owners, start = order[lo:hi], starts[order[lo]]
        batch = slice(start, start + len(owners) * length)
        scaled = slice(*repeated_offsets.searchsorted([batch.start, batch.stop]))
        matrices = (column[batch].reshape(-1, length) for column in (partners, ratings))
        yield _PaddedBatch(
            owners,
            *matrices,
            divmod(repeated_offsets[scaled] - start, length),
            scales[scaled]
        )
        lo = hi


def _compute_row_offsets(
    owner: np.ndarray, counts: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each rating's offset, with an owner's ratings contiguous from its start offset."""
    grouped_offsets = np.repeat(starts - (counts.cumsum() - counts), counts)
    grouped_offsets += np.arange(len(owner))
    if np.all(owner[:-1] <= owner[1:]):
        return grouped_offsets
    offsets = np.empty_like(grouped_offsets)
    offsets[_stable_argsort(owner)] = grouped_offsets
    return offsets


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small integers, using NumPy's much faster value sort."""
    packed = np.left_shift(keys, 32, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed


def _move_batch_axis_last(batch: np.ndarray) -> np.ndarray:
    """Copy an array with its batch axis last, so that operations vectorise across owners."""
    return np.moveaxis(batch, 0, -1).copy()


def _solve_dual(design: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve [V r] (batch axis last) in dual form; with few ratings, VV' is smaller than V'V."""
    features, length = design[:, :-1], len(design)
    systems = np.empty((length, length + 1, len(ridge)))
    systems[:, -1] = design[:, -1]
    for row in range(length):
        np.einsum("fn,jfn->jn", features[row], features[row:], out=systems[row, row:-1])
    return np.einsum("jn,jfn->fn", _solve_ridge(systems, ridge).T, features).T


def _solve_ridge(systems: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve (G + ridge I) x = b per owner, given the upper triangles of [G b], batch axis last.

    The matrices are positive definite, so Gaussian elimination needs no pivoting and vectorises
    across owners. This is much faster than one LAPACK call each. ``systems`` is overwritten.
    """
    size = len(systems)
    pivots, solutions = np.empty((2, size, len(ridge)))
    for row in range(size):
        if row:
            multipliers = systems[:row, row] / pivots[:row]
            systems[row, row:] -= np.einsum(
                "kn,kjn->jn", multipliers, systems[:row, row:]
            )
        pivots[row] = systems[row, row] + ridge
    for row in reversed(range(size)):
        solved_terms = np.einsum(
            "jn,jn->n", systems[row, row + 1 : size], solutions[row + 1 :]
        )
        solutions[row] = (systems[row, size] - solved_terms) / pivots[row]
    return solutions.T
