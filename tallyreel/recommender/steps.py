"""Alternating least squares (ALS) steps implemented as Arrow table transformations.

:mod:`tallyreel.recommender.als` partitions the rows and applies these in each task.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tallyreel.recommender.kernels import (
    Regressions,
    scatter_add_rows,
    equation_width,
    from_bytes,
    random_unit_vectors,
    solve_equations,
    matrix_to_binary_array,
    matrix_to_list_array,
    list_array_to_matrix,
)

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per user or movie, with the blocks it occurs in and all variants' values concatenated.
# A row with few ratings may hold raw examples (fixed factors and rating) instead of equations.
_ENTITY_COLUMNS = "side string, id bigint, blocks array<int>, n_ratings bigint"
EQUATION_SCHEMA = f"{_ENTITY_COLUMNS}, equations binary"
VECTOR_SCHEMA = f"{_ENTITY_COLUMNS}, factors array<double>"

ERROR_SCHEMA = "variant bigint, is_held_out boolean, n bigint, squared_error double, squared_length double"

# A block is stored as one row of raw buffers, which NumPy reads without per-element conversion.
_ARRAY_TYPES = {
    "user_ids": np.int64,
    "movie_ids": np.int64,
    "user": np.int32,
    "movie": np.int32,
    "rating": np.float64,
    "weight": np.int64,
    "variance": np.float64,
    "is_split": np.bool_,
    "fold": np.int16,
}
BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAY_TYPES)

# Default values for optional columns that are missing from the input.
_ROW_DEFAULTS = {"weight": 1, "variance": 0.0, "is_split": False, "fold": 0}

# Tasks emit and read per-movie sums in batches of this size to avoid holding a second full copy.
_TOTALS_PER_BATCH = 1024

# Prediction batch size, chosen so that the factor vectors fit in the CPU cache.
_ERRORS_PER_STEP = 4096


class Block(NamedTuple):
    """Ratings for a subset of users, with the sorted ids of those users and their movies.

    Fields from ``user`` onward have one entry per row: indices into the user and movie ids, the
    mean, count and variance of the aggregated ratings, whether the user is split across blocks,
    and the fold.
    """

    number: int
    user_ids: np.ndarray
    movie_ids: np.ndarray
    user: np.ndarray
    movie: np.ndarray
    rating: np.ndarray
    weight: np.ndarray
    variance: np.ndarray
    is_split: np.ndarray
    fold: np.ndarray

    def by_user(self, mask: np.ndarray) -> Regressions:
        columns = (self.user, self.movie, self.rating, self.weight)
        return Regressions(len(self.user_ids), *_filter_rows(columns, mask))

    def by_movie(self, mask: np.ndarray) -> Regressions:
        columns = (self.movie, self.user, self.rating, self.weight)
        return Regressions(len(self.movie_ids), *_filter_rows(columns, mask))

    def split_users(self) -> np.ndarray:
        """Return a mask over ``user_ids`` of the users that also have rows in other blocks."""
        return np.bincount(self.user[self.is_split], minlength=len(self.user_ids)) > 0

    def rows(self, side: str, ids: np.ndarray, n_ratings: np.ndarray) -> pa.Table:
        """Build the entity columns of equation and vector rows, tagged with this block's number."""
        blocks = matrix_to_list_array(
            np.full((len(ids), 1), self.number, dtype=np.int32)
        )
        sides = pa.repeat(side, len(ids))
        return pa.table(
            {"side": sides, "id": ids, "blocks": blocks, "n_ratings": n_ratings}
        )


def pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block's ratings into one row, indexing ids once rather than per iteration."""
    arrays = dict(_ROW_DEFAULTS)
    arrays["user_ids"], user_idx = _factorize_ids(rows["user_id"])
    arrays["movie_ids"], movie_idx = _factorize_ids(rows["movie_id"])
    order = np.argsort(user_idx * np.int64(len(arrays["movie_ids"])) + movie_idx)
    arrays |= {"user": user_idx[order], "movie": movie_idx[order]}
    for name in _ARRAY_TYPES.keys() & rows.column_names:
        column = _copy_to_numpy(rows[name])
        if name not in _ROW_DEFAULTS or np.any(column != _ROW_DEFAULTS[name]):
            arrays[name] = column[order]
    return pa.table(
        {
            name: _to_binary_value(arrays[name], dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
    )


def _factorize_ids(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each row's index into them."""
    values = _copy_to_numpy(column)
    order = values.argsort()
    values.sort()
    is_new = np.append(True, values[1:] != values[:-1])
    indices = np.empty(len(values), dtype=np.int32)
    indices[order] = is_new.cumsum(dtype=np.int32) - 1
    return values[is_new], indices


def _copy_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Return a writable copy allocated outside Arrow's memory pool, which retains freed memory."""
    return np.concatenate(
        [chunk.to_numpy(zero_copy_only=False) for chunk in column.chunks]
    )


def _to_binary_value(values: np.ndarray | float, dtype: type) -> pa.Array:
    """Wrap an array's buffer as a single binary value without copying."""
    buffer = pa.py_buffer(np.ascontiguousarray(values, dtype))
    offsets = pa.array([0, buffer.size], pa.int32()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, buffer])


def unpack_block(row: pa.Table) -> Block:
    """Deserialize a packed row, which must also carry its block number in ``block``."""
    user_ids, movie_ids, *row_arrays = (
        np.frombuffer(row[name][0].as_buffer(), dtype)
        for name, dtype in _ARRAY_TYPES.items()
    )
    return Block(
        row["block"][0].as_py(), user_ids, movie_ids, *np.broadcast_arrays(*row_arrays)
    )


def mentioned_movies(row: pa.Table) -> pa.Table:
    """Return an (``id``, ``block``) row for each movie in a block."""
    ids = unpack_block(row).movie_ids
    return pa.table({"id": ids, "block": pa.repeat(row["block"][0], len(ids))})


class ModelVariant(NamedTuple):
    """Hyperparameters for one of several models trained together."""

    rank: int
    reg_param: float
    seed: int


class _BlockFactors(NamedTuple):
    """Training rating counts and per-variant factors for a block's users or movies."""

    n_ratings: np.ndarray
    vectors: Iterable[np.ndarray]


@dataclass(frozen=True)
class Steps:
    """ALS steps for multiple model variants that share each pass over the ratings.

    In every method, ``shared`` holds the factors needed by multiple blocks: those of movies and
    split users, distinguished by ``side``. All other user factors are derived from them.
    """

    variants: tuple[ModelVariant, ...]
    held_out_folds: tuple[int, ...] = ()

    @property
    def vector_widths(self) -> list[int]:
        return [variant.rank for variant in self.variants]

    @property
    def equation_widths(self) -> list[int]:
        return [equation_width(variant.rank) for variant in self.variants]

    @property
    def example_width(self) -> int:
        """Number of values in a raw example: the fixed factors of all variants plus the rating."""
        return sum(self.vector_widths) + 1

    def one_by_one(self) -> list["Steps"]:
        """Return a separate ``Steps`` instance for each variant."""
        return [Steps((variant,), self.held_out_folds) for variant in self.variants]

    def first_movie_equations(self, row: pa.Table) -> pa.Table:
        """Compute a block's partial normal equations for movies from random user factors."""
        block = unpack_block(row)
        return self._movie_equations(block, self._random_users(block))

    def movie_equations(self, row: pa.Table, shared: pa.Table) -> pa.Table:
        """Update a block's user factors, then compute its partial normal equations for movies."""
        block = unpack_block(row)
        users, _ = self._renew_users(block, shared)
        return self._movie_equations(block, users.vectors)

    def movie_totals(
        self, rows: Iterable[pa.Table], shared: pa.Table | None = None, *, n_movies: int
    ) -> Iterator[pa.Table]:
        """Sum :meth:`movie_equations` over blocks, using random user factors if ``shared`` is None.

        Output rows are tagged with the last block's number. ``n_movies`` is the catalogue size.
        """
        ids = np.empty(0, dtype=np.int64)
        n_ratings = np.zeros(n_movies, dtype=np.int64)
        totals = [np.zeros((n_movies, width)) for width in self.equation_widths]
        for block in map(unpack_block, rows):
            ids = np.append(ids, np.setdiff1d(block.movie_ids, ids, assume_unique=True))
            indices = pc.index_in(block.movie_ids, pa.array(ids)).to_numpy()
            n_ratings[indices] += self._add_movie_equations(
                block, shared, totals, indices
            )
        for start in range(0, len(ids), _TOTALS_PER_BATCH):
            batch = slice(start, min(start + _TOTALS_PER_BATCH, len(ids)))
            sums = matrix_to_binary_array(np.hstack([total[batch] for total in totals]))
            yield block.rows("movie", ids[batch], n_ratings[batch]).append_column(
                "equations", sums
            )

    def split_user_equations(self, row: pa.Table, shared: pa.Table) -> pa.Table:
        """Compute a block's partial normal equations for users that are split across blocks."""
        block = unpack_block(row)
        movies = self._received(shared, "movie", block.movie_ids)
        mask = self._is_solvable(block, movies) & block.is_split
        ids = block.user_ids[block.split_users()]
        reindexed = block._replace(
            user_ids=ids, user=np.searchsorted(ids, block.user_ids)[block.user]
        )
        by_user = reindexed.by_user(mask)
        rows = block.rows("user", ids, by_user.n_ratings)
        return self._with_equations(rows, by_user, movies.vectors)

    def add_equations(self, partials: pa.Table) -> pa.Table:
        """Sum the partial normal equations by id and collect their source blocks."""
        width = sum(self.equation_widths)
        ids, inverse = np.unique(partials["id"], return_inverse=True)
        n_values = pc.binary_length(partials["equations"]).to_numpy() // 8
        is_raw = n_values < width
        entity_idx = np.repeat(inverse[is_raw], n_values[is_raw] // self.example_width)
        sums = self._equations_from(
            partials["equations"].filter(is_raw), entity_idx, len(ids)
        )
        for start in range(0, len(partials), _TOTALS_PER_BATCH):
            batch = slice(start, start + _TOTALS_PER_BATCH)
            equations = from_bytes(
                partials["equations"][batch].filter(~is_raw[batch]), width
            )
            scatter_add_rows(sums, inverse[batch][~is_raw[batch]], equations)
        source_blocks = partials["blocks"].take(np.argsort(inverse)).combine_chunks()
        offsets = source_blocks.offsets.take(
            np.append(0, np.bincount(inverse).cumsum())
        )
        return pa.table(
            {
                "side": partials["side"][: len(ids)],
                "id": ids,
                "blocks": pa.ListArray.from_arrays(offsets, source_blocks.values),
                "n_ratings": np.bincount(inverse, partials["n_ratings"]).astype(
                    np.int64
                ),
                "equations": matrix_to_binary_array(sums),
            }
        )

    def solve(self, partials: pa.Table) -> pa.Table:
        """Solve for each id's factors, given all of its partial normal equations.

        Ids without training ratings get zero vectors.
        """
        summed = self.add_equations(partials)
        n_ratings = np.maximum(summed["n_ratings"].to_numpy(), 1)
        equations = from_bytes(summed["equations"], sum(self.equation_widths))
        solutions = [
            solve_equations(packed, variant.rank, variant.reg_param * n_ratings)
            for variant, packed in zip(
                self.variants, _split_by_variant(equations, self.equation_widths)
            )
        ]
        factors = matrix_to_list_array(np.hstack(solutions))
        return summed.drop_columns("equations").append_column("factors", factors)

    def user_vectors(self, row: pa.Table, shared: pa.Table) -> pa.Table:
        """Compute the factors of users whose ratings are all in this block."""
        block = unpack_block(row)
        users, _ = self._renew_users(block, shared)
        rows = block.rows("user", block.user_ids, users.n_ratings)
        factors = matrix_to_list_array(np.hstack(list(users.vectors)))
        return rows.append_column("factors", factors).filter(~block.split_users())

    def error_sums(self, row: pa.Table, shared: pa.Table) -> pa.Table:
        """Sum each variant's loss terms separately over training and scoreable held-out ratings."""
        block = unpack_block(row)
        users, movies = self._renew_users(block, shared)
        is_scoreable = (users.n_ratings > 0)[block.user] & (movies.n_ratings > 0)[
            block.movie
        ]
        is_training = self._is_training(block)
        sums = []
        for variant, (user_vecs, movie_vecs) in enumerate(
            zip(users.vectors, movies.vectors, strict=True)
        ):
            movie_vecs, totals = np.ascontiguousarray(movie_vecs), np.zeros((2, 3))
            user_sq_norms, movie_sq_norms = (
                np.einsum("ij,ij->i", v, v) for v in (user_vecs, movie_vecs)
            )
            for start in range(0, len(block.rating), _ERRORS_PER_STEP):
                batch = slice(start, start + _ERRORS_PER_STEP)
                user_idx = block.user[batch]
                movie_idx = block.movie[batch]
                predicted = np.einsum(
                    "ij,ij->i",
                    user_vecs.take(user_idx, 0),
                    movie_vecs.take(movie_idx, 0),
                )
                sq_errors = (block.rating[batch] - predicted) ** 2 + block.variance[
                    batch
                ]
                sq_norms = user_sq_norms.take(user_idx) + movie_sq_norms.take(movie_idx)
                for is_held_out, total in enumerate(totals):
                    mask = is_scoreable[batch] & (
                        is_training[batch] != bool(is_held_out)
                    )
                    weight = np.multiply(block.weight[batch], mask, dtype=float)
                    total += weight.sum(), weight @ sq_errors, weight @ sq_norms
            sums += [
                {
                    "variant": variant,
                    "is_held_out": is_held_out,
                    "n": int(n),
                    "squared_error": squared_error,
                    "squared_length": squared_norm,
                }
                for is_held_out, (n, squared_error, squared_norm) in zip(
                    (False, True), totals
                )
            ]
        return pa.Table.from_pylist(sums)

    def _with_equations(
        self, rows: pa.Table, regressions: Regressions, fixed_factors: list[np.ndarray]
    ) -> pa.Table:
        """Attach each entity's normal equations or its raw examples, whichever is smaller.

        This caps the data shuffled per pass at ``example_width`` values per rating, no matter how
        many movies are rarely rated.
        """
        is_raw = regressions.n_rows * self.example_width < sum(self.equation_widths)
        rare = regressions.of(is_raw)
        frequent = regressions.of(~is_raw)
        examples = matrix_to_binary_array(rare.examples(fixed_factors), rare.n_rows)
        equations = matrix_to_binary_array(
            np.hstack([frequent.equations(vectors) for vectors in fixed_factors])
        )
        reordered = pa.concat_tables([rows.filter(is_raw), rows.filter(~is_raw)])
        return reordered.append_column(
            "equations", pa.chunked_array([examples, equations])
        )

    def _equations_from(
        self, packed: pa.ChunkedArray, entity_idx: np.ndarray, n: int
    ) -> np.ndarray:
        """Build the normal equations of ``n`` entities from their serialized raw examples."""
        examples = from_bytes(packed, self.example_width)
        fixed_idx = np.arange(len(entity_idx))
        weight = np.ones(len(entity_idx))
        regressions = Regressions(n, entity_idx, fixed_idx, examples[:, -1], weight)
        fixed_factors = _split_by_variant(examples[:, :-1], self.vector_widths)
        return np.hstack([regressions.equations(vectors) for vectors in fixed_factors])

    def _movie_equations(
        self, block: Block, user_factors: Iterable[np.ndarray]
    ) -> pa.Table:
        by_movie = block.by_movie(self._is_training(block))
        rows = block.rows("movie", block.movie_ids, by_movie.n_ratings)
        return self._with_equations(rows, by_movie, list(user_factors))

    def _add_movie_equations(
        self,
        block: Block,
        shared: pa.Table | None,
        totals: list[np.ndarray],
        indices: np.ndarray,
    ) -> np.ndarray:
        """Add a block to each variant's totals and return its training rating count per movie."""
        if shared is None:
            user_factors = self._random_users(block)
        else:
            user_factors = self._renew_users(block, shared)[0].vectors
        by_movie = block.by_movie(self._is_training(block))
        for total, vectors in zip(totals, user_factors, strict=True):
            by_movie.add_equations(vectors, total, indices)
        return by_movie.n_ratings

    def _random_users(self, block: Block) -> Iterator[np.ndarray]:
        return (
            random_unit_vectors(block.user_ids, rank, seed)
            for rank, _, seed in self.variants
        )

    def _renew_users(
        self, block: Block, shared: pa.Table
    ) -> tuple[_BlockFactors, _BlockFactors]:
        """Solve for the block's user factors and return them with the fixed movie factors.

        User factors are computed lazily, so only one variant's are held in memory at a time.
        """
        movies = self._received(shared, "movie", block.movie_ids)
        is_split = block.split_users()
        split_users = self._received(shared, "user", block.user_ids[is_split])
        by_user = block.by_user(self._is_solvable(block, movies) & ~block.is_split)

        def fill_split_users(
            values: np.ndarray, split_values: np.ndarray
        ) -> np.ndarray:
            values[is_split] = split_values
            return values

        vectors = (
            fill_split_users(
                by_user.solve(fixed_factors, variant.reg_param), split_factors
            )
            for variant, fixed_factors, split_factors in zip(
                self.variants, movies.vectors, split_users.vectors
            )
        )
        return (
            _BlockFactors(
                fill_split_users(by_user.n_ratings.copy(), split_users.n_ratings),
                vectors,
            ),
            movies,
        )

    def _received(self, shared: pa.Table, side: str, ids: np.ndarray) -> _BlockFactors:
        """Look up one side's shared factors in the order of ``ids``, with zeros for missing ids."""
        rows = shared.filter(pc.equal(shared["side"], side))
        _, dst_idx, src_idx = np.intersect1d(
            ids, rows["id"], assume_unique=True, return_indices=True
        )
        width = sum(self.vector_widths)
        n_ratings = np.zeros(len(ids), dtype=np.int64)
        vectors = np.zeros((len(ids), width))
        n_ratings[dst_idx] = rows["n_ratings"].to_numpy()[src_idx]
        vectors[dst_idx] = list_array_to_matrix(rows["factors"], width)[src_idx]
        return _BlockFactors(n_ratings, _split_by_variant(vectors, self.vector_widths))

    def _is_training(self, block: Block) -> np.ndarray:
        return np.isin(block.fold, self.held_out_folds, invert=True, kind="sort")

    def _is_solvable(self, block: Block, movies: _BlockFactors) -> np.ndarray:
        """Return a mask of the training rows whose movie has a factor vector."""
        return self._is_training(block) & (movies.n_ratings > 0)[block.movie]


def _filter_rows(
    columns: Iterable[np.ndarray], mask: np.ndarray
) -> Iterable[np.ndarray]:
    """Filter columns by ``mask``, avoiding copies for an all-true mask or zero-stride columns."""
    if mask.all():
        return columns
    indices = np.flatnonzero(mask)
    return [
        col.take(indices) if col.strides[0] else col[: len(indices)] for col in columns
    ]


def _split_by_variant(matrix: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    return np.hsplit(matrix, np.cumsum(widths)[:-1])
