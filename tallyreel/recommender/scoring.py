"""Per-task top-k scoring for :mod:`tallyreel.recommender.ranking`."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tallyreel.recommender.kernels import list_array_to_matrix

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECOMMENDATION_SCHEMA = (
    "user_id bigint, rank bigint, movie_id bigint, score double, n_candidates bigint"
)

# Prevents rounding error from pruning a movie whose upper bound ties with a user's k-th score.
LENGTH_MARGIN = 1 + 1e-9

# Batch sizes for scoring, chosen so that the score matrix fits in the CPU cache.
_USERS_PER_STEP = 128
_MOVIES_PER_STEP = 512


def top_k_unseen_movies(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` movies for each user, excluding those in the user's ``seen`` list."""
    n_factors = len(movies["factors"][0]) if len(movies) else len(users["factors"][0])
    user_factors = list_array_to_matrix(users["factors"], n_factors).astype(float)
    catalogue = _Catalogue.of(movies, n_factors)

    seen_indices = pc.index_in(pc.list_flatten(users["seen"]), pa.array(catalogue.ids))
    seen_user = (
        pc.list_parent_indices(users["seen"]).filter(seen_indices.is_valid()).to_numpy()
    )
    seen_movie = seen_indices.drop_null().to_numpy()

    ids, scores = catalogue.search(user_factors, seen_user, seen_movie, k)
    user_idx, rank_idx = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "user_id": users["user_id"].take(user_idx),
            "rank": rank_idx + 1,
            "movie_id": ids[user_idx, rank_idx],
            "score": scores[user_idx, rank_idx],
            "n_candidates": len(movies)
            - np.bincount(seen_user, minlength=len(users))[user_idx],
        }
    )


class _Catalogue(NamedTuple):
    """Movies in chunks of ``_MOVIES_PER_STEP`` by descending norm, sorted by id within a chunk."""

    ids: np.ndarray
    vectors: np.ndarray
    longest_per_run: np.ndarray

    @classmethod
    def of(cls, movies: pa.Table, n_factors: int) -> "_Catalogue":
        ids = movies["movie_id"].to_numpy()
        vectors = list_array_to_matrix(movies["factors"], n_factors).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        norm_order = np.argsort(-norms)
        order = norm_order[
            np.lexsort((ids[norm_order], np.arange(len(ids)) // _MOVIES_PER_STEP))
        ]
        return cls(ids[order], vectors[order], norms[norm_order[::_MOVIES_PER_STEP]])

    def search(
        self,
        user_factors: np.ndarray,
        seen_user: np.ndarray,
        seen_movie: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each user's top ``k`` movie ids and scores; unfilled slots score ``-inf``.

        A user is pruned once no remaining movie has a large enough norm to enter their top ``k``.
        Active users are rebatched for each movie chunk to keep the batches full.
        """
        ids = np.zeros((len(user_factors), k), dtype=np.int64)
        scores = np.full((len(user_factors), k), -np.inf)
        user_norm_bounds = np.linalg.norm(user_factors, axis=1) * LENGTH_MARGIN
        seen_chunk, seen_column = np.divmod(seen_movie, _MOVIES_PER_STEP)
        for chunk_idx, max_norm in enumerate(self.longest_per_run):
            is_active = user_norm_bounds * max_norm >= scores[:, -1]
            if not is_active.any():
                break
            active_users = np.flatnonzero(is_active)
            chunk = slice(
                chunk_idx * _MOVIES_PER_STEP, (chunk_idx + 1) * _MOVIES_PER_STEP
            )
            vectors = self.vectors[chunk].T.copy()
            seen_idx = np.flatnonzero(seen_chunk == chunk_idx)
            seen_idx = seen_idx[is_active[seen_user[seen_idx]]]
            rows = active_users.searchsorted(seen_user[seen_idx])
            columns = seen_column[seen_idx]
            for start in range(0, len(active_users), _USERS_PER_STEP):
                batch_users = active_users[start : start + _USERS_PER_STEP]
                batch_scores = user_factors[batch_users] @ vectors
                batch_seen = slice(*rows.searchsorted([start, start + _USERS_PER_STEP]))
                batch_scores[rows[batch_seen] - start, columns[batch_seen]] = -np.inf
                _merge_top_k(ids, scores, batch_users, self.ids[chunk], batch_scores)
        return ids, scores


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    users: np.ndarray,
    movie_ids: np.ndarray,
    table: np.ndarray,
) -> None:
    """Merge the score matrix ``table`` into the top-k lists of ``users``, in place."""
    k = ids.shape[1]
    has_candidates = table.max(axis=1) >= scores[users, -1]
    if has_candidates.any():
        users = users[has_candidates]
        columns, new_scores = _highest(
            table if has_candidates.all() else table[has_candidates], k
        )
        all_ids = np.hstack([ids[users], movie_ids[columns]])
        all_scores = np.hstack([scores[users], new_scores])
        top_k_idx = (
            np.arange(len(users))[:, None],
            np.lexsort((all_ids, -all_scores))[:, :k],
        )
        ids[users], scores[users] = all_ids[top_k_idx], all_scores[top_k_idx]


def _highest(table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` highest entries.

    Ties are broken left to right. Selected entries of ``table`` are overwritten with ``-inf``.
    """
    rows = np.arange(len(table))
    columns = np.empty((len(table), k), dtype=int)
    scores = np.empty((len(table), k))
    for rank_idx in range(k):
        columns[:, rank_idx] = best_columns = table.argmax(axis=1)
        scores[:, rank_idx] = table[rows, best_columns]
        table[rows, best_columns] = -np.inf
    return columns, scores
