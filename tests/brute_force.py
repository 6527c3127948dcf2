"""Brute-force reference implementations of the recommender in plain Python and NumPy."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from fractions import Fraction
from itertools import islice
from statistics import fmean

import numpy as np

from tallyreel.recommender.kernels import random_unit_vectors
from tallyreel.recommender.settings import AlsSettings

Rating = tuple[int, int, float]
Vectors = dict[int, np.ndarray]


def filter_valid_ratings(rows: Iterable[tuple]) -> list[Rating]:
    return [row for row in rows if None not in row and math.isfinite(row[2])]


def hash_user_movie(seed: int, user: int, movie: int) -> int:
    return int(hashlib.md5(f"{seed}:{user}:{movie}".encode()).hexdigest()[:8], 16)


def split(
    rows: Iterable[tuple], fraction: float = 0.8
) -> tuple[list[Rating], list[Rating]]:
    rows = filter_valid_ratings(rows)
    train = [row for row in rows if hash_user_movie(1, *row[:2]) / 2**32 < fraction]
    return train, sorted(set(rows) - set(train))


def proportional_split(
    rows: Iterable[tuple], fraction: float
) -> tuple[list[Rating], list[Rating]]:
    rows, train = filter_valid_ratings(rows), []
    for user in {row[0] for row in rows}:
        user_rows = sorted(
            (row for row in rows if row[0] == user),
            key=lambda r: (hash_user_movie(1, *r[:2]), r),
        )
        target_size = math.floor(
            Fraction(str(fraction)) * len(user_rows) + Fraction(1, 2)
        )
        train += user_rows[: max(1, min(target_size, len(user_rows) - 1))]
    return train, sorted(set(rows) - set(train))


def solve_vectors(
    rows: Iterable[Rating], fixed_factors: Vectors, reg_param: float
) -> Vectors:
    """Solve a ridge regression per first-column id, holding the second column's factors fixed."""
    examples_by_id = defaultdict(list)
    for target_id, fixed_id, rating in rows:
        examples_by_id[target_id].append((fixed_factors[fixed_id], rating))
    factors = {}
    for target_id, examples in examples_by_id.items():
        features, ratings = map(np.array, zip(*examples))
        ridge = reg_param * len(examples) * np.eye(features.shape[1])
        factors[target_id] = np.linalg.solve(
            features.T @ features + ridge, features.T @ ratings
        )
    return factors


def iterations(
    train: list[Rating], settings: AlsSettings
) -> Iterator[tuple[Vectors, Vectors]]:
    ids = sorted({user for user, _, _ in train})
    users = dict(
        zip(ids, random_unit_vectors(np.array(ids), settings.rank, settings.seed))
    )
    by_movie = [(movie, user, rating) for user, movie, rating in train]
    while True:
        movies = solve_vectors(by_movie, users, settings.reg_param)
        users = solve_vectors(train, movies, settings.reg_param)
        yield users, movies


def fit(train: list[Rating], settings: AlsSettings) -> tuple[Vectors, Vectors]:
    return next(islice(iterations(train, settings), settings.max_iter - 1, None))


def predict(users: Vectors, movies: Vectors, rows: Iterable[Rating]) -> list[tuple]:
    return [
        (user, movie, rating, float(users[user] @ movies[movie]))
        for user, movie, rating in rows
        if user in users and movie in movies
    ]


def errors(predictions: Iterable[tuple]) -> tuple[float, float, float]:
    """Return RMSE, MAE and MSE for rows whose last two fields are rating and prediction."""
    residuals = [rating - prediction for *_, rating, prediction in predictions]
    mse = fmean(residual**2 for residual in residuals)
    return math.sqrt(mse), fmean(map(abs, residuals)), mse


def movie_means(train: Iterable[Rating]) -> dict[int, float]:
    by_movie = defaultdict(list)
    for _, movie, rating in train:
        by_movie[movie].append(rating)
    return {movie: fmean(ratings) for movie, ratings in by_movie.items()}


def recommend(
    users: Vectors, movies: Vectors, k: int, seen: Collection[tuple] = ()
) -> list[tuple]:
    """Return each user's top ``k`` unseen movies as (user, rank, movie, score, candidate count)."""
    seen, rows = {row[:2] for row in seen}, []
    for user, user_vector in users.items():
        unseen = [movie for movie in movies if (user, movie) not in seen]
        scores = {movie: float(user_vector @ movies[movie]) for movie in unseen}
        top_k = sorted(scores, key=lambda movie: (-scores[movie], movie))[:k]
        for rank, movie in enumerate(top_k, start=1):
            rows.append((user, rank, movie, scores[movie], len(scores)))
    return rows


def cross_validate(
    train: list[Rating], settings: AlsSettings, n_folds: int
) -> tuple[int, float]:
    """Return the number of scored ratings and the mean RMSE across folds."""
    fold_predictions = []
    for fold in range(n_folds):
        held_out = [
            row for row in train if hash_user_movie(2, *row[:2]) % n_folds == fold
        ]
        fold_train = [
            row for row in train if hash_user_movie(2, *row[:2]) % n_folds != fold
        ]
        fold_predictions.append(predict(*fit(fold_train, settings), held_out))
    return sum(map(len, fold_predictions)), fmean(
        errors(rows)[0] for rows in fold_predictions
    )
