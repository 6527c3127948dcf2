from collections import Counter, defaultdict
from statistics import fmean, harmonic_mean

import numpy as np
import pytest

from tallyreel.operators.holdout import Split
from tallyreel.recommender import als
from tallyreel.recommender.settings import (
    DEFAULT_GRID,
    AlsSettings,
    sample_settings,
    build_settings_grid,
)
from tests import brute_force
from tests.odd_tables import edge_case_ratings
from tests.support import assert_rows, create_ratings_df

SETTINGS = AlsSettings(rank=3, max_iter=3)
GRID = build_settings_grid(ranks=[1, 3], reg_params=[0.05, 1], max_iters=[1, 2])
TRAIN, TEST = brute_force.split(edge_case_ratings())
USERS, MOVIES = brute_force.fit(TRAIN, SETTINGS)
MOVIE_MEANS = brute_force.movie_means(TRAIN)


@pytest.fixture(scope="module")
def split(spark):
    return Split(create_ratings_df(spark, edge_case_ratings()))


@pytest.fixture(scope="module")
def model(split):
    return als.fit(split.train, SETTINGS)


def baseline_errors(predictions, means=MOVIE_MEANS):
    return brute_force.errors(
        (rating, means[movie]) for _, movie, rating, _ in predictions
    )


def group_predictions_by(key_func):
    groups = defaultdict(list)
    for row in brute_force.predict(USERS, MOVIES, TEST):
        groups[key_func(row)].append(row)
    return groups


def test_similar_movies_are_ranked_by_cosine_similarity(model, either_scale):
    vectors = {row.movie_id: np.array(row.factors) for row in model.movies.collect()}
    assert any(not vector.any() for vector in vectors.values())
    normalized = {
        movie: vector / (np.linalg.norm(vector) or 1)
        for movie, vector in vectors.items()
    }
    nearest = brute_force.recommend(
        normalized, normalized, 4, seen=[(movie, movie) for movie in normalized]
    )
    counts = Counter(movie for _, movie, _ in TRAIN)
    similar_df = model.similar_movies(k=4)
    expected = [
        (movie, rank, cosine, counts[movie]) for movie, rank, _, cosine, _ in nearest
    ]
    assert_rows(similar_df.drop("similar_movie_id"), expected)
    for movie, rank, similar_movie, cosine, _ in similar_df.collect():
        assert similar_movie != movie and cosine == pytest.approx(
            normalized[movie] @ normalized[similar_movie]
        )
        assert (
            normalized[movie].any()
            or similar_movie == sorted(normalized.keys() - {movie})[rank - 1]
        )


def reference_ranking_metrics(train, test, k):
    relevant = {(user, movie) for user, movie, rating in test if rating >= 4}
    n_relevant = Counter(user for user, _ in relevant)
    scored = defaultdict(set)
    for user, movie, _, score in brute_force.predict(
        *brute_force.fit(train, SETTINGS), test
    ):
        scored[user].add((-score, movie))
    hits = {
        user: sum((user, m) in relevant for _, m in sorted(scored[user])[:k])
        for user in scored
    }
    precision = fmean(hits.values()) / k
    recall = fmean(hits[user] / max(n_relevant[user], 1) for user in hits)
    return k, len(hits), precision, recall, harmonic_mean([precision, recall])


def test_sampled_settings_are_distinct_and_deterministic():
    trials = sample_settings(DEFAULT_GRID, 6)
    assert len(DEFAULT_GRID) == 18
    assert len(set(trials)) == 6 and set(trials) <= set(DEFAULT_GRID)
    assert (
        trials
        == sample_settings(DEFAULT_GRID, 6)
        != sample_settings(DEFAULT_GRID, 6, seed=2)
    )
