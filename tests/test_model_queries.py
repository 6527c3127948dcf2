"""Test the predefined model queries on the edge-case tables with their full default settings."""

from collections import Counter
from itertools import zip_longest

import pytest

from tallyreel.queries import models
from tallyreel.recommender.settings import DEFAULT_GRID, DEFAULT_SETTINGS
from tests import brute_force
from tests.odd_tables import edge_case_events, edge_case_ratings, edge_case_tables
from tests.support import assert_rows

TRAIN, TEST = brute_force.split(edge_case_ratings())
USERS, MOVIES = brute_force.fit(TRAIN, DEFAULT_SETTINGS)


def test_als_fit(spark, odd_dir):
    expected = [
        (side, key, n, list(vectors[key]))
        for column_index, (side, vectors) in enumerate(
            [("user", USERS), ("movie", MOVIES)]
        )
        for key, n in Counter(row[column_index] for row in TRAIN).items()
    ]
    assert_rows(models.als_fit(spark, odd_dir), expected, 1e-5)


def test_als_predict(spark, odd_dir):
    assert_rows(
        models.als_predict(spark, odd_dir),
        brute_force.predict(USERS, MOVIES, TEST),
        1e-5,
    )


def test_recommend_for_users(spark, odd_dir):
    cohort = {
        user: USERS[user]
        for (user,) in edge_case_tables()["chosen_users"]
        if user in USERS
    }
    expected = [row[:4] for row in brute_force.recommend(cohort, MOVIES, 5)]
    assert_rows(models.recommend_for_users(spark, odd_dir), expected, 1e-5)


def test_recommendations_and_favourites(spark, odd_dir):
    expected = []
    for user in (11, 21):
        user_ratings = [
            row[1:]
            for row in brute_force.filter_valid_ratings(edge_case_ratings())
            if row[0] == user
        ]
        favourites = sorted(user_ratings, key=lambda row: (-row[1], row[0]))[:5]
        recommended = brute_force.recommend({user: USERS[user]}, MOVIES, 5)
        for row, favourite in zip_longest(
            recommended, favourites, fillvalue=(None, None)
        ):
            expected.append((*row[:4], *favourite))
    assert_rows(models.recommendations_and_favourites(spark, odd_dir), expected, 1e-5)


def test_fold_in_new_users(spark, odd_dir):
    events = {
        event_id: (user, movie, rating)
        for event_id, movie, rating, user, *_ in edge_case_events()
    }
    valid_ratings = brute_force.filter_valid_ratings(events.values())
    new_user_ratings = [
        row for row in valid_ratings if row[0] not in USERS and row[1] in MOVIES
    ]
    vectors = brute_force.solve_vectors(
        new_user_ratings, MOVIES, DEFAULT_SETTINGS.reg_param
    )
    rating_counts = Counter(user for user, _, _ in new_user_ratings)
    expected = [(user, n, list(vectors[user])) for user, n in rating_counts.items()]
    assert_rows(models.fold_in_new_users(spark, odd_dir), expected, 1e-5)


def test_cross_validate_grid(spark, odd_dir):
    results = sorted(models.cross_validate_grid(spark, odd_dir).collect())
    scores = [
        brute_force.cross_validate(TRAIN, settings, 5) for settings in DEFAULT_GRID
    ]
    assert [row[:3] for row in results] == [
        (s.rank, s.reg_param, s.max_iter) for s in DEFAULT_GRID
    ]
    assert [(row.n_scored, row.rmse) for row in results] == [
        pytest.approx(s) for s in scores
    ]
    assert [row.rmse for row in results if row.is_best] == [
        min(row.rmse for row in results)
    ]
    assert [row.test_rmse is not None for row in results] == [
        row.is_best for row in results
    ]
