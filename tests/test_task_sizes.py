"""Test that full-table operators scale task count, rather than task size, with row count."""

import re

import pytest

from tallyreel import limits
from tallyreel.operators.ratings import matrix_profile
from tallyreel.operators.sampling import proportional_splits
from tallyreel.plans.incremental import CurrentRatings
from tests import brute_force
from tests.support import (
    assert_rows,
    get_executed_plan,
    create_ratings_df,
    session_settings,
)

UNIQUE_PAIR_RATINGS = [(user, movie, 3.0) for user in range(30) for movie in range(30)]
HOT_PAIR_RATINGS = [(77, 1, float(i % 5)) for i in range(300)]


@pytest.fixture(autouse=True, params=["no_hot_key", "hot_key"])
def small_tasks(spark, request):
    hot_key_threshold = "100" if request.param == "hot_key" else "1000"
    settings = {
        limits.TASK_ROWS.setting: "100",
        limits.HOT_KEY_ROWS.setting: hot_key_threshold,
    }
    with session_settings(spark, settings):
        yield


def test_stored_table_bucket_count_scales_with_row_count(spark, tmp_path):
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.start(
        create_ratings_df(spark, UNIQUE_PAIR_RATINGS + HOT_PAIR_RATINGS)
    )
    assert len(current_ratings.read().inputFiles()) == 12
    assert_rows(
        current_ratings.read(),
        [(*row, "kept") for row in [*UNIQUE_PAIR_RATINGS, (77, 1, 4.0)]],
    )


def test_proportional_splits_match_reference_with_and_without_hot_keys(spark):
    rows = UNIQUE_PAIR_RATINGS + UNIQUE_PAIR_RATINGS[::3] + HOT_PAIR_RATINGS
    fractions = [0.8, 0.7]
    splits = proportional_splits(create_ratings_df(spark, rows), fractions)
    for fraction, split in zip(fractions, splits, strict=True):
        for subset_df, expected in zip(
            split, brute_force.proportional_split(rows, fraction)
        ):
            assert_rows(subset_df, expected)


def test_matrix_profile_shuffle_partitions_scale_with_row_count(spark):
    profile_df = matrix_profile(
        create_ratings_df(spark, UNIQUE_PAIR_RATINGS + HOT_PAIR_RATINGS)
    )
    assert re.search(
        r"hashpartitioning\(user_id#\w+, movie_id#\w+, 12\)",
        get_executed_plan(profile_df),
    )
    assert profile_df.first()[:7] == (1200, 1200, 31, 30, 901, 1, 1)
