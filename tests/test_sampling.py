import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyreel.operators import sampling
from tallyreel.operators.holdout import Splits
from tallyreel.queries import splits
from tallyreel.sources.catalog import read_table
from tests import brute_force
from tests.odd_tables import GUEST, edge_case_ratings
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_rows,
    create_ratings_df,
    collect_rows,
    session_settings,
)

VALID_RATINGS = brute_force.filter_valid_ratings(edge_case_ratings())


def assert_about_80_percent(flags):
    assert sum(flags) == pytest.approx(
        0.8 * len(flags), abs=1.5 * math.sqrt(len(flags))
    )


def test_split_is_independent_of_partitioning(spark):
    ratings_df = create_ratings_df(spark, edge_case_ratings())
    for partitioned_df in (ratings_df.coalesce(1), ratings_df.repartition(7)):
        for split in Splits(partitioned_df).each:
            train, test = brute_force.split(VALID_RATINGS, split.fraction)
            assert_rows(split.train, train)
            assert_rows(split.test, test)


@pytest.mark.parametrize("fractions", [[], [80], [0.8, -0.1]])
def test_fractions_must_be_between_0_and_1(spark, fractions):
    with pytest.raises(ValueError, match="between 0 and 1"):
        Splits(create_ratings_df(spark, []), fractions)


def test_random_split_preserves_rows_and_samples_duplicates_independently(
    spark, odd_dir
):
    split_rows = collect_rows(splits.random_split(spark, odd_dir))
    assert Counter(row[:3] for row in split_rows) == Counter(VALID_RATINGS)
    assert_about_80_percent([row[3] for row in split_rows])
    assert_about_80_percent(
        [row[3] for row in split_rows if row[:3] == (GUEST, 101, 3.0)]
    )
    assert_rows(splits.random_split(spark, odd_dir), split_rows)


def test_random_split_is_independent_of_file_scan_partitioning(spark, tmp_path):
    create_ratings_df(spark, VALID_RATINGS).repartition(6).write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    expected = splits.random_split(spark, str(tmp_path)).collect()
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert_rows(splits.random_split(spark, str(tmp_path)), expected)


def test_random_split_supports_in_memory_dataframes(spark):
    split_rows = collect_rows(
        sampling.random_split(create_ratings_df(spark, edge_case_ratings()))
    )
    assert Counter(row[:3] for row in split_rows) == Counter(VALID_RATINGS)
    assert_about_80_percent([row[3] for row in split_rows])


def test_exact_split_produces_expected_train_count_per_user(spark, odd_dir):
    split_rows = collect_rows(splits.stratified_split_exact(spark, odd_dir))
    assert Counter(row[:3] for row in split_rows) == Counter(VALID_RATINGS)
    expected_train_counts = {
        user: max(1, min(round(0.8 * n), n - 1))
        for user, n in Counter(row[0] for row in VALID_RATINGS).items()
    }
    assert Counter(row[0] for row in split_rows if row[3]) == expected_train_counts
    assert_about_80_percent(
        [row[3] for row in split_rows if row[:3] == (GUEST, 101, 3.0)]
    )


def test_exact_split_is_unchanged_when_hot_users_span_partitions(spark):
    expected = sampling.exact_stratified_split(
        create_ratings_df(spark, VALID_RATINGS)
    ).collect()
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert_rows(
            sampling.exact_stratified_split(
                create_ratings_df(spark, VALID_RATINGS[::-1])
            ),
            expected,
        )


def test_exact_split_is_unbiased_across_ratings_and_movies(spark, sample_dir):
    split_df = sampling.exact_stratified_split(read_table(spark, sample_dir, "ratings"))
    train_count_expr = F.count_if("is_train")
    (train_fraction,) = split_df.agg(train_count_expr / F.count("*")).first()
    for column in ("rating", "movie_id"):
        for _, n, n_train in (
            split_df.groupBy(column).agg(F.count("*"), train_count_expr).collect()
        ):
            assert n_train == pytest.approx(train_fraction * n, abs=1.5 * math.sqrt(n))
