"""Sampling and train/test splitting of a ratings table. Invalid rows are dropped."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyreel.functions.draws import sampling_hash, hash_to_uniform
from tallyreel.limits import HOT_KEY_ROWS, max_tasks, num_tasks_for_rows
from tallyreel.operators.holdout import SPLIT_SEED, TRAIN_FRACTION
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.ordering import with_running_totals
from tallyreel.operators.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    filter_valid_ratings,
)
from tallyreel.operators.skew import find_hot_keys
from tallyreel.workspace import materialize_checkpoint, materialize_parquet


def stratified_sample(
    ratings: DataFrame, fractions: DataFrame, seed: int = SPLIT_SEED
) -> DataFrame:
    """Sample each user's ratings at the rate given in a table of ``user_id`` and ``fraction``.

    Users who are not listed, or whose fraction is not between 0 and 1, are dropped. Sampling uses
    a hash of user and movie, so increasing a fraction never removes a row.
    """
    valid_fractions = fractions.filter(F.col("fraction").between(0, 1)).select(
        "user_id", "fraction"
    )
    joined = join_lookup(filter_valid_ratings(ratings), valid_fractions, ["user_id"])
    return joined.filter(
        hash_to_uniform(USER_MOVIE_KEY, seed) < F.col("fraction")
    ).select(*RATING_COLUMNS)


def random_split(
    ratings: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign ``is_train`` by Bernoulli sampling, so duplicate rows are assigned independently.

    Rows read from Parquet are hashed by file name and row index, so the result does not depend on
    how files are split into tasks. Other rows have no such stable id; they are assigned randomly
    and checkpointed, so that a retry cannot change the result.
    """
    valid_df = filter_valid_ratings(ratings)
    try:
        metadata = valid_df.metadataColumn("_metadata")
        row_hash = F.xxhash64(
            F.lit(seed), metadata["file_name"], metadata["row_index"], *RATING_COLUMNS
        )
        return valid_df.withColumn(
            "is_train", F.pmod(row_hash, F.lit(2**32)) / 2**32 < fraction
        )
    except AnalysisException:
        return materialize_checkpoint(
            valid_df.withColumn("is_train", F.rand(seed) < fraction)
        )


def exact_stratified_split(
    ratings: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Flag a random ``fraction`` of each user's rows as ``is_train``, rounded to the nearest row.

    Every user gets at least one training row, and at least one test row if they have multiple rows.
    """
    valid_df = filter_valid_ratings(ratings)
    # Duplicates are numbered in ``copy``, so each gets its own position in the random order.
    unique_key = [*RATING_COLUMNS, "copy"]
    random_order = [F.xxhash64(F.lit(seed), *unique_key), *unique_key]

    hot_keys = find_hot_keys(valid_df, ["user_id"])
    if hot_keys is None:
        numbered = _number_regular_user_rows(valid_df, random_order)
    else:
        numbered = _number_regular_user_rows(
            hot_keys.other_rows(valid_df), random_order
        ).unionByName(
            _number_skewed_user_rows(hot_keys.hot_rows(valid_df), random_order)
        )
    return numbered.select(
        *RATING_COLUMNS,
        (F.col("place") <= _train_row_count(fraction)).alias("is_train"),
    )


def proportional_splits(
    ratings: DataFrame, fractions: Sequence[float], seed: int = SPLIT_SEED
) -> list[tuple[DataFrame, DataFrame]]:
    """Return a (train, test) pair for each fraction, stratified by user.

    Each user's rows with the lowest sampling hashes go to training. :class:`Split` uses the same
    hash, so the two differ only where stratification matters. The test set holds the distinct rows
    that do not appear in the training set.
    """
    valid_df = filter_valid_ratings(ratings)
    n_partitions = num_tasks_for_rows(valid_df.sparkSession, valid_df.count())
    hot_keys = find_hot_keys(valid_df, ["user_id"])
    if hot_keys is None:
        return _split_regular_users(valid_df, fractions, seed, n_partitions)
    regular_splits = _split_regular_users(
        hot_keys.other_rows(valid_df), fractions, seed, n_partitions
    )
    skewed_splits = _split_skewed_users(hot_keys.hot_rows(valid_df), fractions, seed)
    return [
        tuple(map(DataFrame.unionByName, *pair))
        for pair in zip(regular_splits, skewed_splits)
    ]


def _split_regular_users(
    df: DataFrame, fractions: Sequence[float], seed: int, n_partitions: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Split non-skewed users' rows at all fractions with one shuffle and one sort."""
    window = Window.partitionBy("user_id").orderBy("draw", "movie_id", "rating")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "place": F.row_number().over(window),
        "first_place": F.rank().over(window),
        "place_total": F.count("*").over(full_window),
    }
    hashed = df.repartition(n_partitions, "user_id").withColumn(
        "draw", sampling_hash(USER_MOVIE_KEY, seed)
    )
    numbered = materialize_parquet(
        hashed.withColumns(rank_columns).drop("draw"), "places"
    )

    def split_train_test(fraction: float) -> tuple[DataFrame, DataFrame]:
        is_train = F.col("place") <= _train_row_count(fraction)
        test = numbered.filter(~is_train & (F.col("place") == F.col("first_place")))
        return numbered.filter(is_train).select(*RATING_COLUMNS), test.select(
            *RATING_COLUMNS
        )

    return [split_train_test(fraction) for fraction in fractions]


def _split_skewed_users(
    df: DataFrame, fractions: Sequence[float], seed: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Split users with too many rows for one task, aggregating duplicates before sorting."""
    counts = (
        df.groupBy(*RATING_COLUMNS)
        .count()
        .withColumn("draw", sampling_hash(USER_MOVIE_KEY, seed))
    )
    order = ["draw", "movie_id", "rating"]
    measures = {"place": F.col("count")}
    numbered = materialize_checkpoint(
        with_running_totals(counts, order, measures, by=["user_id"])
    )

    def split_train_test(fraction: float) -> tuple[DataFrame, DataFrame]:
        remaining_quota = _train_row_count(fraction) - (F.col("place") - F.col("count"))
        train = _explode_by_count(
            numbered.filter(remaining_quota > 0).withColumn(
                "count", F.least("count", remaining_quota)
            )
        )
        return materialize_checkpoint(train.drop("copy")), numbered.filter(
            remaining_quota <= 0
        ).select(*RATING_COLUMNS)

    return [split_train_test(fraction) for fraction in fractions]


def _train_row_count(fraction: float) -> Column:
    """Return a user's training row count: ``fraction`` of ``place_total``, rounded half up."""
    numerator, denominator = (
        Fraction(str(fraction)).limit_denominator().as_integer_ratio()
    )
    rounded_count = F.expr(
        f"(place_total * {2 * numerator} + {denominator}) div {2 * denominator}"
    )
    return F.greatest(F.least(rounded_count, F.col("place_total") - 1), F.lit(1))


def _number_regular_user_rows(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Number the rows of non-skewed users with a single shuffle."""
    user_window = Window.partitionBy("user_id")
    value_window = user_window.orderBy("movie_id", "rating")
    duplicate_index = F.row_number().over(value_window) - F.rank().over(value_window)
    return df.withColumn("copy", duplicate_index.cast("bigint")).withColumns(
        {
            "place": F.row_number().over(user_window.orderBy(*order)),
            "place_total": F.count("*").over(user_window),
        }
    )


def _number_skewed_user_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Number the rows of users with too many rows for one task."""
    exploded = _explode_by_count(df.groupBy(*RATING_COLUMNS).count())
    return with_running_totals(exploded, order, {"place": F.lit(1)}, by=["user_id"])


def _explode_by_count(counts: DataFrame) -> DataFrame:
    """Replicate each row ``count`` times, in chunks so that a huge count is spread across tasks."""
    chunk_size = HOT_KEY_ROWS.of(counts.sparkSession)
    last_index = F.col("count") - 1
    chunks = counts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    duplicate_indices = F.sequence(
        "start", F.least(F.col("start") + chunk_size - 1, last_index)
    )
    repartitioned = chunks.repartition(
        max_tasks(counts.sparkSession), *RATING_COLUMNS, "start"
    )
    return repartitioned.select(
        *RATING_COLUMNS, F.explode(duplicate_indices).alias("copy")
    )
