"""Profiling of a ratings table with the columns ``user_id``, ``movie_id`` and ``rating``.

All statistics are computed over valid rows, including duplicates. Ties are broken by ascending
id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyreel.functions.numeric import is_finite, floor_to_power
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.ordering import (
    top_rows,
    top_rows_per_group,
    with_global_row_number,
)
from tallyreel.operators.skew import aggregate_high_cardinality
from tallyreel.workspace import materialize_checkpoint

USER_MOVIE_KEY = ("user_id", "movie_id")
RATING_COLUMNS = (*USER_MOVIE_KEY, "rating")


def is_valid_rating() -> Column:
    """Return whether a row has non-null ids and a finite rating."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & is_finite(F.col("rating"))
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, and select the three rating columns."""
    return ratings.filter(is_valid_rating()).select(*RATING_COLUMNS)


def rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``avg_rating`` and ``n_ratings`` per movie or user, depending on ``key``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(key)
        .agg(*_mean_and_count(F.col("rating")))
    )


def rating_series(ratings: DataFrame, key: str) -> DataFrame:
    """Compute :func:`rating_stats` with a row number ``pos`` in id order, for a bar chart.

    An id that occurs only in invalid rows is still included, with zero ratings.
    """
    valid_rating = F.when(is_valid_rating(), F.col("rating"))
    stats = (
        ratings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*_mean_and_count(valid_rating))
    )
    return with_global_row_number(stats, [key]).select(
        key, "pos", "avg_rating", "n_ratings"
    )


def best_rated(movie_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` movies with the highest mean rating, regardless of rating count."""
    return top_rows(movie_stats, k, [F.desc("avg_rating"), "movie_id"])


def most_active_users(user_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` users with the most ratings."""
    return top_rows(user_stats, k, [F.desc("n_ratings"), "user_id"])


def best_rated_by_popularity(movie_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` top-rated movies per rating-count ``band`` (1-9, 10-99, 100-999, ...)."""
    banded = movie_stats.withColumn("band", floor_to_power(F.col("n_ratings"), 10))
    return top_rows_per_group(banded, ["band"], k, [F.desc("avg_rating"), "movie_id"])


def top_ratings_per_user(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's ``k`` highest ratings."""
    return top_rows_per_group(
        filter_valid_ratings(ratings), ["user_id"], k, [F.desc("rating"), "movie_id"]
    )


def movie_ids_per_user(ratings: DataFrame) -> DataFrame:
    """Return each user's ``n_ratings`` and distinct ``movie_ids`` in ascending order.

    User-movie pairs are pre-aggregated, so even a very active user's task gets each movie once.
    """
    pair_counts = filter_valid_ratings(ratings).groupBy(*USER_MOVIE_KEY).count()
    # Repartition first, since map-side aggregation into lists would not shrink the shuffle.
    by_user = pair_counts.repartition("user_id").groupBy("user_id")
    return by_user.agg(
        F.sum("count").alias("n_ratings"),
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute the count ``n`` and ``share`` of each rating value."""
    counts = (
        filter_valid_ratings(ratings).groupBy("rating").agg(F.count("*").alias("n"))
    )
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())


def matrix_profile(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of size, valid rows, duplicate pairs, density and rating spread."""
    valid_rating = F.when(is_valid_rating(), F.col("rating"))
    row_stats = ratings.agg(
        F.count("*").alias("n_rows"),
        F.count(valid_rating).alias("n_usable"),
        F.avg(valid_rating).alias("avg_rating"),
        F.stddev_samp(valid_rating).alias("std_rating"),
    )
    pairs = aggregate_high_cardinality(
        filter_valid_ratings(ratings),
        USER_MOVIE_KEY,
        (F.count("*") > 1).alias("is_repeated"),
        (F.min("rating") < F.max("rating")).alias("is_conflicting"),
    )
    pair_stats = pairs.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count("*").alias("n_pairs"),
        F.count_if("is_repeated").alias("n_repeated_pairs"),
        F.count_if("is_conflicting").alias("n_conflicting_pairs"),
    )
    n_cells = F.col("n_users").cast("double") * F.col("n_movies")
    return _combine_single_row_tables([row_stats, pair_stats]).select(
        "n_rows",
        "n_usable",
        *pair_stats.columns,
        F.try_divide("n_pairs", n_cells).alias("density"),
        "avg_rating",
        "std_rating",
    )


def user_influence(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most active users with their share of all ratings and the global mean."""
    user_totals = _sums(ratings, ["user_id"])
    global_totals = _global_sums(user_totals)
    cumulative_count = F.sum("n_ratings").over(Window.orderBy("rank"))
    return most_active_users(user_totals, k).select(
        "rank",
        "user_id",
        "n_ratings",
        (F.col("n_ratings") / global_totals["n_ratings"]).alias("share"),
        (cumulative_count / global_totals["n_ratings"]).alias("cumulative_share"),
        (F.col("stars") / F.col("n_ratings")).alias("avg_rating"),
        (global_totals["stars"] / global_totals["n_ratings"]).alias("global_avg"),
    )


def top_user_effect(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Compare mean ratings with and without the ``k`` most active users, per movie they rated."""
    top_users = most_active_users(rating_stats(ratings, "user_id"), k).select(
        "user_id", "rank"
    )
    other_user_rating = F.when(F.col("rank").isNull(), F.col("rating"))
    return (
        filter_valid_ratings(ratings)
        .join(F.broadcast(top_users), "user_id", "left")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count("rank").alias("n_top_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.avg(other_user_rating).alias("avg_without_top"),
        )
        .filter(F.col("n_top_ratings") > 0)
    )


def user_rating_bias(ratings: DataFrame) -> DataFrame:
    """Compute each user's mean rating, standard deviation and ``peer_avg``.

    ``peer_avg`` is other users' mean rating of the same movies; a mean below it indicates a harsh
    rater. It comes from subtracting the user's totals from each movie's, which avoids a self-join.
    """
    movie_totals = _sums(ratings, ["movie_id"]).toDF(
        "movie_id", "movie_ratings", "movie_stars"
    )
    n_ratings = F.col("n_ratings")
    peer_avg = F.try_divide(
        F.col("movie_stars") - F.col("stars"), F.col("movie_ratings") - n_ratings
    )
    n_compared = F.sum(F.when(peer_avg.isNull(), 0).otherwise(n_ratings))
    peer_stats = (
        join_lookup(
            _sums(ratings, USER_MOVIE_KEY),
            materialize_checkpoint(movie_totals),
            ["movie_id"],
        )
        .groupBy("user_id")
        .agg(
            n_compared.alias("n_compared"),
            F.try_divide(F.sum(peer_avg * n_ratings), n_compared).alias("peer_avg"),
        )
    )
    by_user = filter_valid_ratings(ratings).groupBy("user_id")
    return by_user.agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("std_rating"),
    ).join(peer_stats, "user_id")


def engagement_bands(ratings: DataFrame) -> DataFrame:
    """Group users by rating-count ``band`` (1, 2-3, 4-7, ...), with each band's rating share."""
    user_totals = _sums(ratings, ["user_id"])
    bands = user_totals.groupBy(
        floor_to_power(F.col("n_ratings"), 2).alias("band")
    ).agg(
        F.count("*").alias("n_users"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("stars").alias("stars"),
    )
    # There are at most 63 bands, so an unpartitioned window is safe.
    total_ratings = F.sum("n_ratings").over(Window.partitionBy())
    return bands.select(
        "band",
        "n_users",
        "n_ratings",
        (F.col("n_ratings") / total_ratings).alias("rating_share"),
        (F.col("stars") / F.col("n_ratings")).alias("avg_rating"),
    )


def _mean_and_count(rating: Column) -> list[Column]:
    return [F.avg(rating).alias("avg_rating"), F.count(rating).alias("n_ratings")]


def _sums(ratings: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = filter_valid_ratings(ratings).groupBy(*by)
    return grouped.agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))


def _global_sums(subtotals: DataFrame) -> Column:
    totals = F.struct(
        F.sum("n_ratings").alias("n_ratings"), F.sum("stars").alias("stars")
    )
    return subtotals.agg(totals).scalar()


def _combine_single_row_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, computing them concurrently."""
    combined, *remaining = dfs
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
