"""Test set coverage of a matrix factorization model, computed without training one.

A test row is scoreable if both its user and its movie have training rows. Test rows are aggregated
per user before the join on user id, so very active users do not cause skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.operators.holdout import Splits
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.metrics import ranking_metrics
from tallyreel.workspace import materialize_checkpoint


def held_out_lists(splits: Splits) -> DataFrame:
    """List each user's test movies (``actual_items``) and the scoreable ones (``predicted_items``).

    Both lists are deduplicated and sorted by id. Users without a scoreable movie are dropped.
    """
    movie_id = F.col("movie_id")
    return _aggregate_per_scoreable_user(
        splits,
        F.sort_array(
            F.collect_list(F.when(_is_in_training_set("movie"), movie_id))
        ).alias("predicted_items"),
        F.sort_array(F.collect_list(movie_id)).alias("actual_items"),
    ).select("split", "user_id", "predicted_items", "actual_items")


def unordered_ranking_metrics(splits: Splits, k: int = 10) -> DataFrame:
    """Compute precision, recall and F1 at ``k`` of :func:`held_out_lists`, per split.

    Every predicted movie is also an actual one, regardless of its score. These metrics therefore
    measure coverage rather than model quality, and depend only on the list lengths.
    """
    user_counts = _aggregate_per_scoreable_user(splits, F.count("*").alias("n_actual"))
    hits = F.least("n_scoreable", F.lit(k))
    metrics = user_counts.groupBy("split").agg(
        F.count("*").alias("n_users"), *ranking_metrics(hits, F.col("n_actual"), k)
    )
    return splits.names().join(metrics, "split", "left").fillna(0)


def split_coverage(splits: Splits) -> DataFrame:
    """Report the row counts and coverage gaps of each split.

    Cold-start users and movies have test rows but no training rows; untested users have training
    rows but no test rows.
    """
    tier_counts = materialize_checkpoint(
        splits.rows.groupBy("movie_id", "tier").count()
    )
    movie_tiers = tier_counts.groupBy("movie_id").agg(F.min("tier").alias("movie_tier"))
    test_counts = (
        join_lookup(splits.test_rows(), movie_tiers, ["movie_id"])
        .groupBy("split", "user_id")
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(_is_in_training_set("movie")).alias("n_known"),
        )
    )
    user_tiers = splits.in_each(splits.first_tiers("user_id", "user_tier"))
    user_coverage = (
        user_tiers.join(test_counts, ["split", "user_id"], "left")
        .groupBy("split")
        .agg(
            F.sum("n_test").alias("n_test"),
            F.sum(F.when(_is_in_training_set("user"), F.col("n_known"))).alias(
                "n_scoreable"
            ),
            F.count_if(~_is_in_training_set("user")).alias("n_cold_users"),
            F.count_if(F.col("n_test").isNull()).alias("n_untested_users"),
        )
    )
    cold_movies = splits.in_each(movie_tiers).filter(~_is_in_training_set("movie"))
    metric_dfs = [
        splits.trained_in(tier_counts)
        .groupBy("split")
        .agg(F.sum("count").alias("n_train")),
        user_coverage,
        cold_movies.groupBy("split").agg(F.count("*").alias("n_cold_movies")),
    ]
    report = reduce(
        lambda left, right: left.join(right, "split", "left"),
        metric_dfs,
        splits.names(),
    )
    gap_columns = ["n_cold_users", "n_cold_movies", "n_untested_users"]
    return report.select(
        "split", "n_train", "n_test", "n_scoreable", *gap_columns
    ).fillna(0)


def _aggregate_per_scoreable_user(splits: Splits, *aggregates: Column) -> DataFrame:
    """Aggregate distinct test movies per split and user, keeping users with a scoreable movie."""
    movie_tiers = materialize_checkpoint(splits.first_tiers("movie_id", "movie_tier"))
    return (
        join_lookup(splits.test_pairs(), movie_tiers, ["movie_id"])
        .groupBy("split", "fraction", "user_id")
        .agg(F.count_if(_is_in_training_set("movie")).alias("n_scoreable"), *aggregates)
        .join(splits.first_tiers("user_id", "user_tier"), "user_id")
        .filter(_is_in_training_set("user") & (F.col("n_scoreable") > 0))
    )


def _is_in_training_set(entity: str) -> Column:
    return F.col(f"{entity}_tier") <= F.col("fraction")
