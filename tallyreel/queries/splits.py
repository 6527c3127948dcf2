"""Queries for rating samples, train/test splits and metrics that need no trained model."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.operators import coverage, sampling
from tallyreel.operators.holdout import TRAIN_FRACTION, Split, Splits
from tallyreel.plans import study
from tallyreel.plans.output import Output
from tallyreel.queries.sql_parts import (
    SAMPLING_HASH_EXPR,
    F1_EXPR,
    ONE_SPLIT_CTES,
    TWO_SPLIT_CTES,
    VALID_RATINGS_CTE,
    build_split_ctes,
)
from tallyreel.recommender import baseline
from tallyreel.sources.catalog import read_table


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ratings using per-user fractions, deterministically across clusters."""
    fractions_df = read_table(spark, data_dir, "user_fractions")
    return sampling.stratified_sample(_read_ratings(spark, data_dir), fractions_df)


STRATIFIED_SAMPLE_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT used.* FROM used JOIN user_fractions USING (user_id)
WHERE fraction BETWEEN 0 AND 1 AND {SAMPLING_HASH_EXPR} < fraction
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about 80% of rows for training using Bernoulli sampling."""
    return sampling.random_split(_read_ratings(spark, data_dir))


def stratified_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 80% of each user's rows for training, so every user appears in the training set."""
    return sampling.exact_stratified_split(_read_ratings(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reproducible 80/20 and 70/30 train/test splits and return their rows."""
    output = Output.scratch(spark, "splits")
    return study.write_splits(Splits(_read_ratings(spark, data_dir)), output)


TRAIN_TEST_SPLIT_SQL = f"""
WITH {TWO_SPLIT_CTES}
SELECT split, true AS is_train, user_id, movie_id, rating FROM train UNION ALL
SELECT split, false, user_id, movie_id, rating FROM test
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four split ratios by size and by user, movie and row coverage."""
    return coverage.split_coverage(
        Splits(_read_ratings(spark, data_dir), [0.6, 0.7, 0.75, 0.8])
    )


SPLIT_SIZES_SQL = f"""
WITH {build_split_ctes({"60/40": 0.6, "70/30": 0.7, "75/25": 0.75, "80/20": 0.8})},
cold_users AS (SELECT split, user_id FROM test EXCEPT SELECT split, user_id FROM train),
cold_movies AS (SELECT split, movie_id FROM test EXCEPT SELECT split, movie_id FROM train),
untested AS (SELECT split, user_id FROM train EXCEPT SELECT split, user_id FROM test)
SELECT split,
       (SELECT count(*) FROM train WHERE split = splits.split) AS n_train,
       (SELECT count(*) FROM test WHERE split = splits.split) AS n_test,
       (SELECT count(*) FROM scoreable WHERE split = splits.split) AS n_scoreable,
       (SELECT count(*) FROM cold_users WHERE split = splits.split) AS n_cold_users,
       (SELECT count(*) FROM cold_movies WHERE split = splits.split) AS n_cold_movies,
       (SELECT count(*) FROM untested WHERE split = splits.split) AS n_untested_users
FROM splits
"""


def join_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's list of scoreable test movies with their full list of test movies."""
    splits = Splits(_read_ratings(spark, data_dir), [TRAIN_FRACTION])
    return coverage.held_out_lists(splits).drop("split")


JOIN_USER_LISTS_SQL = f"""
WITH {ONE_SPLIT_CTES}
SELECT * FROM
    (SELECT user_id, list_sort(list(DISTINCT movie_id)) AS predicted_items
     FROM scoreable GROUP BY 1)
JOIN (SELECT user_id, list_sort(list(DISTINCT movie_id)) AS actual_items FROM test GROUP BY 1)
USING (user_id)
"""


def evaluate_ranking_unordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coverage as the precision, recall and F1 of unranked, scoreable test movies."""
    return coverage.unordered_ranking_metrics(Splits(_read_ratings(spark, data_dir)))


EVALUATE_RANKING_UNORDERED_SQL = f"""
WITH {TWO_SPLIT_CTES},
users AS (
    SELECT * FROM
        (SELECT split, user_id, least(count(DISTINCT movie_id), 10) AS hits
         FROM scoreable GROUP BY ALL)
    JOIN (SELECT split, user_id, count(DISTINCT movie_id) AS n_actual FROM test GROUP BY ALL)
    USING (split, user_id))
SELECT split, count(user_id) AS n_users, coalesce(avg(hits / 10), 0) AS precision_at_k,
       coalesce(avg(hits / n_actual), 0) AS recall_at_k, {F1_EXPR} AS f1
FROM splits LEFT JOIN users USING (split) GROUP BY split
"""


def evaluate_ranking_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie-mean baseline's ranking of each user's test movies at k=3 and k=10."""
    return baseline.baseline_ranking(Splits(_read_ratings(spark, data_dir)))


EVALUATE_RANKING_SCORED_SQL = f"""
WITH {TWO_SPLIT_CTES},
cases AS (SELECT split, unnest([3, 10])::BIGINT AS k FROM splits),
pairs AS (
    SELECT split, user_id, mean, max(rating) >= 4 AS is_liked, row_number()
        OVER (PARTITION BY split, user_id ORDER BY mean DESC NULLS LAST, movie_id) AS place
    FROM test LEFT JOIN means USING (split, movie_id) GROUP BY split, user_id, movie_id, mean),
users AS (
    SELECT split, k, user_id, count(mean) FILTER (is_liked AND place <= k) AS hits,
           count(*) FILTER (is_liked) AS n_liked
    FROM pairs JOIN cases USING (split) GROUP BY ALL HAVING count(mean) > 0)
SELECT split, k, count(user_id) AS n_users, coalesce(avg(hits / k), 0) AS precision_at_k,
       coalesce(avg(hits / greatest(n_liked, 1)), 0) AS recall_at_k, {F1_EXPR} AS f1
FROM cases LEFT JOIN users USING (split, k) GROUP BY split, k
"""


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE, MAE and MSE for the movie-mean baseline."""
    return baseline.baseline_errors(Splits(_read_ratings(spark, data_dir)))


BASELINE_ERROR_METRICS_SQL = f"""
WITH {TWO_SPLIT_CTES},
errors AS (SELECT split, rating - mean AS miss FROM test JOIN means USING (split, movie_id))
SELECT split, count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       avg(miss * miss) AS mse
FROM splits LEFT JOIN errors USING (split) GROUP BY split
"""


def baseline_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the same top five movies by mean training rating to every selected user."""
    train_df = Split(_read_ratings(spark, data_dir)).train
    return baseline.same_list_for_all(
        train_df, read_table(spark, data_dir, "chosen_users")
    )


BASELINE_RECOMMENDATIONS_SQL = f"""
WITH {ONE_SPLIT_CTES},
best AS (
    SELECT row_number() OVER (ORDER BY mean DESC, movie_id) AS rank, movie_id, mean AS score
    FROM means QUALIFY rank <= 5)
SELECT * FROM (SELECT DISTINCT user_id FROM chosen_users WHERE user_id IS NOT NULL), best
"""


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")
