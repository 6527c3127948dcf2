"""Profiling queries for the ratings table: movie statistics, user activity and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.operators import ratings
from tallyreel.operators.joins import filter_by_keys
from tallyreel.queries.sql_parts import VALID_RATING_PREDICATE, VALID_RATINGS_CTE
from tallyreel.sources.catalog import read_table

_STATS = f"""
{VALID_RATINGS_CTE},
movies AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM used GROUP BY 1),
users AS (SELECT user_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM used GROUP BY ALL),
top_users AS (
    SELECT row_number() OVER (ORDER BY n_ratings DESC, user_id) AS rank, *
    FROM users QUALIFY rank <= 10)
"""


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and rating count for each rated movie."""
    return ratings.rating_stats(_read_ratings(spark, data_dir), "movie_id")


ITEM_RATING_STATS_SQL = f"WITH {_STATS} SELECT * FROM movies"


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings for each user with at least one rating."""
    return ratings.rating_stats(_read_ratings(spark, data_dir), "user_id").drop(
        "avg_rating"
    )


USER_RATING_COUNTS_SQL = f"WITH {_STATS} SELECT user_id, n_ratings FROM users"


def top_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the highest mean rating."""
    return ratings.best_rated(item_rating_stats(spark, data_dir))


TOP_RATED_ITEMS_SQL = f"""
WITH {_STATS}
SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank, *
FROM movies QUALIFY rank <= 10
"""


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most ratings."""
    return ratings.most_active_users(user_rating_counts(spark, data_dir))


TOP_ACTIVE_USERS_SQL = f"WITH {_STATS} SELECT rank, user_id, n_ratings FROM top_users"


def top_rated_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per popularity band, so rarely rated ones do not dominate."""
    return ratings.best_rated_by_popularity(item_rating_stats(spark, data_dir))


TOP_RATED_BY_POPULARITY_SQL = f"""
WITH {_STATS}
SELECT (10 ** (length(n_ratings::VARCHAR) - 1))::BIGINT AS band,
       row_number() OVER (PARTITION BY band ORDER BY avg_rating DESC, movie_id) AS rank, *
FROM movies QUALIFY rank <= 10
"""


def item_rating_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the mean rating per movie, indexed in movie ID order."""
    return ratings.rating_series(_read_ratings(spark, data_dir), "movie_id")


ITEM_RATING_SERIES_SQL = f"""
SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS pos,
       avg(rating) FILTER ({VALID_RATING_PREDICATE}) AS avg_rating, count(*) FILTER ({VALID_RATING_PREDICATE}) AS n_ratings
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def user_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the rating count per user, indexed in user ID order."""
    return ratings.rating_series(_read_ratings(spark, data_dir), "user_id").drop(
        "avg_rating"
    )


USER_ACTIVITY_SERIES_SQL = f"""
SELECT user_id, row_number() OVER (ORDER BY user_id) AS pos, count(*) FILTER ({VALID_RATING_PREDICATE}) AS n_ratings
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings for the users in ``chosen_users``."""
    cohort_df = read_table(spark, data_dir, "chosen_users")
    return filter_by_keys(
        ratings.filter_valid_ratings(_read_ratings(spark, data_dir)),
        cohort_df,
        "user_id",
    )


FILTER_IN_LIST_SQL = f"WITH {VALID_RATINGS_CTE} SELECT * FROM used SEMI JOIN chosen_users USING (user_id)"


def user_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five highest ratings."""
    return ratings.top_ratings_per_user(_read_ratings(spark, data_dir))


USER_TOP_RATED_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rank,
       movie_id, rating
FROM used QUALIFY rank <= 5
"""


def collect_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct movie IDs rated by each user into a sorted array."""
    return ratings.movie_ids_per_user(_read_ratings(spark, data_dir))


COLLECT_ITEMS_PER_USER_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM used GROUP BY user_id
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each rating value."""
    return ratings.rating_distribution(_read_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT rating, count(*) AS n, n / (SELECT count(*) FROM used) AS share FROM used GROUP BY rating
"""


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings table in one row: size, validity, duplicates, density and dispersion."""
    return ratings.matrix_profile(_read_ratings(spark, data_dir))


RATING_MATRIX_PROFILE_SQL = f"""
WITH {VALID_RATINGS_CTE},
pairs AS (
    SELECT count(*) AS n, count(DISTINCT rating) AS n_values FROM used GROUP BY user_id, movie_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_usable,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs,
       (SELECT count(*) FROM pairs WHERE n > 1) AS n_repeated_pairs,
       (SELECT count(*) FROM pairs WHERE n_values > 1) AS n_conflicting_pairs,
       n_pairs / nullif(n_users * n_movies, 0) AS density,
       avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating
FROM used
"""


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most active users' share of ratings and their mean versus the global mean."""
    return ratings.user_influence(_read_ratings(spark, data_dir))


USER_INFLUENCE_SQL = f"""
WITH {_STATS}, overall AS (SELECT count(*) AS n_all, avg(rating) AS global_avg FROM used)
SELECT rank, user_id, n_ratings, n_ratings / n_all AS share,
       sum(n_ratings) OVER (ORDER BY rank) / n_all AS cumulative_share, avg_rating, global_avg
FROM top_users, overall
"""


def top_user_effect_on_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean ratings with and without the ten most active users for each movie they rated."""
    return ratings.top_user_effect(_read_ratings(spark, data_dir))


TOP_USER_EFFECT_ON_MOVIES_SQL = f"""
WITH {_STATS}, marked AS (SELECT *, user_id IN (SELECT user_id FROM top_users) AS is_top FROM used)
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (is_top) AS n_top_ratings,
       avg(rating) AS avg_rating, avg(rating) FILTER (NOT is_top) AS avg_without_top
FROM marked GROUP BY movie_id HAVING bool_or(is_top)
"""


def user_rating_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's rating bias relative to other users' ratings of the same movies."""
    return ratings.user_rating_bias(_read_ratings(spark, data_dir))


USER_RATING_TENDENCY_SQL = f"""
WITH {VALID_RATINGS_CTE},
compared AS (
    SELECT *, (sum(rating) OVER movie - sum(rating) OVER pair)
              / nullif(count(*) OVER movie - count(*) OVER pair, 0) AS peer
    FROM used WINDOW movie AS (PARTITION BY movie_id), pair AS (PARTITION BY movie_id, user_id))
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
       count(peer) AS n_compared, avg(peer) AS peer_avg
FROM compared GROUP BY user_id
"""


def user_engagement_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users by rating count and report each band's size, rating share and mean rating."""
    return ratings.engagement_bands(_read_ratings(spark, data_dir))


USER_ENGAGEMENT_BANDS_SQL = f"""
WITH {_STATS}
SELECT (2 ** (length(bin(n_ratings)) - 1))::BIGINT AS band, count(DISTINCT user_id) AS n_users,
       count(*) AS n_ratings, count(*) / (SELECT count(*) FROM used) AS rating_share,
       avg(rating) AS avg_rating
FROM used JOIN users USING (user_id) GROUP BY band
"""


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")
