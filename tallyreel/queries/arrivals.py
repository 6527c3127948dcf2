"""Batch queries that combine incoming rating events with the stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.operators import events, sketches
from tallyreel.operators.ratings import filter_valid_ratings
from tallyreel.plans.incremental import CurrentRatings, MovieStats
from tallyreel.queries.sql_parts import VALID_EVENTS_CTE, VALID_RATINGS_CTE
from tallyreel.sources.catalog import read_table
from tallyreel.workspace import new_scratch_path


def except_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distinct incoming ratings that are not yet in the ratings table."""
    ratings, rating_events = _read_ratings_and_events(spark, data_dir)
    return events.find_new_ratings(rating_events, ratings)


EXCEPT_DISTINCT_SQL = """
SELECT user_id, movie_id, rating FROM rating_events
EXCEPT SELECT user_id, movie_id, rating FROM ratings
"""


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per movie across stored ratings and rating events."""
    ratings, rating_events = _read_ratings_and_events(spark, data_dir)
    all_ratings = filter_valid_ratings(ratings).unionByName(
        filter_valid_ratings(events.deduplicate_events(rating_events))
    )
    counts = sketches.approx_distinct_counts(all_ratings, ["movie_id"], "user_id")
    return counts.withColumnsRenamed({"n": "n_ratings", "n_distinct": "n_users"})


def ratings_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert events into a stored table with one current rating per user-movie pair."""
    ratings, rating_events = _read_ratings_and_events(spark, data_dir)
    current = CurrentRatings(
        spark, folder or new_scratch_path(spark, "current-ratings")
    )
    current.start(ratings)
    current.upsert(rating_events)
    return current.read()


RATINGS_UPSERT_SQL = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE},
stored AS (SELECT user_id, movie_id, max(rating) AS old FROM used GROUP BY ALL),
latest AS (
    SELECT user_id, movie_id, last(rating ORDER BY coalesce(rated_at, received_at), event_id) AS new
    FROM arrived GROUP BY ALL)
SELECT user_id, movie_id, coalesce(new, old) AS rating,
       if(old IS NULL, 'inserted', if(old <> new, 'updated', 'kept')) AS status
FROM stored FULL JOIN latest USING (user_id, movie_id)
"""


def movie_stats_incremental(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update a stored table of per-movie rating counts and means."""
    ratings, rating_events = _read_ratings_and_events(spark, data_dir)
    stats = MovieStats(spark, folder or new_scratch_path(spark, "movie-stats"))
    stats.start(ratings)
    stats.catch_up(rating_events)
    return stats.read()


MOVIE_STATS_INCREMENTAL_SQL = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(event_id) AS n_added, avg(rating) AS avg_rating
FROM (SELECT * FROM used UNION ALL BY NAME SELECT * FROM arrived) GROUP BY movie_id
"""


def _read_ratings_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(
        spark, data_dir, "rating_events"
    )
