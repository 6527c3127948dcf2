"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.operators.holdout import Split
from tallyreel.queries.sql_parts import (
    VALID_EVENTS_CTE,
    PARSED_RATINGS_CTE,
    PARSED_SALARIES_CTE,
    WORD_COUNTS_CTES,
)
from tallyreel.recommender import als
from tallyreel.sources.catalog import read_table, stream_table
from tallyreel.sources.stored import VersionedTable
from tallyreel.streaming import lines, ratings, refresh
from tallyreel.streaming.jobs import StreamOutput
from tallyreel.workspace import new_scratch_path


def stream_ratings_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest a stream of rating CSV lines into a typed table, quarantining malformed lines."""
    stream_df = stream_table(spark, data_dir, "rating_lines")
    output = _open_output(spark, folder)
    return lines.ingest_ratings(stream_df, output, keep=("line_id",)).finish()


STREAM_RATINGS_CSV_INGEST_SQL = f"""
WITH {PARSED_RATINGS_CTE} SELECT line_id, movie_id, rating, user_id FROM parsed_ratings WHERE is_valid
"""


def stream_word_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running word counts over a text stream."""
    stream_df = stream_table(spark, data_dir, "corpus_lines")
    return lines.keep_word_counts(stream_df, _open_output(spark, folder)).finish()


STREAM_WORD_COUNTS_SQL = f"WITH {WORD_COUNTS_CTES} SELECT * FROM counts"


def stream_salary_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the running salary total, mean and standard deviation per department."""
    stream_df = stream_table(spark, data_dir, "salary_lines")
    return lines.keep_salary_stats(stream_df, _open_output(spark, folder)).finish()


STREAM_SALARY_STATS_SQL = f"""
WITH {PARSED_SALARIES_CTE}
SELECT department, count(*) AS n, sum(salary)::BIGINT AS total, avg(salary) AS mean,
       stddev_samp(salary) AS std
FROM parsed_salaries WHERE is_valid GROUP BY department
"""


def stream_top_rated_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the top ten movies by mean rating as events arrive."""
    output = _open_output(spark, folder)
    return ratings.keep_best_rated(_read_event_stream(spark, data_dir), output).finish()


STREAM_TOP_RATED_ITEMS_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT row_number() OVER (ORDER BY avg(rating) DESC, movie_id) AS rank, movie_id,
       avg(rating) AS avg_rating, count(*) AS n_ratings
FROM arrived GROUP BY movie_id QUALIFY rank <= 10
"""


def stream_daily_rating_distribution(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the daily rating distribution, including late-arriving events."""
    output = _open_output(spark, folder)
    return ratings.keep_daily_distribution(
        _read_event_stream(spark, data_dir), output
    ).finish()


STREAM_DAILY_RATING_DISTRIBUTION_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT coalesce(rated_at, received_at)::DATE AS rating_day, rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY rating_day) AS share,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS n_late
FROM arrived GROUP BY rating_day, rating
"""


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late and duplicate events."""
    output = _open_output(spark, folder)
    return ratings.keep_latest_ratings(
        _read_event_stream(spark, data_dir), output
    ).finish()


STREAM_LATEST_RATINGS_SQL = f"""
WITH {VALID_EVENTS_CTE}
SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating, event_id
FROM arrived ORDER BY coalesce(rated_at, received_at) DESC, event_id DESC
"""


def stream_score_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score incoming events with the saved model to monitor prediction error.

    If no saved model exists, train one on the 80% split and save it first.
    """
    output = _open_output(spark, folder)
    model_path = f"{output.path}/model"
    if not VersionedTable(spark, model_path).exists:
        als.fit(Split(read_table(spark, data_dir, "ratings")).train).save(model_path)
    return ratings.score_ratings(
        _read_event_stream(spark, data_dir), model_path, output
    ).finish()


def stream_recommendation_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh the model and each user's top five unrated movies as events arrive."""
    historical_df = read_table(spark, data_dir, "ratings")
    output = _open_output(spark, folder)
    return refresh.start_recommendation_refresh(
        historical_df, _read_event_stream(spark, data_dir), output
    ).finish()


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "rating_events")


def _open_output(spark: SparkSession, folder: str | None) -> StreamOutput:
    return StreamOutput(spark, folder or new_scratch_path(spark, "stream"))
