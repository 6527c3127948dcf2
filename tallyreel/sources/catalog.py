"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_id bigint, line string"

# Timestamps are UTC stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "integer_lines": _LINES_SCHEMA,
    "salary_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    "corpus_lines": _LINES_SCHEMA,
    "ratings": "movie_id bigint, rating double, user_id bigint",
    "rating_events": (
        "event_id bigint, movie_id bigint, rating double, user_id bigint, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "salaries": "department string, salary bigint",
    "chosen_users": "user_id bigint",
    "user_fractions": "user_id bigint, fraction double",
    "search_terms": "term string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = 256 * 1024**3,
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # The braces make the path a glob, which can match either a single file or a directory.
    path = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)
