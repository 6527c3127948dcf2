"""Helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyreel import limits
from tallyreel.sources.catalog import SCHEMAS
from tallyreel.sources.literals import create_literal_df

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1
NAN, INF = float("nan"), float("inf")

LARGE_SCALE_SETTINGS = {
    limits.BROADCAST_BYTES.setting: "0",
    limits.HOT_KEY_ROWS.setting: "20",
    limits.BLOCK_ROWS.setting: "60",
    limits.FAN_IN.setting: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_literal_df(
        spark, enumerate(lines, start=1), "line_id bigint, line string"
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order; floating-point values may differ by ``tolerance``."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def run_sql(
    statement: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in tables:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement)


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    expected = run_sql(statement, data_dir, tables)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its executed physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> list[tuple]:
    def key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.6g}") if isinstance(value, float) else value)

    return [key(value) for value in row]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple):
        pairs = zip(actual, expected, strict=True)
        return all(_is_close(left, right, tolerance) for left, right in pairs)
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
