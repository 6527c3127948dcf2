"""Validation and cleaning of raw text lines before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.functions.parsing import strip_carriage_return
from tallyreel.sources.line_formats import STATUSES, LineFormat


def line_lengths(lines: DataFrame) -> DataFrame:
    """Return each ``line`` with ``n_chars``, its length in code points."""
    return lines.select("line", F.length("line").cast("bigint").alias("n_chars"))


def drop_header_rows(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """Remove the first line and all its duplicates, treating LF and CRLF endings alike."""
    stripped = lines.withColumn("line", strip_carriage_return(F.col("line")))
    header = stripped.orderBy(order).limit(1).select("line").scalar()
    return stripped.filter(F.col("line") != header)


def count_line_statuses(
    lines: DataFrame, line_format: LineFormat, by: Sequence[str]
) -> DataFrame:
    """Count the valid, blank, header and rejected lines per group, such as per file."""
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]
    return (
        line_format.classify(lines)
        .groupBy(*by)
        .agg(F.count("*").alias("n_lines"), *counts)
    )
