"""Validation and count queries over the raw input lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.operators import lines, statistics
from tallyreel.queries.sql_parts import (
    PARSED_INTEGERS_CTE,
    PARSED_RATINGS_CTE,
    PARSED_SALARIES_CTE,
    trim_sql,
)
from tallyreel.sources.catalog import read_table
from tallyreel.sources.line_formats import INTEGER_LINES, RATING_LINES, SALARY_LINES

LINE_TABLES = {
    "integer_lines": INTEGER_LINES,
    "salary_lines": SALARY_LINES,
    "rating_lines": RATING_LINES,
}


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, blank, header and rejected lines of every raw file before loading it."""
    reports = [
        lines.count_line_statuses(
            read_table(spark, data_dir, name).withColumn("source", F.lit(name)),
            line_format,
            by=["source", "file_id"],
        )
        for name, line_format in LINE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, reports)


INPUT_VALIDATION_REPORT_SQL = f"""
WITH {PARSED_INTEGERS_CTE}, {PARSED_SALARIES_CTE}, {PARSED_RATINGS_CTE},
lines AS (
    SELECT 'integer_lines' AS source, file_id, line, is_valid FROM parsed_integers UNION ALL
    SELECT 'salary_lines', file_id, line, is_valid FROM parsed_salaries UNION ALL
    SELECT 'rating_lines', file_id, line, is_valid FROM parsed_ratings)
SELECT source, file_id, count(*) AS n_lines, count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (text = '') AS n_blank,
       count(*) FILTER (source = 'rating_lines' AND text = 'movieId,rating,userId') AS n_header,
       n_lines - n_valid - n_blank - n_header AS n_rejected
FROM (SELECT *, {trim_sql("line")} AS text FROM lines) GROUP BY source, file_id
"""


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every copy of the header line from the concatenated rating files."""
    rating_lines = read_table(spark, data_dir, "rating_lines").select("line_id", "line")
    return lines.drop_header_rows(rating_lines)


DROP_HEADER_ROWS_SQL = r"""
WITH lines AS (SELECT line_id, regexp_replace(line, '\r$', '') AS line FROM rating_lines)
SELECT * FROM lines WHERE line <> (SELECT arg_min(line, line_id) FROM lines)
"""


def parity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count even and odd integers directly from the raw lines, without writing any tables."""
    integers = INTEGER_LINES.classify(read_table(spark, data_dir, "integer_lines"))
    return statistics.parity_counts(integers, "n")


PARITY_COUNTS_SQL = f"""
WITH {PARSED_INTEGERS_CTE}
SELECT if(n % 2 = 0, 'even', 'odd') AS parity, count(*) AS n
FROM parsed_integers WHERE is_valid GROUP BY parity
"""
