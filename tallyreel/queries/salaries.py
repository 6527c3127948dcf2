"""Salary statistics and distributions, per department and overall."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.operators import sketches, statistics
from tallyreel.sources.catalog import read_table

DEPARTMENT = ["department"]

_PAID = "paid AS (SELECT * FROM salaries WHERE salary IS NOT NULL)"

_FENCED = f"""
{_PAID},
fenced AS (
    SELECT *, quantile_cont(salary, 0.25) OVER unit AS q1,
           quantile_cont(salary, 0.5) OVER unit AS q2,
           quantile_cont(salary, 0.75) OVER unit AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
           salary BETWEEN low_fence AND high_fence AS inside
    FROM paid WINDOW unit AS (PARTITION BY department))
"""


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum salaries per department."""
    salaries_df = read_table(spark, data_dir, "salaries")
    return statistics.group_moments(salaries_df, DEPARTMENT, "salary").select(
        *DEPARTMENT, "total"
    )


GROUP_TOTAL_SQL = f"""
WITH {_PAID} SELECT department, sum(salary)::BIGINT AS total FROM paid GROUP BY department
"""


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact salary total, mean, lower median and standard deviation per department."""
    return statistics.group_stats(
        read_table(spark, data_dir, "salaries"), DEPARTMENT, "salary"
    )


GROUP_STATS_SQL = f"""
WITH {_PAID}
SELECT department, count(*) AS n, sum(salary)::BIGINT AS total, avg(salary) AS mean,
       list(salary ORDER BY salary)[(count(*) + 1) // 2] AS median, stddev_samp(salary) AS std
FROM paid GROUP BY department
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics per department."""
    return statistics.box_stats(
        read_table(spark, data_dir, "salaries"), DEPARTMENT, "salary"
    )


BOX_STATS_SQL = f"""
WITH {_FENCED}
SELECT department, count(*) AS n, q1, q2, q3,
       least(q1, min(salary) FILTER (inside)) AS whisker_low,
       greatest(q3, max(salary) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY department, q1, q2, q3
"""


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot statistics from quantile sketches, without shuffling salary rows."""
    return sketches.approx_box_stats(
        read_table(spark, data_dir, "salaries"), DEPARTMENT, "salary"
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers within each department using the 1.5 * IQR rule."""
    return statistics.find_outliers(
        read_table(spark, data_dir, "salaries"), DEPARTMENT, "salary"
    )


SALARY_OUTLIERS_SQL = f"""
WITH {_FENCED}
SELECT department, salary, if(salary < low_fence, 'low', 'high') AS side,
       if(salary < low_fence, low_fence, high_fence) AS fence, count(*) AS n_rows
FROM fenced WHERE NOT inside GROUP BY ALL
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all salaries with 20 equal-width bins."""
    return statistics.histogram(read_table(spark, data_dir, "salaries"), "salary")


HISTOGRAM_SQL = f"""
WITH {_PAID},
span AS (
    SELECT min(salary)::HUGEINT AS lowest, max(salary) - lowest AS reach,
           if(reach = 0, lowest::DOUBLE - 0.5, lowest::DOUBLE) AS lo,
           greatest(reach, 1) / 20 AS width
    FROM paid HAVING count(*) > 0),
filled AS (
    SELECT if(reach = 0, 10, least((salary - lowest) * 20 // reach, 19)) AS bin, count(*) AS n
    FROM paid, span GROUP BY bin)
SELECT bins.bin, lo + bins.bin * width AS bin_low, lo + (bins.bin + 1) * width AS bin_high,
       coalesce(n, 0) AS n
FROM span, range(20) AS bins (bin) LEFT JOIN filled ON bins.bin = filled.bin
"""


def salary_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's mean salary and distribution with the overall population."""
    salaries_df = read_table(spark, data_dir, "salaries")
    comparison_df = statistics.compare_groups_to_overall(
        salaries_df, DEPARTMENT, "salary"
    )
    return comparison_df.withColumnRenamed("share", "payroll_share")


SALARY_DISCREPANCIES_SQL = f"""
WITH {_PAID},
units AS (SELECT department, count(*) AS n, sum(salary) AS total FROM paid GROUP BY department),
amounts AS (SELECT DISTINCT salary, cume_dist() OVER (ORDER BY salary) AS overall FROM paid),
counts AS (SELECT department, salary, count(*) AS n_rows FROM paid GROUP BY ALL),
gaps AS (
    SELECT units.*, abs(overall - sum(coalesce(n_rows, 0))
        OVER (PARTITION BY units.department ORDER BY amounts.salary) / n) AS gap
    FROM units JOIN amounts ON true LEFT JOIN counts
        ON units.department IS NOT DISTINCT FROM counts.department
        AND amounts.salary = counts.salary)
SELECT department, n, total / (SELECT nullif(sum(salary), 0) FROM paid) AS payroll_share,
       total / n / (SELECT nullif(avg(salary), 0) FROM paid) AS mean_ratio, max(gap) AS max_gap
FROM gaps GROUP BY department, n, total
"""
