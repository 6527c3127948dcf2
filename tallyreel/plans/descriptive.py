"""Descriptive analysis pipeline that builds reports from raw integer, salary and text files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.concurrency import run_concurrently
from tallyreel.operators import sketches, statistics, words
from tallyreel.plans.ingest import ingest
from tallyreel.plans.output import Output
from tallyreel.sources.line_formats import INTEGER_LINES, SALARY_LINES
from tallyreel.sources.text_files import read_lines

PARITY_REPORT = "integer_parity_report"
DEPARTMENT_REPORT = "salary_department_report"
BOX_REPORT = "box_stats"
HISTOGRAM_REPORT = "histogram"
TERM_REPORT = "term_counts"
EXTREMES_REPORT = "word_frequency_extremes"


def load_integers(source_path: str, output: Output, strict: bool = False) -> DataFrame:
    """Ingest files with one integer per line into the ``integers`` table."""
    return ingest(source_path, INTEGER_LINES, output, "integers", strict).rows


def load_salaries(source_path: str, output: Output, strict: bool = False) -> DataFrame:
    """Ingest files with a department and a salary per line into the ``salaries`` table."""
    return ingest(source_path, SALARY_LINES, output, "salaries", strict).rows


def write_parity_report(integers: DataFrame, output: Output) -> DataFrame:
    return output.table(PARITY_REPORT, lambda: statistics.parity_counts(integers, "n"))


def write_department_report(salaries: DataFrame, output: Output) -> DataFrame:
    return output.table(
        DEPARTMENT_REPORT,
        lambda: sketches.approx_group_stats(salaries, ["department"], "salary"),
    )


def write_box_report(salaries: DataFrame, output: Output) -> DataFrame:
    return output.table(
        BOX_REPORT, lambda: statistics.box_stats(salaries, ["department"], "salary")
    )


def write_histogram_report(salaries: DataFrame, output: Output) -> DataFrame:
    return output.table(
        HISTOGRAM_REPORT, lambda: statistics.histogram(salaries, "salary")
    )


def write_term_report(corpus_path: str, terms: DataFrame, output: Output) -> DataFrame:
    lines = read_lines(output.spark, corpus_path)
    return output.table(TERM_REPORT, lambda: words.exact_term_counts(lines, terms))


def write_extremes_report(corpus_path: str, output: Output) -> DataFrame:
    lines = read_lines(output.spark, corpus_path)
    return output.table(
        EXTREMES_REPORT, lambda: words.most_and_least_frequent(words.word_counts(lines))
    )


def run_analysis(
    integers_path: str,
    salaries_path: str,
    corpus_path: str,
    terms: DataFrame,
    output: Output,
    strict: bool = False,
) -> DataFrame:
    """Write all six reports from three text file directories and a DataFrame of ``term`` values.

    A rerun on the same input reuses completed tables. Returns one row per report, with its row
    count and the sum of its counts as a sanity check.
    """
    spark = output.spark
    output = output.resuming(
        integers_path, salaries_path, corpus_path, terms, settings=strict
    )
    integers, salaries = run_concurrently(
        spark,
        [
            lambda: load_integers(integers_path, output, strict),
            lambda: load_salaries(salaries_path, output, strict),
        ],
    )
    jobs = {
        BOX_REPORT: lambda: write_box_report(salaries, output),
        EXTREMES_REPORT: lambda: write_extremes_report(corpus_path, output),
        DEPARTMENT_REPORT: lambda: write_department_report(salaries, output),
        HISTOGRAM_REPORT: lambda: write_histogram_report(salaries, output),
        TERM_REPORT: lambda: write_term_report(corpus_path, terms, output),
        PARITY_REPORT: lambda: write_parity_report(integers, output),
    }
    aggregates = [
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.sum("n")).alias("n_total"),
    ]
    summaries = [
        report.agg(F.lit(name).alias("result"), *aggregates)
        for name, report in zip(
            jobs, run_concurrently(spark, jobs.values()), strict=True
        )
    ]
    return reduce(DataFrame.unionByName, summaries)
