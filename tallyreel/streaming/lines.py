"""Streaming jobs for input with a text column named ``line``."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.operators.statistics import (
    merge_moment_aggregates,
    moment_aggregates,
    with_moments,
)
from tallyreel.operators.words import word_counts
from tallyreel.plans.ingest import IngestedTable, parse_and_validate_lines
from tallyreel.sources.line_formats import RATING_LINES, REJECTED, SALARY_LINES
from tallyreel.sources.stored import KeyedTable, VersionedTable
from tallyreel.streaming.jobs import StreamJob, StreamOutput, is_replayed_batch
from tallyreel.workspace import materialize_checkpoint

_DEPARTMENT = ["department"]


def ingest_ratings(
    lines: DataFrame, output: StreamOutput, keep: tuple[str, ...] = ()
) -> StreamJob:
    """Parse rating CSV lines and append to ``ratings`` in the :class:`IngestedTable` layout."""
    job = output.append(
        "ratings",
        parse_and_validate_lines(lines, RATING_LINES, keep),
        partition_by=["status"],
    )
    return job.presented(lambda df: IngestedTable(df).rows)


def keep_word_counts(lines: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain running word counts, ignoring case and punctuation."""
    return output.upsert("word_counts", word_counts(lines), ["word"])


def keep_salary_stats(lines: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain salary count, total, mean and dispersion per department; quarantine invalid lines.

    Each batch is read and parsed once for both tables. ``salary_stats`` holds the aggregates and is
    the only state. ``salary_quarantine`` holds each batch's distinct bad rows with ``n_copies``.
    """

    def merge_stats(partial_stats: DataFrame) -> DataFrame:
        return with_moments(merge_moment_aggregates(partial_stats, _DEPARTMENT))

    path = f"{output.path}/salary_stats"
    schema = _finalize_salary_stats(_aggregate_salary_lines(lines)).schema
    open_stats = partial(
        KeyedTable, output.spark, path, _DEPARTMENT, merge_stats, schema
    )
    quarantine = VersionedTable(output.spark, f"{output.path}/salary_quarantine")
    sinks = ((open_stats(), _finalize_salary_stats), (quarantine, _bad_rows))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending_sinks := [
            sink for sink in sinks if not is_replayed_batch(sink[0], batch_id)
        ]:
            summary = materialize_checkpoint(_aggregate_salary_lines(batch_df))
            for table, transform in pending_sinks:
                table.add(transform(summary), batch_id)

    query = output.start("salary_stats", lines.writeStream.foreachBatch(write_batch))
    return StreamJob((query,), lambda: open_stats().read().drop("sum", "squares"))


def _aggregate_salary_lines(lines: DataFrame) -> DataFrame:
    """Aggregate salary lines into one row per department and one per distinct ``bad_row``."""
    is_rejected = F.col("status") == REJECTED
    grouped = SALARY_LINES.records(lines).groupBy(
        F.when(~is_rejected, F.col("department")).alias("department"),
        F.when(is_rejected, F.struct(*lines.columns)).alias("bad_row"),
    )
    return grouped.agg(*moment_aggregates("salary"), F.count("*").alias("n_copies"))


def _finalize_salary_stats(summary: DataFrame) -> DataFrame:
    return with_moments(
        summary.filter(F.col("bad_row").isNull()).drop("bad_row", "n_copies")
    )


def _bad_rows(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("bad_row").isNotNull()).select("bad_row.*", "n_copies")
