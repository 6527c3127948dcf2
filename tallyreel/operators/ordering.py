"""Top-k lists, row numbers and running totals that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyreel.functions.partitions import row_index_in_partition
from tallyreel.operators.joins import null_safe_join
from tallyreel.workspace import materialize_checkpoint

SortOrder = Sequence[Column | str]


def top_rows(rows: DataFrame, k: int, order: SortOrder) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its own top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_rows_per_group(
    rows: DataFrame, by: Sequence[str], k: int, order: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    non_key_columns = [name for name in rows.columns if name not in by]
    top_k = rows.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.select(*by, F.col("rank").cast("bigint"), *non_key_columns)


def last_row_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by ``order``; nulls sort lowest."""
    descending_window = Window.partitionBy(*by).orderBy(*map(F.desc, order))
    numbered = rows.withColumn("_age", F.row_number().over(descending_window))
    return numbered.filter(F.col("_age") == 1).drop("_age")


def with_running_totals(
    rows: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of ``measures`` within groups of any size. ``order`` must have no ties.

    For each name in ``measures``, this adds the cumulative sum through the current row as
    ``<name>`` and the group total as ``<name>_total``.

    The rows are range-partitioned, so a large group spreads over many tasks. Each partition is
    summed independently and then offset by the group's total in the preceding partitions.
    """
    return running_totals_of_ranges(
        partition_by_range(rows, order, by), order, measures, by
    )


def partition_by_range(
    rows: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and checkpoint the rows, storing the partition id in ``_range``."""
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint them before two query plans depend on them.
    return materialize_checkpoint(partitioned)


def running_totals_of_ranges(
    partitioned: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`with_running_totals` on an existing :func:`partition_by_range` result."""
    window_keys = ["_range", *by]
    # The window's default hash partitioning would assign several ranges to some tasks.
    repartitioned = partitioned.repartitionById(
        max(1, partitioned.rdd.getNumPartitions()), "_range"
    )
    with_offsets = null_safe_join(
        repartitioned,
        F.broadcast(_range_offsets(partitioned, measures, by)),
        window_keys,
        "left",
    )

    window = Window.partitionBy(*window_keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_columns = []
    for name, measure in measures.items():
        running_total = F.sum(measure).over(running_window) + F.zeroifnull(
            f"_before_{name}"
        )
        group_total = F.sum(measure).over(full_window) + F.zeroifnull(
            f"_elsewhere_{name}"
        )
        total_columns += [running_total.alias(name), group_total.alias(f"{name}_total")]
    return with_offsets.select(*partitioned.columns, *total_columns).drop("_range")


def with_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str = "pos"
) -> DataFrame:
    """Add a consecutive, 1-based global row number. ``order`` must have no ties.

    This is equivalent to a running total of ones, but needs only the shuffle that sorts the rows.
    """
    index_columns = {"_range": F.spark_partition_id(), "_row": row_index_in_partition()}
    partitioned = materialize_checkpoint(
        rows.orderBy(*order).withColumns(index_columns)
    )
    offsets = F.broadcast(_range_offsets(partitioned, {output_col: F.lit(1)}, by=[]))
    row_number = F.zeroifnull(f"_before_{output_col}") + F.col("_row") + 1
    return partitioned.join(offsets, "_range", "left").select(
        *rows.columns, row_number.alias(output_col)
    )


def _range_offsets(
    partitioned: DataFrame, measures: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, sum its preceding and all other partitions.

    Only the first and last group of a partition can cross a boundary, so the result has at most
    two rows per shuffle partition, regardless of data size.
    """
    subtotals = partitioned.groupBy("_range", *by).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        *by,
        F.count("*").over(full_window).alias("_n_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(
            (F.sum(name).over(full_window) - F.col(name)).alias(f"_elsewhere_{name}")
            for name in measures
        ),
    )
    return offsets.filter(F.col("_n_pieces") > 1).drop("_n_pieces")
