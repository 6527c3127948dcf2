"""Exact descriptive statistics of an integer column, overall or per group.

Null values are excluded, and a null group key forms its own group. Order statistics are computed
from cumulative counts of the distinct values, so unlike with Spark's ``percentile``, no task holds
a whole group.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyreel.functions.numeric import is_even, to_wide_decimal
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.ordering import (
    partition_by_range,
    running_totals_of_ranges,
    with_running_totals,
)
from tallyreel.sources.literals import create_literal_df
from tallyreel.workspace import materialize_checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Interquartile range (IQR) multiplier for Tukey's fences. Values beyond the fences are outliers.
WHISKER_REACH = Decimal("1.5")


def filter_non_null_integers(rows: DataFrame, value: str) -> DataFrame:
    """Drop null values. Non-integer types raise an error, since exact sums would lose fractions."""
    data_type = rows.schema[value].dataType
    if not isinstance(data_type, IntegralType):
        raise TypeError(
            f"The column {value} must hold integers, not {data_type.simpleString()}."
        )
    return rows.filter(F.col(value).isNotNull())


def parity_counts(rows: DataFrame, value: str) -> DataFrame:
    """Count ``even`` and ``odd`` values, returning one row per parity that occurs."""
    counts = (
        filter_non_null_integers(rows, value)
        .groupBy(is_even(F.col(value)).alias("is_even"))
        .count()
    )
    parity = F.when(F.col("is_even"), "even").otherwise("odd")
    return counts.select(parity.alias("parity"), F.col("count").alias("n"))


def moments(value: str) -> list[Column]:
    """Return the aggregates ``n``, ``total``, ``mean`` and ``std`` (sample standard deviation).

    ``total`` is null if it overflows 64 bits; the other three remain correct.
    """
    total = F.sum(to_wide_decimal(F.col(value)))
    return [
        F.count(value).alias("n"),
        total.try_cast("bigint").alias("total"),
        (total.cast("double") / F.count(value)).alias("mean"),
        F.stddev_samp(value).alias("std"),
    ]


def group_moments(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute :func:`moments` per group for a batch or streaming DataFrame."""
    return filter_non_null_integers(rows, value).groupBy(*by).agg(*moments(value))


def moment_aggregates(value: str) -> list[Column]:
    """Return mergeable aggregates: ``n``, exact ``sum`` and ``squares`` (sum of squared deviations)."""
    return [
        F.count(value).alias("n"),
        F.sum(to_wide_decimal(F.col(value))).cast("decimal(38, 0)").alias("sum"),
        (F.var_pop(value) * F.count(value)).alias("squares"),
    ]


def merge_moment_aggregates(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge a small number of partial :func:`moment_aggregates` per group (Chan et al., 1979)."""
    window = Window.partitionBy(*by)
    n = F.sum("n").over(window)
    total = F.sum("sum").over(window)
    # Centre the means on a nearby integer to avoid losing precision when subtracting doubles.
    centre = (total / n).cast("bigint")

    def centred_mean(value_sum: Column, count: Column) -> Column:
        return (value_sum - to_wide_decimal(centre) * count).cast("double") / count

    shifted = partials.withColumn(
        "_shift", centred_mean(F.col("sum"), F.col("n")) - centred_mean(total, n)
    )
    return shifted.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("sum").alias("sum"),
        F.sum(F.col("squares") + F.col("n") * F.col("_shift") ** 2).alias("squares"),
    )


def with_moments(aggregates: DataFrame) -> DataFrame:
    """Add ``total``, ``mean`` and ``std``, as in :func:`moments`, to :func:`moment_aggregates`."""
    return aggregates.select(
        "*",
        F.col("sum").try_cast("bigint").alias("total"),
        (F.col("sum").cast("double") / F.col("n")).alias("mean"),
        F.sqrt(F.try_divide("squares", F.col("n") - 1)).alias("std"),
    )


def group_stats(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute :func:`moments` and the exact lower ``median`` per group in a single scan."""
    measures = {
        "_up_to": F.col("n_rows"),
        "_sum": to_wide_decimal(F.col(value)) * F.col("n_rows"),
    }
    cumulative = with_running_totals(
        value_counts(rows, by, value), [value], measures, by
    )
    n = F.col("_up_to_total")
    total = F.col("_sum_total")
    mean = total.cast("double") / n
    sum_of_squares = F.sum(F.col("n_rows") * (F.col(value) - mean) ** 2)
    return cumulative.groupBy(*by).agg(
        F.max(n).alias("n"),
        F.max(total).try_cast("bigint").alias("total"),
        F.max(mean).alias("mean"),
        _value_at_index(value, F.floor((n - 1) / 2)).alias("median"),
        F.sqrt(F.try_divide(sum_of_squares, F.max(n) - 1)).alias("std"),
    )


def value_counts(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count the rows (``n_rows``) for each group and distinct value."""
    return (
        filter_non_null_integers(rows, value)
        .groupBy(*by, value)
        .agg(F.count("*").alias("n_rows"))
    )


def box_stats(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute box plot statistics per group: interpolated quartiles, whiskers and outlier count.

    A whisker ends at the furthest value within the fences, but never inside the box.
    """
    is_inlier = is_within_fences(value)
    return (
        _with_quartiles(rows, by, value)
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            F.least("q1", F.min(F.when(is_inlier, F.col(value)))).alias("whisker_low"),
            F.greatest("q3", F.max(F.when(is_inlier, F.col(value)))).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n_rows"))).alias("n_outliers"),
        )
    )


def find_outliers(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return each group's distinct outlier values, with their ``side`` and the ``fence`` exceeded."""
    is_low = F.col(value) < F.col("lowest_inside")
    return (
        _with_quartiles(rows, by, value)
        .filter(~is_within_fences(value))
        .select(
            *by,
            value,
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("low_fence"))
            .otherwise(F.col("high_fence"))
            .alias("fence"),
            "n_rows",
        )
    )


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add Tukey's fences and their inclusive integer bounds, given exact ``q1`` and ``q3``.

    Uses decimal arithmetic, since doubles cannot represent every integer beyond 2^53.
    """
    q1, q3 = (F.col(name).cast("decimal(22, 2)") for name in ("q1", "q3"))
    low = q1 - (q3 - q1) * WHISKER_REACH
    high = q3 + (q3 - q1) * WHISKER_REACH
    return quartiles.withColumns(
        {
            "low_fence": low.cast("double"),
            "high_fence": high.cast("double"),
            "lowest_inside": F.coalesce(
                F.ceil(low).try_cast("bigint"), F.lit(-(2**63))
            ),
            "highest_inside": F.coalesce(
                F.floor(high).try_cast("bigint"), F.lit(2**63 - 1)
            ),
        }
    )


def is_within_fences(value: str) -> Column:
    """Return whether the value lies within the bounds added by :func:`with_fences`."""
    return F.col(value).between(F.col("lowest_inside"), F.col("highest_inside"))


def histogram(rows: DataFrame, value: str, n_bins: int = 20) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are
    equal, the range is widened by 0.5 on each side. If there are no values, no bins are returned.
    """
    rows = filter_non_null_integers(rows, value)
    [(min_value, max_value)] = rows.agg(F.min(value), F.max(value)).collect()
    schema = "bin bigint, bin_low double, bin_high double, n bigint"
    if min_value is None:
        return create_literal_df(rows.sparkSession, [], schema)

    margin = Fraction(1, 2) if min_value == max_value else 0
    width = Fraction(max_value - min_value + 2 * margin, n_bins)
    edges = [min_value - margin + i * width for i in range(n_bins + 1)]
    empty_bins = [(i, float(edges[i]), float(edges[i + 1]), 0) for i in range(n_bins)]

    # Compare against each bin's smallest integer, since floating-point division is inexact.
    bin_index = F.lit(0).cast("bigint")
    for lower_bound in map(math.ceil, edges[1:-1]):
        if lower_bound <= max_value:
            bin_index += (F.col(value) >= lower_bound).cast("bigint")
    bin_counts = rows.groupBy(bin_index.alias("bin")).agg(F.count("*").alias("n"))
    bins = create_literal_df(rows.sparkSession, empty_bins, schema)
    return bins.drop("n").join(bin_counts, "bin", "left").fillna(0, "n")


def compare_groups_to_overall(
    rows: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Compare each group's distribution with the overall distribution.

    ``share`` is the group's fraction of the overall sum and ``mean_ratio`` is its mean divided by
    the overall mean; both are null if that sum is 0. ``max_gap`` is the Kolmogorov-Smirnov distance
    between the two distributions. The gap peaks at or just below one of the group's own values, so
    it is evaluated only at those points rather than at every value in the table.
    """
    counts = materialize_checkpoint(value_counts(rows, by, value))
    decimal_value = to_wide_decimal(F.col(value))
    overall = with_running_totals(
        counts.groupBy(value).agg(F.sum("n_rows").alias("_all_rows")),
        [value],
        {
            "_all_up_to": F.col("_all_rows"),
            "_all_sum": decimal_value * F.col("_all_rows"),
        },
    )
    per_group = with_running_totals(counts, [value], {"_up_to": F.col("n_rows")}, by)

    n = F.col("_up_to_total")
    n_all = F.col("_all_up_to_total")
    cdf_gap_at = F.col("_up_to") / n - F.col("_all_up_to") / n_all
    cdf_gap_below = cdf_gap_at - (F.col("n_rows") / n - F.col("_all_rows") / n_all)
    total = F.sum(decimal_value * F.col("n_rows")).cast("double")
    share = F.try_divide(total, F.max("_all_sum_total").cast("double"))
    return (
        join_lookup(per_group, overall.drop("_all_sum"), [value])
        .groupBy(*by)
        .agg(
            F.max(n).alias("n"),
            share.alias("share"),
            (share * F.max(n_all) / F.max(n)).alias("mean_ratio"),
            F.max(F.greatest(F.abs(cdf_gap_at), F.abs(cdf_gap_below))).alias("max_gap"),
        )
    )


def _with_quartiles(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return value counts joined with each group's ``n``, interpolated quartiles and fences."""
    counts = partition_by_range(value_counts(rows, by, value), [value], by)
    cumulative = running_totals_of_ranges(
        counts, [value], {"_up_to": F.col("n_rows")}, by
    )

    def quantile(probability: float) -> Column:
        index = probability * (F.col("_up_to_total") - 1)
        lower = to_wide_decimal(_value_at_index(value, F.floor(index)))
        upper = to_wide_decimal(_value_at_index(value, F.ceil(index)))
        return lower + (upper - lower) * F.max(index % 1).cast("decimal(2, 2)")

    quartiles = cumulative.groupBy(*by).agg(
        F.max("_up_to_total").alias("n"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
    )
    double_casts = {name: F.col(name).cast("double") for name in QUARTILES}
    group_bounds = with_fences(quartiles).withColumns(double_casts)
    return join_lookup(
        counts.drop("_range"),
        materialize_checkpoint(group_bounds),
        by,
        match_nulls=True,
    )


def _value_at_index(value: str, place: Column) -> Column:
    """Return an aggregate for the value at zero-based index ``place`` in ascending order."""
    return F.min(F.when(F.col("_up_to") > place, F.col(value)))
