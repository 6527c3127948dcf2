"""Approximate statistics from Spark's mergeable sketches.

Only bounded-size sketches are shuffled, never the raw values. They are merged in two stages,
because a hot key gets a sketch from every input task, and one task should not merge them all.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyreel.limits import FAN_IN
from tallyreel.operators.joins import null_safe_join, join_lookup
from tallyreel.operators.statistics import (
    QUARTILES,
    group_moments,
    is_within_fences,
    with_fences,
    filter_non_null_integers,
)
from tallyreel.workspace import materialize_checkpoint

# A KLL sketch is exact up to this many values. Beyond that, its rank error is about n / 100,000.
QUANTILE_ACCURACY = 32_768

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_PRECISION = 14


def approx_quantiles(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate quantiles of an integer column per group, named by the keys of ``probabilities``.

    Each quantile is an actual value from the group. The KLL sketch preserves 64-bit precision,
    whereas ``percentile_approx`` converts values to doubles.
    """
    partial_sketches = _group_by_key_and_partition_bucket(
        filter_non_null_integers(rows, value), by
    ).agg(F.kll_sketch_agg_bigint(value, accuracy).alias("sketch"))
    merged = partial_sketches.groupBy(*by).agg(
        F.kll_merge_agg_bigint("sketch", accuracy).alias("sketch")
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(probabilities.values()))
    )
    return merged.select(
        *by, *(quantiles[i].alias(name) for i, name in enumerate(probabilities))
    )


def approx_group_stats(
    rows: DataFrame, by: Sequence[str], value: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute exact ``n``, ``total``, ``mean``, ``std`` and approximate lower median per group."""
    medians = approx_quantiles(rows, by, value, {"median": 0.5}, accuracy)
    stats = null_safe_join(group_moments(rows, by, value), medians, by)
    return stats.select(*by, "n", "total", "mean", "median", "std")


def approx_box_stats(
    rows: DataFrame, by: Sequence[str], value: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute box plot statistics; whiskers and outliers are exact given approximate quartiles."""
    # Sketches are nondeterministic, so checkpoint the quartiles before comparing rows with them.
    quartiles = materialize_checkpoint(
        with_fences(approx_quantiles(rows, by, value, QUARTILES, accuracy))
    )
    is_inlier = is_within_fences(value)
    return (
        join_lookup(
            filter_non_null_integers(rows, value), quartiles, by, match_nulls=True
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, F.col(value))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value))).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )


def approx_distinct_counts(
    rows: DataFrame, by: Sequence[str], value: str, with_overall: bool = False
) -> DataFrame:
    """Compute the exact non-null count ``n`` and an estimate of ``n_distinct`` per group.

    ``with_overall`` adds a grand total row with null keys, computed from the same sketches.
    """

    def merge_sketches(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch")
        )

    partial_sketches = _group_by_key_and_partition_bucket(rows, by).agg(
        F.count(value).alias("n"),
        F.hll_sketch_agg(value, DISTINCT_PRECISION).alias("sketch"),
    )
    merged = merge_sketches(partial_sketches.groupBy(*by))
    if with_overall:
        overall = merge_sketches(
            merge_sketches(
                _group_by_key_and_partition_bucket(partial_sketches, [])
            ).groupBy()
        )
        merged = merged.unionByName(overall, allowMissingColumns=True)
    n_distinct = F.hll_sketch_estimate("sketch")
    return merged.select(
        *by, F.zeroifnull("n").alias("n"), n_distinct.alias("n_distinct")
    )


def approx_frequent_values(
    rows: DataFrame, value: str, min_support: float = 0.001
) -> DataFrame:
    """Find values with a share of at least ``min_support``, with ``n_estimate`` and ``n_total``.

    The estimation error is less than a quarter of that threshold, so every value that reaches the
    threshold is returned, and none below half of it.
    """
    # A frequent-items sketch that tracks m values has an error of at most 3.5 / m of the total.
    max_items_tracked = F.lit(math.ceil(4 * 3.5 / min_support))
    partial_sketches = _group_by_key_and_partition_bucket(
        rows.dropna(subset=value), []
    ).agg(
        F.count("*").alias("n"),
        F.call_function(
            "approx_top_k_accumulate", F.col(value), max_items_tracked
        ).alias("sketch"),
    )
    sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    # Spark cannot emit an empty partition's sketch; grouping by a constant avoids creating one.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n_total"), sketch.alias("sketch")
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_items_tracked
    )
    return merged.select(
        F.inline(estimates).alias(value, "n_estimate"), "n_total"
    ).filter(F.col("n_estimate") >= 0.75 * min_support * F.col("n_total"))


def _group_by_key_and_partition_bucket(
    rows: DataFrame, by: Sequence[str]
) -> GroupedData:
    """Group by key within buckets of ``FAN_IN`` consecutive input partitions."""
    bucket = F.floor(F.spark_partition_id() / FAN_IN.of(rows.sparkSession))
    return rows.withColumn("_lane", bucket).groupBy(*by, "_lane")
