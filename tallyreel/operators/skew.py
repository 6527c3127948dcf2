"""Detect hot keys that are too large for one task so they can be processed separately."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.functions.partitions import hash_bucket
from tallyreel.limits import HOT_KEY_ROWS, num_tasks_for_rows
from tallyreel.workspace import materialize_checkpoint

# Any key ranked below this limit holds less than 0.001% of the rows. It is still processed
# in full, as a non-skewed key.
MAX_HOT_KEYS = 100_000

# Number of hash buckets used to detect skew when there are too many keys to count individually.
_COUNTED_BUCKETS = 4096


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys, capped at ``MAX_HOT_KEYS`` so they are safe to broadcast."""

    key: Sequence[str]
    hashes: DataFrame

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return self._filter(df, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        return self._filter(df, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.hashes), F.xxhash64(*self.key) == F.col("_hash"), how
        )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Return the keys with more than ``HOT_KEY_ROWS`` rows, or ``None`` if there are none."""
    key_counts = df.groupBy(F.xxhash64(*key).alias("_hash")).count()
    hot_keys = key_counts.filter(F.col("count") > HOT_KEY_ROWS.of(df.sparkSession))
    hashes = materialize_checkpoint(
        hot_keys.orderBy(F.desc("count"), "_hash").limit(MAX_HOT_KEYS).select("_hash")
    )
    return None if hashes.isEmpty() else HotKeys(key, hashes)


def aggregate_high_cardinality(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(key).agg(...)`` with bounded task sizes when the key is nearly unique.

    Map-side aggregation would hold a whole input split in memory without shrinking the shuffle, so
    rows are repartitioned first. Only the few hash buckets with a hot key are aggregated map-side.
    """
    spark = df.sparkSession
    bucket = hash_bucket(key, _COUNTED_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    skew_threshold = 2 * n_rows / _COUNTED_BUCKETS + HOT_KEY_ROWS.of(spark)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    non_skewed = df.filter(~bucket.isin(hot_buckets)) if hot_buckets else df
    aggregated = (
        non_skewed.repartition(num_tasks_for_rows(spark, n_rows), *key)
        .groupBy(*key)
        .agg(*aggregates)
    )
    if not hot_buckets:
        return aggregated
    return aggregated.unionByName(
        df.filter(bucket.isin(hot_buckets)).groupBy(*key).agg(*aggregates)
    )
