"""Joins between a large, possibly skewed table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, NumericType, StructField

from tallyreel.limits import BROADCAST_BYTES
from tallyreel.operators.skew import find_hot_keys


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within ``BROADCAST_BYTES``."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema), start=F.lit(16)
    )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` with a ``lookup`` that has one row per join key.

    A small enough lookup is broadcast, so ``df`` is not shuffled. Otherwise a shuffle join is
    used, except for hot keys, whose few lookup rows are broadcast.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is read more than
    once, so checkpoint it if it is expensive to compute.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        if match_nulls:
            return null_safe_join(left, right, join_keys, how)
        return left.join(right, list(join_keys), how)

    if fits_broadcast(lookup):
        return join(df, F.broadcast(lookup))
    hot_keys = find_hot_keys(df, join_keys)
    if hot_keys is None:
        return join(df, lookup)
    broadcast_joined = join(
        hot_keys.hot_rows(df), F.broadcast(hot_keys.hot_rows(lookup))
    )
    return join(hot_keys.other_rows(df), lookup).unionByName(broadcast_joined)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def filter_by_keys(
    df: DataFrame, allowed_keys: DataFrame | Sequence, key: str
) -> DataFrame:
    """Keep the rows whose key is in ``allowed_keys``, ignoring duplicate and null entries.

    A list becomes an ``isin`` filter, which is pushed down to the file scan.
    """
    if not isinstance(allowed_keys, DataFrame):
        return df.filter(F.col(key).isin(list(allowed_keys)))
    distinct_keys = allowed_keys.select(key).dropna().distinct()
    return join_lookup(df, distinct_keys, [key], "left_semi").select(df.columns)


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``other``; null equals null and NaN equals NaN.

    ``DataFrame.subtract`` gives the same result, but joins first, sending all duplicates of a row
    to one task. Aggregating instead combines duplicates before the shuffle. If ``df`` is small
    enough to broadcast, only the matching rows of ``other`` are shuffled.
    """
    if fits_broadcast(df):
        other = null_safe_join(other, F.broadcast(df), df.columns, "left_semi")
    combined = df.withColumn("_is_other", F.lit(False)).unionByName(
        other.withColumn("_is_other", F.lit(True))
    )
    deduplicated = combined.groupBy(*df.columns).agg(
        F.max("_is_other").alias("_is_other")
    )
    return deduplicated.filter(~F.col("_is_other")).drop("_is_other")


def _estimate_field_bytes(field: StructField) -> Column:
    data_type = field.dataType
    column = F.col(field.name)
    if isinstance(data_type, NumericType):
        return F.lit(8)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        element_bytes = 4 if isinstance(data_type.elementType, FloatType) else 8
        return 24 + element_bytes * F.zeroifnull(F.array_size(column))
    return 16 + F.zeroifnull(F.octet_length(column.cast("string")))
