"""Column expressions for bucketing and partitioning rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key_cols: Sequence[str | Column], n_buckets: int | Column) -> Column:
    """Hash the key columns to a deterministic bucket ID from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)).cast("int")


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition.

    This is the lower 33 bits of ``monotonically_increasing_id``.
    """
    return F.monotonically_increasing_id() % 2**33
