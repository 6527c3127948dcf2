"""Deterministic hash-based sampling from a row's key and a seed.

Unlike ``rand`` and ``sampleBy``, these expressions are independent of partitioning and row order,
so samples are reproducible across clusters, retries and any other engine that supports MD5.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sampling_hash(key_cols: Sequence[str], seed: int) -> Column:
    """Return the first eight hex digits of the MD5 of ``<seed>:<key>:<key>...``.

    Dividing the hash by 2^32 gives a value in [0, 1).
    """
    return F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), *key_cols)), 1, 8)


def fraction_to_hash_threshold(fraction: float) -> str:
    """Convert a fraction to a threshold for string comparison with :func:`sampling_hash`.

    A hash sorts below the threshold if and only if its normalized value is below ``fraction``.
    Converting the fraction once is cheaper than converting every row's hash.
    """
    threshold = math.ceil(fraction * 2**32)
    return f"{threshold:08x}" if threshold < 2**32 else "g"


def hash_to_uniform(key_cols: Sequence[str], seed: int) -> Column:
    """Normalize :func:`sampling_hash` to a uniform value in [0, 1)."""
    return _hex_to_bigint(sampling_hash(key_cols, seed)) / 2**32


def assign_fold(key_cols: Sequence[str], n_folds: int, seed: int) -> Column:
    """Assign a deterministic fold index from 0 to ``n_folds - 1``."""
    return (_hex_to_bigint(sampling_hash(key_cols, seed)) % n_folds).cast("int")


def _hex_to_bigint(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("bigint")
