"""Size thresholds at which operators switch execution strategy.

Each is a Spark session config. They affect physical execution only, never the results.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

MEBIBYTE = 1024 * 1024


@dataclass(frozen=True)
class ConfigLimit:
    setting: str
    default: int
    minimum: int = 1

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < self.minimum:
            raise ValueError(
                f"{self.setting} must be at least {self.minimum}, not {value}."
            )
        return value


# Maximum size of a broadcast table.
BROADCAST_BYTES = ConfigLimit(
    "spark.tallyreel.broadcastBytes", 64 * MEBIBYTE, minimum=0
)

# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = ConfigLimit("spark.tallyreel.hotKeyRows", 500_000)

# Maximum number of rows passed to a single NumPy computation.
BLOCK_ROWS = ConfigLimit("spark.tallyreel.blockRows", 1_000_000)

# Approximate row limit for a task's sort or hash table when an operator controls partitioning.
TASK_ROWS = ConfigLimit("spark.tallyreel.taskRows", 1_000_000)

# Maximum partial results per key that one task merges; more are merged in multiple stages.
FAN_IN = ConfigLimit("spark.tallyreel.fanIn", 1024, minimum=2)


def max_tasks(spark: SparkSession) -> int:
    """Return the session's parallelism, which operators exceed only to reduce memory use."""
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_shuffle_partitions, spark.sparkContext.defaultParallelism)


def num_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return :func:`max_tasks`, increased as needed to keep each task within ``TASK_ROWS``."""
    return max(max_tasks(spark), math.ceil(n_rows / TASK_ROWS.of(spark)))
