"""Partition ratings into blocks of bounded size, and broadcast or shuffle vectors to them."""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.functions.partitions import hash_bucket
from tallyreel.limits import BLOCK_ROWS, BROADCAST_BYTES, MEBIBYTE, max_tasks
from tallyreel.operators.joins import join_lookup
from tallyreel.operators.ratings import USER_MOVIE_KEY, RATING_COLUMNS, is_valid_rating
from tallyreel.recommender.steps import BLOCK_SCHEMA, Steps, pack_block
from tallyreel.sources.literals import create_literal_df
from tallyreel.workspace import materialize_checkpoint, drop_shuffle_files

_log = logging.getLogger(__name__)

# Limit on a block's output per pass in the worst case, where every rating is of a different movie.
MAX_TRANSFER_BYTES = 512 * MEBIBYTE

# Memory limit for pre-aggregating the equations of all blocks in a task.
MAX_ACCUMULATOR_BYTES = 256 * MEBIBYTE

# More blocks per task means less shuffle output, but more recomputation if the task fails.
MAX_BLOCKS_PER_TASK = 32

# Target size of a bucket of equations that is summed and solved at once.
SOLVE_BUCKET_BYTES = 64 * MEBIBYTE

# Below this many ratings, the overhead of another task outweighs the benefit.
MIN_BLOCK_ROWS = 100_000

Step = Callable[[pa.Table], pa.Table]
StepWithVectors = Callable[[pa.Table, pa.Table], pa.Table]
TaskStep = Callable[..., Iterator[pa.Table]]


@dataclass(frozen=True)
class RatingBlocks:
    """Packed ratings built by :func:`rating_blocks`; ``rows`` has one cached row per block."""

    rows: DataFrame
    n_blocks: int
    n_tasks: int
    n_ratings: int
    n_movies: int
    n_split_users: int
    can_broadcast: bool
    broadcasts: list[Broadcast] = field(default_factory=list)

    def apply(self, step: Step, schema: str) -> DataFrame:
        """Apply ``step`` to each block without a shuffle."""
        return self.apply_per_task(lambda blocks: map(step, blocks), schema)

    def apply_per_task(self, step: TaskStep, schema: str) -> DataFrame:
        """Apply ``step`` to an iterator over the blocks of each partition."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                pa.table(batch.slice(i, 1))
                for batch in batches
                for i in range(len(batch))
            )
            for table in step(blocks):
                yield from table.to_batches()

        return self.rows.mapInArrow(map_partition, schema)

    def can_total(self, steps: Steps) -> bool:
        """Return whether pre-aggregating equations fits in memory and reduces the shuffle."""
        n_summed = self.n_movies * sum(steps.equation_widths)
        reduces_shuffle = (
            self.n_tasks * n_summed <= self.n_ratings * steps.example_width
        )
        return (
            self.can_broadcast
            and reduces_shuffle
            and 8 * n_summed <= MAX_ACCUMULATOR_BYTES
        )

    def groups_of(self, steps: Steps) -> list[Steps]:
        """Split the variants into groups that fit the broadcast and pre-aggregation limits."""

        def fits_limits(group: Steps) -> bool:
            n_shared = self.n_movies + self.n_split_users
            fits_memory = (
                8 * self.n_movies * sum(group.equation_widths) <= MAX_ACCUMULATOR_BYTES
            )
            return fits_memory and _fits_broadcast(
                self.rows.sparkSession, n_shared, group
            )

        if not self.can_broadcast:
            return [steps]
        groups = []
        for single in steps.one_by_one():
            current_variants = groups[-1].variants if groups else ()
            merged = replace(steps, variants=current_variants + single.variants)
            if groups and fits_limits(merged):
                groups[-1] = merged
            else:
                groups.append(single)
        return groups

    def n_equation_buckets(self, steps: Steps) -> int:
        """Return the number of hash buckets used to solve the equations of one pass."""
        n_senders = self.n_tasks if self.can_total(steps) else self.n_blocks
        n_summed = self.n_movies * sum(steps.equation_widths)
        n_shuffled = min(n_senders * n_summed, self.n_ratings * steps.example_width)
        return max(
            n_senders, math.ceil(8 * (n_shuffled + n_summed) / SOLVE_BUCKET_BYTES)
        )

    def share(self, vectors: DataFrame) -> "SharedVectors":
        """Materialise the movie and split-user vectors and distribute them to the blocks."""
        strategy = BroadcastVectors if self.can_broadcast else RoutedVectors
        return strategy(self, vectors)

    def trainings_to_fill_cores(self) -> int:
        """Return how many concurrent runs saturate the cores, plus one for gaps between stages."""
        return (
            math.ceil(
                self.rows.sparkSession.sparkContext.defaultParallelism / self.n_tasks
            )
            + 1
        )


class BroadcastVectors:
    """Vectors that fit within ``BROADCAST_BYTES`` and are broadcast to every block."""

    def __init__(self, blocks: RatingBlocks, vectors: DataFrame):
        self._blocks = blocks
        payload = vectors.drop("blocks")
        self._table = vectors.sparkSession.sparkContext.broadcast(payload.toArrow())
        blocks.broadcasts.append(self._table)
        drop_shuffle_files(payload)

    def release(self) -> None:
        self._blocks.broadcasts.remove(self._table)
        self._table.destroy()

    @property
    def vectors(self) -> DataFrame:
        return self._blocks.rows.sparkSession.createDataFrame(self._table.value)

    def in_blocks(self, step: StepWithVectors, schema: str) -> DataFrame:
        table = self._table
        return self._blocks.apply(lambda block: step(block, table.value), schema)

    def in_tasks(self, step: TaskStep, schema: str) -> DataFrame:
        table = self._table
        return self._blocks.apply_per_task(
            lambda blocks: step(blocks, table.value), schema
        )


class RoutedVectors:
    """Any number of vectors, each shuffled only to the ``blocks`` that reference it."""

    def __init__(self, blocks: RatingBlocks, vectors: DataFrame):
        self._blocks = blocks
        self.vectors = materialize_checkpoint(vectors)
        drop_shuffle_files(vectors)

    def release(self) -> None:
        """Drop the reference so that Spark's ContextCleaner can remove the checkpoint."""
        del self.vectors

    def in_blocks(self, step: StepWithVectors, schema: str) -> DataFrame:
        exploded = self.vectors.withColumn("block", F.explode("blocks")).drop("blocks")
        partitioned = exploded.repartitionById(self._blocks.n_tasks, "block")
        groups = self._blocks.rows.groupBy("block").cogroup(
            partitioned.groupBy("block")
        )
        # Without the lambda, Spark would count `self` as an argument and pass the group key too.
        return groups.applyInArrow(lambda block, vectors: step(block, vectors), schema)


SharedVectors = BroadcastVectors | RoutedVectors


@contextmanager
def rating_blocks(
    ratings: DataFrame, steps: Steps, n_at_once: int = 1
) -> Iterator[RatingBlocks]:
    """Pack valid ratings into blocks sized for ``steps``, keeping ``fold`` if any are held out.

    ``n_at_once`` is the number of training runs sharing the cluster's cores. The blocks and their
    shared vectors are released on exit, so collect or checkpoint results inside the context.
    Train multiple variants in the groups returned by :meth:`RatingBlocks.groups_of`.
    """
    fold = ["fold"] if steps.held_out_folds else []
    blocks = _build_blocks(
        ratings.filter(is_valid_rating()).select(*RATING_COLUMNS, *fold),
        steps,
        n_at_once,
    )
    try:
        yield blocks
    finally:
        blocks.rows.unpersist()
        for broadcast in blocks.broadcasts:
            broadcast.destroy()


def map_buckets(
    df: DataFrame,
    key: list[str | Column],
    n_buckets: int,
    n_tasks: int,
    step: Step,
    schema: str,
) -> DataFrame:
    """Hash rows by ``key`` into buckets that fit in memory, and apply ``step`` to each bucket."""
    if n_buckets > n_tasks:
        bucketed = df.withColumn("bucket", hash_bucket(key, n_buckets))
        buckets = bucketed.repartitionById(n_tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(lambda bucket: step(bucket), schema)

    # With one partition per bucket, no sort is needed to separate the buckets.
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from step(pa.Table.from_batches(batches)).to_batches()

    return df.repartition(n_buckets, *key).mapInArrow(map_partition, schema)


def _build_blocks(ratings: DataFrame, steps: Steps, n_at_once: int) -> RatingBlocks:
    spark = ratings.sparkSession
    block_size = min(
        BLOCK_ROWS.of(spark), MAX_TRANSFER_BYTES // (8 * steps.example_width)
    )
    split_size = math.ceil(block_size / 4)

    counts = ratings.groupingSets([["user_id"], ["movie_id"]], *USER_MOVIE_KEY).count()
    count_per_user = F.when(F.col("user_id").isNotNull(), F.col("count"))
    # Safe to collect: there are fewer than four skewed users per block.
    skewed_user = F.when(count_per_user > split_size, F.struct("user_id", "count"))
    [(n_ratings, skewed_users, n_movies)] = counts.agg(
        F.zeroifnull(F.sum(count_per_user)),
        F.collect_list(skewed_user),
        F.count("movie_id"),
    ).collect()

    n_cores = math.ceil(spark.sparkContext.defaultParallelism / n_at_once)
    n_blocks = _choose_block_count(n_ratings, block_size, n_cores)
    n_tasks = min(n_blocks, max_tasks(spark))

    n_split_users, partition_key = 0, ["user_id"]
    if skewed_users:
        n_split_users = len(skewed_users) if n_movies > split_size else 0
        skewed_users_df = create_literal_df(
            spark, skewed_users, "user_id bigint, count bigint"
        )
        ratings = _compact_skewed_users(ratings, skewed_users_df, n_movies, split_size)
        partition_key = ["user_id", "piece"]
    packed = _pack_blocks(ratings, partition_key, n_blocks)

    n_shared = n_movies + n_split_users
    can_broadcast = all(
        _fits_broadcast(spark, n_shared, single) for single in steps.one_by_one()
    )
    if can_broadcast:
        n_tasks = min(
            n_tasks, n_cores * math.ceil(n_blocks / n_cores / MAX_BLOCKS_PER_TASK)
        )
        packed = packed.coalesce(n_tasks)
    else:
        # With the blocks' partitioning known to Spark, the cogroup shuffles only the vectors.
        packed = packed.repartitionById(n_tasks, "block").sortWithinPartitions("block")
    strategy = "broadcast" if can_broadcast else "routed"
    _log.info(
        "Packed %d ratings into %d blocks; vectors are %s",
        n_ratings,
        n_blocks,
        strategy,
    )
    layout = n_blocks, n_tasks, n_ratings, n_movies, n_split_users, can_broadcast
    return RatingBlocks(packed.persist(), *layout)


def _pack_blocks(ratings: DataFrame, key: list[str], n_blocks: int) -> DataFrame:
    """Pack and checkpoint the blocks, using one task per block regardless of the block count."""
    packed = map_buckets(ratings, key, n_blocks, n_blocks, pack_block, BLOCK_SCHEMA)
    numbered = packed.withColumn("block", F.spark_partition_id())
    checkpoint = materialize_checkpoint(numbered)
    drop_shuffle_files(numbered)
    return checkpoint


def _fits_broadcast(spark: SparkSession, n_vectors: int, steps: Steps) -> bool:
    return n_vectors * (32 + 8 * sum(steps.vector_widths)) <= BROADCAST_BYTES.of(spark)


def _choose_block_count(n_ratings: int, block_size: int, n_cores: int) -> int:
    """Return the block count needed for ``block_size``, rounded up to full waves of tasks."""
    tasks_per_wave = min(n_cores, 1 + n_ratings // MIN_BLOCK_ROWS)
    return tasks_per_wave * max(1, math.ceil(n_ratings / block_size / tasks_per_wave))


def _compact_skewed_users(
    ratings: DataFrame, skewed_users: DataFrame, n_movies: int, split_size: int
) -> DataFrame:
    """Limit each skewed user's rows per block without changing the least-squares problem.

    Their ratings of each movie are aggregated into one row with a weight, mean and variance. If a
    large catalogue could still leave too many rows, they are salted with ``piece``, a movie hash.
    """
    n_pieces = F.ceil(F.least("count", F.lit(n_movies)) / split_size).alias("n_pieces")
    joined = join_lookup(
        ratings, skewed_users.select("user_id", n_pieces), ["user_id"], "left"
    )
    n_pieces = F.col("n_pieces")
    aggregated = (
        joined.filter(n_pieces.isNotNull())
        .groupBy(joined.drop("rating").columns)
        .agg(
            F.avg("rating").alias("rating"),
            F.count("*").alias("weight"),
            F.var_pop("rating").alias("variance"),
        )
    )
    defaults = {"weight": F.lit(1), "variance": F.lit(0.0), "n_pieces": F.lit(1)}
    combined = (
        joined.filter(n_pieces.isNull()).withColumns(defaults).unionByName(aggregated)
    )
    salt_columns = {
        "is_split": n_pieces > 1,
        "piece": hash_bucket(["movie_id"], n_pieces),
    }
    return combined.withColumns(salt_columns).drop("n_pieces")
