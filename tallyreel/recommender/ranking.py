"""Exact top-k recommendations by maximum inner product search over the movie vectors.

Scores are computed in chunks within tasks, and each task emits at most ``k`` rows per user.
A small catalogue is broadcast. A larger one is sharded by descending vector norm. All users are
scored against the first shard; a later shard is pruned unless its largest norm could still beat
their k-th score, since a dot product is at most the product of the norms (Teflioudi et al., 2015).
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyreel.functions.numeric import ratio_or_zero
from tallyreel.functions.partitions import hash_bucket
from tallyreel.limits import BLOCK_ROWS, max_tasks
from tallyreel.operators.joins import fits_broadcast, join_lookup
from tallyreel.operators.ordering import top_rows_per_group, with_global_row_number
from tallyreel.operators.ratings import USER_MOVIE_KEY
from tallyreel.recommender.scoring import (
    LENGTH_MARGIN,
    RECOMMENDATION_SCHEMA,
    top_k_unseen_movies,
)
from tallyreel.workspace import materialize_checkpoint

# Scoring is expensive relative to a user's row size, so tasks are sized by user count.
_USERS_PER_TASK = 5000

# Smaller tiles balance the load better, but each needs a copy of its shard.
_SHARD_TO_TILE_RATIO = 10


def recommend(
    users: DataFrame, movies: DataFrame, k: int = 5, seen: DataFrame | None = None
) -> DataFrame:
    """Return each user's top ``k`` movies by score, breaking ties by the lower movie id.

    ``users`` and ``movies`` each have an id column and ``factors``; ``seen`` has user-movie pairs
    to exclude. The result has ``user_id``, ``rank``, ``movie_id``, ``score`` and
    ``n_candidates``, the number of movies eligible for the user.
    """
    if k < 1:
        raise ValueError(f"At least one movie per user must be asked for, not {k}.")
    users = users.select("user_id", "factors")
    movies = movies.select("movie_id", "factors")
    seen = None if seen is None else seen.select(*USER_MOVIE_KEY).distinct()
    if fits_broadcast(movies):
        return _recommend_broadcast(users, movies, seen, k)
    return _recommend_sharded(users, movies, seen, k)


def find_similar_movies(movies: DataFrame, k: int) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity (0 for a zero vector).

    The result has ``movie_id``, ``rank``, ``similar_movie_id``, ``similarity`` and ``n_ratings``.
    """
    unit_vector = F.transform(
        "factors", lambda factor: ratio_or_zero(factor, F.col("length"))
    )
    normalized = movies.withColumn("length", _factor_norm()).select(
        "movie_id", unit_vector.alias("factors")
    )
    self_pairs = movies.select(F.col("movie_id").alias("user_id"), "movie_id")
    nearest = recommend(
        normalized.withColumnRenamed("movie_id", "user_id"),
        normalized,
        k,
        seen=self_pairs,
    )
    renamed = nearest.select("user_id", "rank", "movie_id", "score").toDF(
        "movie_id", "rank", "similar_movie_id", "similarity"
    )
    return renamed.join(movies.select("movie_id", "n_ratings"), "movie_id")


def _recommend_broadcast(
    users: DataFrame, movies: DataFrame, seen: DataFrame | None, k: int
) -> DataFrame:
    catalogue = users.sparkSession.sparkContext.broadcast(movies.toArrow())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_k_unseen_movies(
                pa.table(batch), catalogue.value, k
            ).to_batches()

    n_tasks = min(max_tasks(users.sparkSession), 1 + users.count() // _USERS_PER_TASK)
    requests = _with_seen_movies(users, seen, ["user_id"], n_tasks)
    try:
        return materialize_checkpoint(
            requests.mapInArrow(score_partition, RECOMMENDATION_SCHEMA)
        )
    finally:
        catalogue.destroy()


def _recommend_sharded(
    users: DataFrame, movies: DataFrame, seen: DataFrame | None, k: int
) -> DataFrame:
    with_norms = movies.withColumn("length", _factor_norm())
    ranked_by_norm = with_global_row_number(with_norms, [F.desc("length"), "movie_id"])
    shard = F.floor((F.col("pos") - 1) / _shard_size(users.sparkSession))
    movies = materialize_checkpoint(ranked_by_norm.withColumn("shard", shard))
    if seen is not None:
        seen = materialize_checkpoint(
            join_lookup(seen, movies.select("movie_id", "shard"), ["movie_id"])
        )

    initial_top_k = materialize_checkpoint(
        _score_tiles(users.withColumn("shard", F.lit(0)), movies, seen, k)
    )
    kth_scores = initial_top_k.filter(F.col("rank") == k).select("user_id", "score")
    threshold = F.coalesce("score", F.lit(float("-inf")))
    max_norms = movies.groupBy("shard").agg(F.max("length").alias("length"))
    unpruned_norms = F.filter(
        "longest", lambda norm: norm * F.col("reach") >= threshold
    )
    requests = (
        users.join(kth_scores, "user_id", "left")
        .withColumn("reach", _factor_norm() * LENGTH_MARGIN)
        .withColumn("longest", max_norms.agg(F.collect_list("length")).scalar())
        .select("user_id", "factors", F.array_size(unpruned_norms).alias("n_in_reach"))
        .filter(F.col("n_in_reach") > 1)
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.col("n_in_reach") - 1)))
    )
    remaining_top_k = _score_tiles(materialize_checkpoint(requests), movies, seen, k)

    candidates = initial_top_k.unionByName(remaining_top_k).select(
        "user_id", "movie_id", "score"
    )
    top_k = top_rows_per_group(
        candidates, ["user_id"], k, [F.desc("score"), "movie_id"]
    )
    n_movies = F.lit(movies.count()).cast("bigint")
    if seen is None:
        return top_k.withColumn("n_candidates", n_movies)
    with_counts = top_k.join(seen.groupBy("user_id").count(), "user_id", "left")
    return with_counts.withColumn(
        "n_candidates", n_movies - F.zeroifnull("count")
    ).drop("count")


def _score_tiles(
    requests: DataFrame, movies: DataFrame, seen: DataFrame | None, k: int
) -> DataFrame:
    """Return the top ``k`` movies within each request's ``shard``.

    A shard's requests are split into tiles of bounded size, and the shard is replicated per tile.
    """
    requests = requests.withColumn("shard", F.col("shard").cast("bigint"))
    n_tasks = max_tasks(requests.sparkSession)
    tile_size = math.ceil(_shard_size(requests.sparkSession) / _SHARD_TO_TILE_RATIO)
    n_tiles = F.ceil(F.count("*") / tile_size).cast("int").alias("n_tiles")
    tile_counts = materialize_checkpoint(requests.groupBy("shard").agg(n_tiles))
    users = _with_seen_movies(requests, seen, ["user_id", "shard"], n_tasks)
    users = join_lookup(users, tile_counts, ["shard"])
    users = users.withColumn("tile", hash_bucket(["user_id"], F.col("n_tiles")))
    tiles = F.sequence(F.lit(0), F.col("n_tiles") - 1)
    partitioned = movies.repartition(n_tasks, "movie_id")
    replicas = join_lookup(partitioned, tile_counts, ["shard"]).withColumn(
        "tile", F.explode(tiles)
    )
    groups = _group_by_tile(users, "user_id", "seen").cogroup(
        _group_by_tile(replicas, "movie_id")
    )
    return groups.applyInArrow(
        lambda tile, shard: top_k_unseen_movies(tile, shard, k), RECOMMENDATION_SCHEMA
    )


def _group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
    tile_key = ["shard", "tile"]
    names = [*tile_key, "factors", *columns]
    # Both sides derive from the same table; re-alias the columns to avoid self-join ambiguity.
    aliased = df.select(names).toDF(*names)
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
    return aliased.repartition(max_tasks(df.sparkSession), *tile_key).groupBy(tile_key)


def _with_seen_movies(
    requests: DataFrame, seen: DataFrame | None, key: list[str], n_tasks: int
) -> DataFrame:
    """Add ``seen``, an array of distinct movie ids bounded by the broadcast catalogue or shard."""
    requests = requests.repartition(n_tasks, *key)
    if seen is None:
        return requests.withColumn("seen", F.lit(None).cast("array<bigint>"))
    grouped = seen.repartition(n_tasks, *key).groupBy(key)
    return requests.join(
        grouped.agg(F.collect_list("movie_id").alias("seen")), key, "left"
    )


def _factor_norm() -> Column:
    return F.sqrt(
        F.aggregate("factors", F.lit(0.0), lambda acc, factor: acc + factor**2)
    )


def _shard_size(spark: SparkSession) -> int:
    """Return the number of movies per shard; a vector is about the size of ten ratings."""
    return math.ceil(BLOCK_ROWS.of(spark) / 10)
