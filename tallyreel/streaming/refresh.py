"""Incrementally refresh a model and its recommendations from a stream of ratings.

Every batch is applied by ALS fold-in, regardless of data size: factors for new movies are fitted
from their first ratings, and the batch's users are refitted from their full history and have their
recommendations republished. All other factors change only on retraining, which the caller schedules.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.functions.partitions import hash_bucket
from tallyreel.operators.events import deduplicate_events
from tallyreel.operators.joins import filter_by_keys
from tallyreel.operators.ordering import last_row_per_group
from tallyreel.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings
from tallyreel.recommender import als
from tallyreel.recommender.model import FactorModel, open_model_table
from tallyreel.recommender.settings import DEFAULT_SETTINGS, AlsSettings
from tallyreel.sources.stored import KeyedTable, VersionedTable
from tallyreel.streaming.jobs import StreamJob, StreamOutput, is_replayed_batch
from tallyreel.workspace import materialize_checkpoint

# Batch id of the initial model and recommendations, built before any event is processed.
BOOTSTRAP_BATCH_ID = -1

# Number of user_id hash buckets. The history is sorted by bucket to enable data skipping.
_HISTORY_BUCKETS = 16_384


def start_recommendation_refresh(
    ratings: DataFrame,
    events: DataFrame,
    output: StreamOutput,
    k: int = 5,
    retrain_every: int | None = 1000,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> StreamJob:
    """Recommend ``k`` unrated movies per user from stored ``ratings`` and a stream of ``events``.

    Every ``retrain_every`` batches, the model is retrained and all recommendations are replaced.
    The result has ``user_id``, ``rank``, ``movie_id``, ``score``, and the user's ``n_ratings`` and
    ``batch_id`` as of their last refresh. The model is stored in the ``model`` subdirectory.
    """
    refresher = _RecommendationRefresher(output, k, retrain_every, settings)
    refresher.start(filter_valid_ratings(ratings))
    new_ratings = filter_valid_ratings(deduplicate_events(events))
    query = output.start(
        "recommendations", new_ratings.writeStream.foreachBatch(refresher.take_in)
    )

    def read_recommendations() -> DataFrame:
        user_recs = _open_recommendations_table(output.spark, output.path).read()
        return user_recs.select("user_id", F.inline("entries"), "n_ratings", "batch_id")

    return StreamJob((query,), read_recommendations)


class _RecommendationRefresher:
    """Applies each batch to the history, model and recommendations tables, in that order.

    Each table records its last committed batch id, so a replayed batch skips completed writes.
    """

    def __init__(
        self,
        output: StreamOutput,
        k: int,
        retrain_every: int | None,
        settings: AlsSettings,
    ):
        spark, path = output.spark, output.path
        self._k = k
        self._retrain_every = retrain_every
        self._settings = settings
        self._history = VersionedTable(
            spark, f"{path}/history", sort_by=["bucket", *USER_MOVIE_KEY]
        )
        self._model = open_model_table(spark, f"{path}/model")
        self._lists = _open_recommendations_table(spark, path)

    def start(self, ratings: DataFrame) -> None:
        if not self._history.exists:
            self._history.replace(
                ratings.withColumn("bucket", _history_bucket()), BOOTSTRAP_BATCH_ID
            )
        if not self._lists.exists:
            self._retrain(BOOTSTRAP_BATCH_ID)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_checkpoint(
            batch_df.withColumn("bucket", _history_bucket())
        )
        if not is_replayed_batch(self._history, batch_id):
            self._history.add(batch_df, batch_id)
        if is_replayed_batch(self._lists, batch_id):
            return
        if self._retrain_every and (batch_id + 1) % self._retrain_every == 0:
            self._retrain(batch_id)
        else:
            self._fold_in(batch_df, batch_id)

    def _retrain(self, batch_id: int) -> None:
        history = self._history.read()
        if not is_replayed_batch(self._model, batch_id):
            factors = als.fit(history, self._settings).described()
            self._model.replace(
                factors.withColumn("batch_id", _batch_id_literal(batch_id)), batch_id
            )
        model = self._current()
        self._lists.replace(
            self._lists_of(model, history, batch_id), batch_id, model.users.count()
        )

    def _fold_in(self, batch_df: DataFrame, batch_id: int) -> None:
        history = materialize_checkpoint(self._history_of(batch_df))
        if is_replayed_batch(self._model, batch_id):
            user_factors = materialize_checkpoint(
                self._current().for_users(batch_df).side("user")
            )
        else:
            updates = als.fit_incremental(self._current(), history)
            self._model.add(
                updates.described().withColumn("batch_id", _batch_id_literal(batch_id)),
                batch_id,
            )
            user_factors = updates.side("user")
        movie_factors = materialize_checkpoint(self._current().side("movie"))
        updated_model = FactorModel(
            user_factors.unionByName(movie_factors), self._settings
        )
        self._lists.add(self._lists_of(updated_model, history, batch_id), batch_id)

    def _current(self) -> FactorModel:
        return FactorModel(self._model.read().drop("batch_id"), self._settings)

    def _history_of(self, batch_df: DataFrame) -> DataFrame:
        """Return all ratings by the batch's users, filtering on bucket to prune the scan."""
        buckets = [
            str(bucket) for (bucket,) in batch_df.select("bucket").distinct().collect()
        ]
        pruned_history = self._history.read().filter(
            f"bucket IN ({', '.join(buckets) or 'NULL'})"
        )
        return filter_by_keys(pruned_history, batch_df, "user_id")

    def _lists_of(
        self, model: FactorModel, history: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return one row per user, even with no recommendations, so stale ones are overwritten."""
        entries = F.sort_array(F.collect_list(F.struct("rank", "movie_id", "score")))
        recommendations = model.recommend(self._k, seen=history)
        user_recs = recommendations.groupBy("user_id").agg(entries.alias("entries"))
        users = model.users.select(
            "user_id", "n_ratings", _batch_id_literal(batch_id).alias("batch_id")
        )
        return users.join(user_recs, "user_id", "left")


def _history_bucket() -> Column:
    return hash_bucket(["user_id"], _HISTORY_BUCKETS)


def _batch_id_literal(batch_id: int) -> Column:
    return F.lit(batch_id).cast("bigint")


def _open_recommendations_table(spark: SparkSession, path: str) -> KeyedTable:
    keep_latest = partial(last_row_per_group, by=["user_id"], order=["batch_id"])
    return KeyedTable(spark, f"{path}/recommendations", ["user_id"], keep_latest)
