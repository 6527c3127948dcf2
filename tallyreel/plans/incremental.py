"""Tables updated incrementally from rating events, without rescanning historical ratings."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyreel.operators.events import (
    deduplicate_events,
    latest_per_pair,
    events_to_ratings,
)
from tallyreel.operators.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    filter_valid_ratings,
)
from tallyreel.operators.skew import aggregate_high_cardinality
from tallyreel.sources.stored import KeyedTable, VersionedTable
from tallyreel.workspace import materialize_checkpoint


class CurrentRatings:
    """Table holding the current rating for each user-movie pair."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, USER_MOVIE_KEY, self._merge)

    def start(self, ratings: DataFrame) -> None:
        """Initialize the table with each pair's highest rating, unless it already exists."""
        if not self._table.exists:
            max_ratings = aggregate_high_cardinality(
                filter_valid_ratings(ratings),
                USER_MOVIE_KEY,
                F.max("rating").alias("rating"),
            )
            initial_columns = {
                "event_time": F.lit(None).cast("timestamp_ntz"),
                "event_id": F.lit(None).cast("bigint"),
                "start_rating": F.col("rating"),
            }
            self._table.replace(
                max_ratings.withColumns(initial_columns),
                n_rows=filter_valid_ratings(ratings).count(),
            )

    def upsert(self, events: DataFrame) -> None:
        """Upsert the latest event per pair. Out-of-order and duplicate events are safe."""
        latest = latest_per_pair(events_to_ratings(events))
        self._table.add(latest.withColumn("start_rating", F.lit(None).cast("double")))

    def read(self) -> DataFrame:
        """Return ratings with a ``status`` relative to the initial load: inserted, updated or kept."""
        status = (
            F.when(F.col("start_rating").isNull(), "inserted")
            .when(F.col("start_rating") != F.col("rating"), "updated")
            .otherwise("kept")
        )
        return self._table.read().select(*RATING_COLUMNS, status.alias("status"))

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        start_rating = F.max("start_rating").over(Window.partitionBy(*USER_MOVIE_KEY))
        return latest_per_pair(df.withColumn("start_rating", start_rating))


class MovieStats:
    """Per-movie rating count and mean, stored as sums so they can be updated incrementally.

    Each batch is written to a ledger of ingested events (a write-ahead log) and then applied to the
    sums. Both record the batch ID, so a batch interrupted in between is replayed from the ledger.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, f"{path}/sums", ["movie_id"], self._add_up)
        self._ledger = VersionedTable(spark, f"{path}/ledger", partition_by=["day"])

    def start(self, ratings: DataFrame) -> None:
        """Initialize the table unless it already exists."""
        if not self._table.exists:
            self._table.replace(
                self._sums(filter_valid_ratings(ratings), is_added=False)
            )

    def load(self, events: DataFrame) -> None:
        """Load each event exactly once, even if it arrives late or is redelivered.

        All deliveries of an event have the same received date, so only the ledger partitions for
        the dates in this batch are read.
        """
        self._add_last_load()
        day = F.col("received_at").cast("date").alias("day")
        new_events = deduplicate_events(events).select(
            "event_id", "movie_id", "rating", day
        )
        if self._ledger.exists:
            days = [row.day for row in events.select(day).distinct().collect()]
            existing_events = self._ledger.read().filter(F.col("day").isin(days))
            new_events = new_events.join(
                existing_events.select("event_id"), "event_id", "left_anti"
            )
        batch_id = (self._ledger.mark or 0) + 1
        new_events = materialize_checkpoint(
            new_events.withColumn("load", F.lit(batch_id))
        )
        if not new_events.isEmpty():
            self._ledger.add(new_events.hint("rebalance", "day"), batch_id)
            self._add_last_load()

    def catch_up(self, events: DataFrame, n_loads: int = 3) -> None:
        """Backfill events in ``n_loads`` equal time intervals; a failure loses at most one batch."""
        received_at = F.col("received_at")
        min_time, max_time = events.agg(F.min(received_at), F.max(received_at)).first()
        if min_time is not None:
            span = max_time - min_time + timedelta(microseconds=1)
            boundaries = (
                _timestamp_ntz_literal(min_time + span * i // n_loads)
                for i in range(n_loads + 1)
            )
            for start, end in pairwise(boundaries):
                self.load(events.filter((received_at >= start) & (received_at < end)))

    def read(self) -> DataFrame:
        """Return ``n_ratings``, ``n_added`` (ratings from events) and ``avg_rating`` per movie."""
        mean = F.col("stars") / F.col("n_ratings")
        return self._table.read().withColumn("avg_rating", mean).drop("stars")

    def _add_last_load(self) -> None:
        batch_id = self._ledger.mark
        if batch_id is not None and not self._table.has_reached(batch_id):
            batch_events = self._ledger.read().filter(F.col("load") == batch_id)
            self._table.add(self._sums(batch_events, is_added=True), batch_id)

    @classmethod
    def _sums(cls, ratings: DataFrame, is_added: bool) -> DataFrame:
        measures = {
            "n_ratings": F.lit(1),
            "n_added": F.lit(int(is_added)),
            "stars": F.col("rating"),
        }
        return cls._add_up(ratings.withColumns(measures))

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("n_ratings", "n_added", "stars")]
        return df.groupBy("movie_id").agg(*sums)


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the system and session time zones."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
