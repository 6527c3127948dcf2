"""Operators for rating events, which can arrive duplicated, late or out of order.

Events with the same ``event_id`` are identical in every column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.operators.joins import except_distinct
from tallyreel.operators.ordering import last_row_per_group
from tallyreel.operators.ratings import USER_MOVIE_KEY, RATING_COLUMNS, is_valid_rating


def event_time() -> Column:
    """Return ``rated_at``, falling back to ``received_at`` if the device sent no timestamp."""
    return F.coalesce("rated_at", "received_at")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the valid events of a batch or streaming DataFrame, deduplicated by ``event_id``.

    A stream keeps every id in state, with no watermark, as duplicates can arrive arbitrarily late.
    """
    return events.filter(is_valid_rating()).dropDuplicates(["event_id"])


def events_to_ratings(events: DataFrame) -> DataFrame:
    """Convert valid events to ratings, with ``event_time`` and ``event_id`` for ordering."""
    valid_events = events.filter(is_valid_rating()).withColumn(
        "event_time", event_time()
    )
    return valid_events.select(*RATING_COLUMNS, "event_time", "event_id")


def latest_per_pair(timed: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie from the output of :func:`events_to_ratings`."""
    return last_row_per_group(timed, USER_MOVIE_KEY, ["event_time", "event_id"])


def find_new_ratings(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, movie, rating) rows in ``events`` but not in ``ratings``."""
    return except_distinct(
        events.select(*RATING_COLUMNS), ratings.select(*RATING_COLUMNS)
    )
