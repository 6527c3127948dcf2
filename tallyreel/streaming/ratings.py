"""Streaming jobs for rating events. Late events are never dropped, and duplicates count once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.operators.events import (
    deduplicate_events,
    event_time,
    latest_per_pair,
    events_to_ratings,
)
from tallyreel.operators.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    best_rated,
    rating_stats,
)
from tallyreel.recommender.model import FactorModel
from tallyreel.streaming.jobs import StreamJob, StreamOutput

# An event is late if received_at exceeds rated_at by more than this interval.
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def keep_best_rated(events: DataFrame, output: StreamOutput, k: int = 10) -> StreamJob:
    """Maintain the top ``k`` movies by mean rating."""
    stats = rating_stats(deduplicate_events(events), "movie_id")
    return output.replace(
        "best_rated", stats, lambda movie_stats: best_rated(movie_stats, k)
    )


def keep_daily_distribution(events: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain the count and share of each rating per UTC day; late events update earlier days."""
    is_late = F.col("received_at") > F.col("rated_at") + F.expr(LATENESS_THRESHOLD)
    counts = (
        deduplicate_events(events)
        .groupBy(event_time().cast("date").alias("rating_day"), "rating")
        .agg(F.count("*").alias("n"), F.count_if(is_late).alias("n_late"))
    )

    def with_shares(df: DataFrame) -> DataFrame:
        day_totals = df.groupBy("rating_day").agg(F.sum("n").alias("n_day"))
        share = (F.col("n") / F.col("n_day")).alias("share")
        return df.join(day_totals, "rating_day").select(
            "rating_day", "rating", "n", share, "n_late"
        )

    return output.upsert("daily_counts", counts, ["rating_day", "rating"]).presented(
        with_shares
    )


def keep_latest_ratings(events: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain the latest rating per user and movie; older events never overwrite newer ones."""
    job = output.merge(
        "latest_ratings", events_to_ratings(events), USER_MOVIE_KEY, latest_per_pair
    )
    return job.presented(lambda df: df.select(*RATING_COLUMNS, "event_id"))


def score_ratings(
    events: DataFrame, model_path: str, output: StreamOutput
) -> StreamJob:
    """Append each event with a saved model's ``prediction``, if user and movie are in the model."""
    model = FactorModel.load(output.spark, model_path)
    unique_events = deduplicate_events(events.select("event_id", *RATING_COLUMNS))
    return output.append_derived(
        "scored_ratings", unique_events, model.batch_predictor()
    )
