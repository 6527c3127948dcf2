"""Retrain with new ratings and release whichever model predicts them better."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.concurrency import run_concurrently
from tallyreel.operators.events import deduplicate_events
from tallyreel.operators.metrics import error_metrics
from tallyreel.operators.ratings import filter_valid_ratings
from tallyreel.plans.output import Output
from tallyreel.recommender import als
from tallyreel.recommender.baseline import with_baseline
from tallyreel.recommender.model import FactorModel
from tallyreel.recommender.settings import DEFAULT_SETTINGS, AlsSettings
from tallyreel.workspace import materialize_checkpoint

# Name of the model that downstream jobs load from the output directory.
RELEASED_MODEL = "released_model"

TEST_WINDOW = "INTERVAL 168 HOURS"


def retrain_and_release(
    ratings: DataFrame,
    events: DataFrame,
    output: Output,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare a ``current`` model trained on ratings with one ``retrained`` on ratings and events.

    The last week of events is held out as the test set for both. The retrained model is released
    only if its RMSE is lower on the events that both can score. The release is a single write, so
    an interrupted run leaves the previously released model in place.
    """
    deduplicated = materialize_checkpoint(deduplicate_events(events))
    max_received_at = deduplicated.agg(F.max("received_at")).scalar()
    is_test = F.col("received_at") > max_received_at - F.expr(TEST_WINDOW)
    training_sets = {
        "current": filter_valid_ratings(ratings),
        "retrained": filter_valid_ratings(ratings).unionByName(
            filter_valid_ratings(deduplicated.filter(~is_test))
        ),
    }

    def load_or_train(name: str) -> FactorModel:
        return output.model(
            f"{name}_model", lambda: als.fit(training_sets[name], settings)
        )

    fitted = run_concurrently(
        output.spark, [partial(load_or_train, name) for name in training_sets]
    )
    models = dict(zip(training_sets, fitted))
    test_set = filter_valid_ratings(deduplicated.filter(is_test))
    comparison = output.table(
        "model_comparison", lambda: _compare(models, training_sets, test_set)
    )
    output.model(
        RELEASED_MODEL, lambda: models[comparison.filter("is_released").first().model]
    )
    return comparison


def _compare(
    models: dict[str, FactorModel],
    training_sets: dict[str, DataFrame],
    test_set: DataFrame,
) -> DataFrame:
    for name, model in models.items():
        scored = with_baseline(
            model.predict(test_set, keep_unknown=True), training_sets[name], "left"
        )
        test_set = scored.withColumnsRenamed(
            {"prediction": name, "baseline": f"{name}_baseline"}
        )
    is_scored_by_both = F.col("current").isNotNull() & F.col("retrained").isNotNull()
    metric_structs = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(model.n_ratings()).cast("bigint").alias("n_train"),
            F.count("*").alias("n_test"),
            F.count(name).alias("n_covered"),
            F.count("rating").alias("n_scored"),
            *error_metrics(name, ["rmse"]),
            *error_metrics(f"{name}_baseline", ["rmse"], "baseline_"),
        ).alias(name)
        for name, model in models.items()
    ]
    metrics = test_set.withColumn(
        "rating", F.when(is_scored_by_both, F.col("rating"))
    ).agg(*metric_structs)
    is_better = F.col("retrained.rmse") < F.col("current.rmse")
    winner = F.when(is_better, "retrained").otherwise("current").alias("winner")
    comparison = metrics.select(F.inline(F.array(*models)), winner)
    return comparison.withColumn("is_released", F.col("model") == F.col("winner")).drop(
        "winner"
    )
