"""Queries for ALS model training, inference, evaluation and hyperparameter tuning.

Unless stated otherwise, the model uses default hyperparameters and is trained on the 80% split.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyreel.operators.events import deduplicate_events
from tallyreel.operators.holdout import Split, Splits
from tallyreel.operators.joins import join_lookup
from tallyreel.plans import release, study
from tallyreel.plans.output import Output
from tallyreel.recommender import als, evaluation, tuning
from tallyreel.recommender.settings import (
    DEFAULT_GRID,
    DEFAULT_SETTINGS,
    sample_settings,
)
from tallyreel.sources.catalog import read_table, table_path

# Default user IDs to include in recommendation reports.
FEATURED_USERS = (11, 21)


def als_fit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit and save an ALS model, and return the latent factors of each training user and movie."""
    train_df = _split(spark, data_dir).train
    return (
        _open_output(spark, data_dir, folder)
        .model("model", lambda: als.fit(train_df))
        .vectors
    )


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the test set, excluding cold-start users and movies."""
    split = _split(spark, data_dir)
    return als.fit(split.train).predict(split.test.drop("split"))


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track loss, training error and test error over 15 iterations to assess convergence."""
    return evaluation.convergence(
        _split(spark, data_dir), replace(DEFAULT_SETTINGS, max_iter=15)
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latent factors for new users from their rating events, without retraining."""
    model = als.fit(_split(spark, data_dir).train)
    events_df = deduplicate_events(read_table(spark, data_dir, "rating_events"))
    new_user_events_df = join_lookup(
        events_df, model.users.select("user_id"), ["user_id"], "left_anti"
    )
    return als.fold_in(model, new_user_events_df)


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five movies, rated or not, for each selected user known to the model."""
    model = als.fit(_split(spark, data_dir).train)
    cohort_df = read_table(spark, data_dir, "chosen_users")
    return model.for_users(cohort_df).recommend().drop("n_candidates")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each movie, based on latent factors."""
    return als.fit(_split(spark, data_dir).train).similar_movies()


def recommend_unseen_for_all_users(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on all ratings and publish the top five unrated movies for each user."""
    output = _open_output(spark, data_dir, folder)
    return study.publish_recommendations(read_table(spark, data_dir, "ratings"), output)


def recommendations_and_favourites(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare each featured user's top five recommendations with their five highest ratings."""
    output = _open_output(spark, data_dir, folder)
    return study.favourites_report(
        read_table(spark, data_dir, "ratings"), FEATURED_USERS, output
    )


def evaluate_splits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on 80/20 and 70/30 splits, report test errors and identify the better split."""
    splits = Splits(read_table(spark, data_dir, "ratings"))
    return study.error_report(splits, _open_output(spark, data_dir, folder))


def evaluate_split_methods(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compare models trained on random and stratified splits at both split ratios."""
    splits = Splits(read_table(spark, data_dir, "ratings"))
    return study.split_method_report(splits, _open_output(spark, data_dir, folder))


def compare_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test errors of the model and the movie-mean baseline for each selected user."""
    split = _split(spark, data_dir)
    cohort_df = read_table(spark, data_dir, "chosen_users")
    return evaluation.errors_per_user(als.fit(split.train), split, cohort_df)


def error_by_rating_and_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down model and baseline errors by rating value and user activity level."""
    split = _split(spark, data_dir)
    return evaluation.errors_by_rating_and_activity(als.fit(split.train), split)


def evaluate_ranking_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's ranking of each user's relevant test movies at k=3 and k=10.

    Separate models are trained for the 80/20 and 70/30 splits.
    """
    return evaluation.ranking_per_split(Splits(read_table(spark, data_dir, "ratings")))


def ranking_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and baseline ranking metrics at k=10 over the full movie catalogue."""
    split = _split(spark, data_dir)
    return evaluation.ranking_against_baseline(als.fit(split.train), split)


def cross_validate_grid(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return 5-fold cross-validation results for 18 parameter sets; refit and save the best model."""
    output = _open_output(spark, data_dir, folder)
    _, results_df = study.tune(_split(spark, data_dir), output)
    return results_df


def random_search_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six parameter sets sampled at random from the grid to reduce tuning cost."""
    trials = sample_settings(DEFAULT_GRID, n_trials=6)
    cv_results = tuning.cross_validate(_split(spark, data_dir).train, trials)
    return cv_results.as_table(spark).drop("label")


def tuning_time_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured training time with cross-validation error for each parameter set."""
    return tuning.time_tradeoff(_split(spark, data_dir).train, DEFAULT_GRID)


def tuned_recommendations_against_baseline(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tune the model and compare featured users' recommendations and errors with the baseline."""
    output = _open_output(spark, data_dir, folder)
    return study.tuned_against_baseline(_split(spark, data_dir), FEATURED_USERS, output)


def retrain_and_release(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Retrain on all ratings and events, test on the latest week and release the better model."""
    tables = ("ratings", "rating_events")
    ratings_df, events_df = (read_table(spark, data_dir, name) for name in tables)
    return release.retrain_and_release(
        ratings_df, events_df, _open_output(spark, data_dir, folder, tables)
    )


def _open_output(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    tables: Sequence[str] = ("ratings",),
) -> Output:
    """Open ``folder``, reusing completed results for the same input tables.

    Use a new scratch directory if ``folder`` is None.
    """
    if folder is None:
        return Output.scratch(spark, "model")
    return Output(spark, folder).resuming(
        *(table_path(data_dir, name) for name in tables)
    )


def _split(spark: SparkSession, data_dir: str) -> Split:
    return Split(read_table(spark, data_dir, "ratings"))
