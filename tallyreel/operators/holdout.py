"""Deterministic train/test splits at one or more ratios. Invalid rows are dropped.

Rows are assigned by a hash of their user and movie. As a result, every user is sampled at the same
rate without a list of users, all rows of a user-movie pair land in the same set, and a smaller
training set is a subset of a larger one. Training rows keep their duplicates; test rows are
deduplicated.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.functions.draws import (
    sampling_hash,
    fraction_to_hash_threshold,
    assign_fold,
)
from tallyreel.operators.ratings import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    filter_valid_ratings,
)
from tallyreel.sources.literals import create_literal_df
from tallyreel.workspace import materialize_parquet

SPLIT_SEED = 1
FOLD_SEED = 2
TRAIN_FRACTION = 0.8
COMPARED_FRACTIONS = (0.8, 0.7)


@dataclass(frozen=True)
class Split:
    """A train/test split of the ratings at one training ``fraction``."""

    ratings: DataFrame
    fraction: float = TRAIN_FRACTION
    seed: int = SPLIT_SEED

    def __post_init__(self):
        if not 0 <= self.fraction <= 1:
            raise ValueError(
                f"A training fraction must lie between 0 and 1, not {self.fraction}."
            )

    @property
    def name(self) -> str:
        """The train/test ratio as a label, such as ``80/20`` for 0.8."""
        return f"{100 * self.fraction:g}/{100 - 100 * self.fraction:g}"

    @property
    def train(self) -> DataFrame:
        return filter_valid_ratings(self.ratings).filter(self._is_train)

    @property
    def test(self) -> DataFrame:
        return filter_valid_ratings(self.ratings).filter(~self._is_train).distinct()

    @property
    def test_pairs(self) -> DataFrame:
        """The distinct user-movie pairs in the test set, each with its highest ``rating``."""
        return self.test.groupBy(*USER_MOVIE_KEY).agg(F.max("rating").alias("rating"))

    @property
    def _is_train(self) -> Column:
        return sampling_hash(USER_MOVIE_KEY, self.seed) < fraction_to_hash_threshold(
            self.fraction
        )


class Splits:
    """Train/test splits at several fractions, whose metrics are computed from shared scans.

    A row's ``tier`` is the smallest of the fractions at which it is a training row, or infinity.
    Rows are aggregated by tier first, and only then replicated for each split.
    """

    def __init__(
        self,
        ratings: DataFrame,
        fractions: Sequence[float] = COMPARED_FRACTIONS,
        seed: int = SPLIT_SEED,
    ):
        if not fractions:
            raise ValueError("Name at least one training fraction between 0 and 1.")
        self.each = [
            Split(ratings, float(fraction), seed)
            for fraction in dict.fromkeys(fractions)
        ]
        self.spark = ratings.sparkSession
        self._ascending = sorted(self.each, key=lambda split: split.fraction)
        self._seed = seed
        self.rows = self._with_tier(filter_valid_ratings(ratings))

    def drawn_once(self) -> "Splits":
        """Return a copy with ``rows`` materialized to Parquet, for repeated reads."""
        materialized = copy(self)
        materialized.rows = materialize_parquet(self.rows, "tiers")
        return materialized

    def test_rows(self) -> DataFrame:
        """Return the test rows of each ``split``."""
        held_out = self.rows.filter(F.col("tier") > self._ascending[0].fraction)
        return self.tested_in(held_out.distinct())

    def test_pairs(self) -> DataFrame:
        """Return the :attr:`Split.test_pairs` of each ``split``."""
        return self.tested_in(self._with_tier(self._ascending[0].test_pairs))

    def first_tiers(self, key: str, output_col: str) -> DataFrame:
        """Return the minimum ``tier`` per user or movie as ``output_col``."""
        return self.rows.groupBy(key).agg(F.min("tier").alias(output_col))

    def as_table(self) -> DataFrame:
        """Return the training and test rows of each ``split``, flagged by ``is_train``."""
        train, test = (
            df.select("split", F.lit(is_train).alias("is_train"), *RATING_COLUMNS)
            for df, is_train in (
                (self.trained_in(self.rows), True),
                (self.test_rows(), False),
            )
        )
        return train.unionByName(test)

    def trained_in(self, tiered_df: DataFrame) -> DataFrame:
        """Replicate each row for every split whose training set contains it."""
        return self.in_each(tiered_df).filter(F.col("tier") <= F.col("fraction"))

    def tested_in(self, tiered_df: DataFrame) -> DataFrame:
        """Replicate each row for every split whose test set contains it."""
        return self.in_each(tiered_df).filter(F.col("tier") > F.col("fraction"))

    def in_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every split, adding ``split`` and ``fraction`` columns."""
        split_structs = [
            F.struct(
                F.lit(split.name).alias("split"),
                F.lit(split.fraction).alias("fraction"),
            )
            for split in self.each
        ]
        return df.select("*", F.inline(F.array(*split_structs)))

    def names(self) -> DataFrame:
        """Return one row per ``split``; left join results to it to report empty splits too."""
        return create_literal_df(
            self.spark, [(split.name,) for split in self.each], "split string"
        )

    def _with_tier(self, df: DataFrame) -> DataFrame:
        tier = F.lit(float("inf"))
        for split in reversed(self._ascending):
            is_train = F.col("draw") < fraction_to_hash_threshold(split.fraction)
            tier = F.when(is_train, split.fraction).otherwise(tier)
        return (
            df.withColumn("draw", sampling_hash(USER_MOVIE_KEY, self._seed))
            .withColumn("tier", tier)
            .drop("draw")
        )


def with_folds(ratings: DataFrame, n_folds: int, seed: int = FOLD_SEED) -> DataFrame:
    """Return the valid rows with a cross-validation ``fold`` assigned per user-movie pair."""
    return filter_valid_ratings(ratings).withColumn(
        "fold", assign_fold(USER_MOVIE_KEY, n_folds, seed)
    )
