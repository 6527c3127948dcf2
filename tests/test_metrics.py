import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F

from tallyreel.operators import coverage
from tallyreel.operators.holdout import Splits
from tests.odd_tables import edge_case_ratings
from tests.support import assert_rows, create_ratings_df

ITEM_LISTS_SCHEMA = "predicted_items array<bigint>, actual_items array<bigint>"


def mllib_metrics(item_lists_df, k):
    evaluation_df = item_lists_df.select(
        F.col("predicted_items").cast("array<double>").alias("prediction"),
        F.col("actual_items").cast("array<double>").alias("label"),
    )
    precision, recall = (
        RankingEvaluator(metricName=name, k=k).evaluate(evaluation_df)
        for name in ("precisionAtK", "recallAtK")
    )
    return precision, recall, 2 / (1 / precision + 1 / recall)


def test_unordered_ranking_metrics_match_mllib_on_held_out_lists(spark):
    splits = Splits(create_ratings_df(spark, edge_case_ratings()), [0.6])
    item_lists_df = coverage.held_out_lists(splits)
    expected = ("60/40", item_lists_df.count(), *mllib_metrics(item_lists_df, 3))
    assert_rows(coverage.unordered_ranking_metrics(splits, k=3), [expected])
