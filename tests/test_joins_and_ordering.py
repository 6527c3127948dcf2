from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyreel import limits
from tallyreel.operators.joins import (
    except_distinct,
    fits_broadcast,
    join_lookup,
    filter_by_keys,
)
from tallyreel.operators.ordering import (
    last_row_per_group,
    top_rows,
    top_rows_per_group,
    with_running_totals,
)
from tallyreel.sources.catalog import read_table
from tallyreel.sources.literals import create_key_df, create_literal_df
from tests.support import (
    NAN,
    assert_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(spark):
    """Return 3,000 skewed rows: about a third have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(3000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, large_scale, how):
    lookup_df = spark.range(0, 400, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_rows(join_lookup(skewed, lookup_df, ["key"], how), expected)


def test_lookup_join_can_match_null_keys(spark, skewed, either_scale):
    lookup_df = create_literal_df(
        spark, [(None, "none"), (0, "zero")], "key bigint, name string"
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], match_nulls=True)
    assert_rows(joined_df.groupBy("name").count(), [("none", 1000), ("zero", 1002)])


def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed, large_scale):
    joined_df = join_lookup(skewed, spark.range(500).toDF("key"), ["key"], "left")
    assert max_partition_size(joined_df) < 500


def test_fits_broadcast_accounts_for_string_and_array_sizes(spark):
    with session_settings(spark, {limits.BROADCAST_BYTES.setting: "1000"}):
        assert fits_broadcast(spark.range(5))
        assert not fits_broadcast(spark.range(500))
        assert not fits_broadcast(
            spark.range(1).select(F.lit("x" * 1000).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(1).select(F.array_repeat("id", 200).alias("ids"))
        )


def test_key_list_filter_is_pushed_down_and_matches_key_df_filter(spark, odd_dir):
    ratings_df = read_table(spark, odd_dir, "ratings")
    filtered_df = filter_by_keys(ratings_df, [11, 21, 11], "user_id")
    assert "PushedFilters: [In(user_id" in get_executed_plan(filtered_df)
    assert {row.user_id for row in filtered_df.collect()} == {11, 21}
    assert_rows(
        filter_by_keys(ratings_df, create_key_df(spark, [11, 21, 11]), "user_id"),
        filtered_df.collect(),
    )


def test_except_distinct_matches_subtract(spark):
    left_df = create_literal_df(
        spark, [(v,) for v in (1.0, 1.0, 2.0, 2.0, NAN, None, -0.0)], "v double"
    )
    for excluded in ([1.0, NAN], [None, 0.0, 7.0], []):
        right_df = create_literal_df(
            spark, [(value,) for value in excluded], "v double"
        )
        assert_rows(
            except_distinct(left_df, right_df), left_df.subtract(right_df).collect()
        )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_accumulate_across_range_partitions(skewed, large_scale, by):
    totals_df = with_running_totals(skewed, [F.desc("id")], {"sum": F.col("id")}, by)
    groups = {}
    for row_id, key in sorted(collect_rows(skewed), reverse=True):
        groups.setdefault(key if by else None, []).append((row_id, key))
    expected = []
    for rows in groups.values():
        sums = list(accumulate(row_id for row_id, _ in rows))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(rows, sums)
        ]
    assert_rows(totals_df, expected)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_produce_balanced_partitions(spark, skewed, large_scale, by):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        totals_df = with_running_totals(skewed, ["id"], {"sum": F.col("id")}, by)
        assert max_partition_size(totals_df.filter("sum >= 0")) < 1.5 * 3000 / 10


def test_top_rows_are_sorted(skewed):
    top_df = top_rows(skewed, 3, [F.desc("key"), "id"])
    assert collect_rows(top_df) == [(1, 499, 499), (2, 1999, 499), (3, 1498, 498)]


def test_top_rows_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_rows_per_group(skewed, ["key"], 2, ["id"])
    last_df = last_row_per_group(skewed, ["key"], ["id"])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert "row_number(), 1, Partial" in get_executed_plan(last_df)
    assert_rows(top_df.filter(F.col("key").isNull()), [(None, 1, 2), (None, 2, 5)])
    assert_rows(last_df.filter(F.col("key") == 0), [(2997, 0)])
