import bisect
import math
from collections import Counter
from fractions import Fraction
from statistics import quantiles

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyreel.operators import sketches, statistics
from tallyreel.queries import arrivals, salaries, words
from tallyreel.queries.sql_parts import VALID_EVENTS_CTE, VALID_RATINGS_CTE, WORDS_CTE
from tallyreel.sources.literals import create_literal_df
from tests.odd_tables import edge_case_salaries
from tests.support import MAX_LONG, MIN_LONG, assert_rows, collect_rows, run_sql


def create_values_df(spark, values):
    return create_literal_df(
        spark, [("a", value) for value in values], "unit string, value bigint"
    )


def test_parity_label_is_correct_when_only_one_parity_occurs(spark):
    counts_df = statistics.parity_counts(
        create_values_df(spark, [-3, 1, MAX_LONG, None]), "value"
    )
    assert collect_rows(counts_df) == [("odd", 3)]


@pytest.mark.parametrize("stats", [statistics.group_stats, sketches.approx_group_stats])
def test_median_is_lower_middle_value(spark, stats):
    result_df = stats(
        create_values_df(spark, [40, 10, None, 30, 20]), ["unit"], "value"
    )
    assert_rows(result_df, [("a", 4, 100, 25.0, 20, math.sqrt(500 / 3))])


@pytest.mark.parametrize("stats", [statistics.group_stats, sketches.approx_group_stats])
def test_group_stats_are_exact_at_int64_limits(spark, stats):
    mixed_sign_df = create_values_df(spark, [MAX_LONG, MAX_LONG - 2, MIN_LONG])
    assert collect_rows(
        stats(mixed_sign_df, ["unit"], "value").select("total", "median")
    ) == [(MAX_LONG - 3, MAX_LONG - 2)]
    overflow_df = create_values_df(spark, [MAX_LONG, MAX_LONG])
    assert_rows(
        stats(overflow_df, ["unit"], "value").select("total", "mean"), [(None, 2.0**63)]
    )


@pytest.mark.parametrize("stats", [statistics.group_stats, sketches.approx_group_stats])
def test_group_stats_reject_non_integer_column(spark, stats):
    with pytest.raises(TypeError, match="must hold integers"):
        stats(
            create_values_df(spark, [1]).withColumn("value", F.lit(0.5)),
            ["unit"],
            "value",
        )


def test_box_stats_match_numpy(spark, either_scale):
    values = (10 * np.random.default_rng(1).standard_t(2, 402)).astype(int)
    q1, q2, q3 = np.percentile(values, [25, 50, 75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    box_df = statistics.box_stats(
        create_values_df(spark, values.tolist()), ["unit"], "value"
    )
    assert_rows(
        box_df,
        [("a", 402, q1, q2, q3, inliers.min(), inliers.max(), 402 - len(inliers))],
    )


@pytest.mark.parametrize("values", [[0, 1, 10], [7, 7], list(range(-40, 61))])
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=20)
    histogram_df = statistics.histogram(create_values_df(spark, values), "value")
    assert_rows(histogram_df, zip(range(20), edges, edges[1:], counts))


@pytest.mark.parametrize(
    ("values", "filled"),
    [
        ([MIN_LONG, -1, 0, MAX_LONG], [0, 9, 10, 19]),
        ([MAX_LONG - 20, MAX_LONG - 19, MAX_LONG - 2, MAX_LONG], [0, 1, 18, 19]),
        ([MAX_LONG], [10]),
        ([MIN_LONG], [10]),
    ],
)
def test_histogram_bins_values_beyond_double_precision(spark, values, filled):
    histogram_df = statistics.histogram(create_values_df(spark, values), "value")
    assert_rows(
        histogram_df.filter("n > 0").select("bin", "n"),
        [(bin_index, 1) for bin_index in filled],
    )


def test_approx_quantiles_of_large_group_are_within_rank_error(spark, large_scale):
    n = 1_000_003
    ids_df = spark.range(n, numPartitions=8)
    permuted_df = ids_df.select(
        F.lit(1).alias("unit"), (F.col("id") * 7919 % n).alias("value")
    )
    quantiles_df = sketches.approx_quantiles(
        permuted_df, ["unit"], "value", statistics.QUARTILES
    )
    assert list(quantiles_df.first()[1:]) == pytest.approx(
        [n / 4, n / 2, 3 * n / 4], abs=n / 10_000
    )


def test_approx_box_stats_are_exact_given_estimated_quartiles(
    spark, odd_dir, either_scale
):
    boxes = salaries.approx_box_stats(spark, odd_dir).collect()
    salary_rows = [row for row in edge_case_salaries() if row[1] is not None]
    assert {box.department: box.n for box in boxes} == Counter(
        department for department, _ in salary_rows
    )
    for box in boxes:
        values = sorted(
            salary for department, salary in salary_rows if department == box.department
        )
        for name, probability in statistics.QUARTILES.items():
            quartile = box[name]
            assert (
                bisect.bisect_left(values, quartile)
                < probability * box.n
                <= bisect.bisect(values, quartile)
            )
        fence_offset = 1.5 * (box.q3 - box.q1)
        inliers = [
            salary
            for salary in values
            if box.q1 - fence_offset <= salary <= box.q3 + fence_offset
        ]
        assert box[-3:] == (inliers[0], inliers[-1], box.n - len(inliers))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, large_scale
):
    true_counts = {-1: 50_000, -2: 1000, -3: 499, -4: 100}
    value_expr = F.col("id")
    for key, count in true_counts.items():
        is_key = (F.col("id") % 10 == -key) & (F.col("id") < 10 * count)
        value_expr = F.when(is_key, key).otherwise(value_expr)
    df = spark.range(1_000_000, numPartitions=8).select(
        value_expr.cast("string").alias("word")
    )
    frequent_rows = sketches.approx_frequent_values(df, "word").collect()
    assert {row.n_total for row in frequent_rows} == {1_000_000}
    estimates = {int(row.word): row.n_estimate for row in frequent_rows}
    assert estimates == pytest.approx({-1: 50_000, -2: 1000}, abs=250)


def test_approx_frequent_words_are_within_error_bounds(spark, sample_dir):
    exact = dict(run_sql(words.WORD_COUNT_CLEAN_SQL, sample_dir).fetchall())
    n_total = sum(exact.values())
    estimates = {
        word: n
        for word, n, _ in words.approx_frequent_words(spark, sample_dir).collect()
    }
    assert estimates.keys() >= {
        word for word, n in exact.items() if n >= n_total / 1000
    }
    assert estimates.keys() <= {
        word for word, n in exact.items() if n >= n_total / 2000
    }
    assert estimates == pytest.approx(
        {word: exact[word] for word in estimates}, abs=n_total / 2000
    )


EXACT_VOCABULARY_SIZES_SQL = f"""
WITH {WORDS_CTE} SELECT file_id, count(*), count(DISTINCT word) FROM words GROUP BY ROLLUP (file_id)"""

EXACT_AUDIENCE_SIZES_SQL = f"""
WITH {VALID_RATINGS_CTE}, {VALID_EVENTS_CTE} SELECT movie_id, count(*), count(DISTINCT user_id)
FROM (FROM used UNION ALL BY NAME FROM arrived) GROUP BY movie_id"""


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            words.approx_vocabulary_size, EXACT_VOCABULARY_SIZES_SQL, id="vocabulary"
        ),
        pytest.param(
            arrivals.approx_movie_audience, EXACT_AUDIENCE_SIZES_SQL, id="audience"
        ),
    ],
)
def test_distinct_counts_are_within_tolerance_and_row_counts_exact(
    spark, request, folder, query, statement
):
    data_dir = request.getfixturevalue(folder)
    exact = {key: counts for key, *counts in run_sql(statement, data_dir).fetchall()}
    estimates = {key: counts for key, *counts in query(spark, data_dir).collect()}
    assert estimates == {
        key: [n, pytest.approx(n_distinct, rel=0.03)]
        for key, (n, n_distinct) in exact.items()
    }


def test_distinct_counts_merge_across_partial_sketches_and_groups(spark, large_scale):
    ids_df = spark.range(600_000, numPartitions=8)
    df = ids_df.select(
        (F.col("id") % 2).alias("unit"), (F.col("id") % 100_001).alias("value")
    )
    counts = sketches.approx_distinct_counts(
        df, ["unit"], "value", with_overall=True
    ).collect()
    assert {row.unit: row.n for row in counts} == {
        0: 300_000,
        1: 300_000,
        None: 600_000,
    }
    assert [row.n_distinct for row in counts] == pytest.approx([100_001] * 3, rel=0.03)


@pytest.mark.parametrize(
    "query", [salaries.approx_box_stats, words.approx_frequent_words]
)
def test_sketch_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "values",
    [
        [2**53] * 7 + [2**53 + 1],
        [MAX_LONG - offset for offset in (0, 1, 1, 2, 3, 4, 7, 8, 30)],
        [MIN_LONG + offset for offset in (0, 8, 9, 9, 10, 11, 13, 14, 17, 18)],
        [MIN_LONG, MIN_LONG + 1, 0, MAX_LONG - 1, MAX_LONG],
        [MIN_LONG, *[MAX_LONG] * 7],
    ],
)
def test_outlier_fences_are_exact_across_int64_range(spark, values):
    def filter_inliers(q1, q3):
        return [
            v for v in values if q1 - (q3 - q1) * 3 / 2 <= v <= q3 + (q3 - q1) * 3 / 2
        ]

    df = create_values_df(spark, values)
    q1, q2, q3 = quantiles(map(Fraction, values), method="inclusive")
    inliers = filter_inliers(q1, q3)
    quartiles_and_whiskers = map(
        float, (q1, q2, q3, min(q1, *inliers), max(q3, *inliers))
    )
    expected = ("a", len(values), *quartiles_and_whiskers, len(values) - len(inliers))
    assert_rows(statistics.box_stats(df, ["unit"], "value"), [expected], 0)
    outliers = [(v, "low" if v < q1 else "high") for v in set(values) - set(inliers)]
    assert_rows(
        statistics.find_outliers(df, ["unit"], "value").select("value", "side"),
        outliers,
    )

    [box] = sketches.approx_box_stats(df, ["unit"], "value").collect()
    inliers = filter_inliers(Fraction(box.q1), Fraction(box.q3))
    assert box[-3:] == (min(inliers), max(inliers), len(values) - len(inliers))
