from collections import Counter
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyreel import limits
from tallyreel.recommender import als
from tallyreel.recommender.blocks import rating_blocks
from tallyreel.recommender.kernels import random_unit_vectors
from tallyreel.recommender.model import FactorModel
from tallyreel.recommender.settings import DEFAULT_GRID, AlsSettings
from tallyreel.recommender.steps import EQUATION_SCHEMA, Steps, unpack_block
from tallyreel.sources.catalog import read_table
from tests import brute_force
from tests.odd_tables import GUEST, edge_case_ratings
from tests.support import (
    LARGE_SCALE_SETTINGS,
    NAN,
    assert_rows,
    create_ratings_df,
    session_settings,
)

SETTINGS = AlsSettings(rank=4, max_iter=3)
ROWS = edge_case_ratings()
VALID_RATINGS = brute_force.filter_valid_ratings(ROWS)

LAYOUTS = {
    "whole_users": {},
    "merged_repeats": {limits.BLOCK_ROWS.setting: "400"},
    "split_users": {limits.BLOCK_ROWS.setting: "60"},
    "routed_vectors": {limits.BROADCAST_BYTES.setting: "0"},
    "all_at_once": LARGE_SCALE_SETTINGS,
}


@pytest.fixture(params=LAYOUTS)
def any_layout(spark, request):
    with session_settings(spark, LAYOUTS[request.param]):
        yield


@pytest.fixture(scope="module")
def model(spark):
    return als.fit(create_ratings_df(spark, ROWS), SETTINGS)


def expected_vector_rows(vectors, ids):
    counts = Counter(ids)
    return [(key, counts[key], list(vector)) for key, vector in vectors.items()]


def test_fit_matches_brute_force(spark, any_layout):
    fitted = als.fit(create_ratings_df(spark, ROWS), SETTINGS)
    users, movies = brute_force.fit(VALID_RATINGS, SETTINGS)
    assert_rows(
        fitted.users,
        expected_vector_rows(users, (row[0] for row in VALID_RATINGS)),
        1e-5,
    )
    assert_rows(
        fitted.movies,
        expected_vector_rows(movies, (row[1] for row in VALID_RATINGS)),
        1e-5,
    )


def test_fold_in_uses_fixed_movie_factors_and_ignores_unknown_movies(
    spark, model, any_layout
):
    _, movies = brute_force.fit(VALID_RATINGS, SETTINGS)
    valid_rows = [(-1, 100, 5.0), (-1, 100, 2.0), (-1, 101, 1.0), (-2, 102, 4.0)]
    valid_rows += [(-3, movie, 2.5) for movie in movies] * 3
    ignored_rows = [(-1, 555, 3.0), (-3, 555, 3.0), (-4, 555, 3.0), (-5, 100, NAN)]
    user_factors_df = als.fold_in(
        model, create_ratings_df(spark, valid_rows + ignored_rows)
    )
    expected = brute_force.solve_vectors(valid_rows, movies, SETTINGS.reg_param)
    assert_rows(
        user_factors_df,
        expected_vector_rows(expected, (row[0] for row in valid_rows)),
        1e-4,
    )


def test_predict_returns_dot_product_and_drops_only_unknown_ids(
    spark, model, either_scale
):
    rows = [
        *VALID_RATINGS,
        (12345, 100, 3.0),
        (1, 12345, 3.0),
        (None, 100, 3.0),
        (1, None, 3.0),
    ]
    expected = brute_force.predict(*brute_force.fit(VALID_RATINGS, SETTINGS), rows)
    assert_rows(model.predict(create_ratings_df(spark, rows)), expected, 1e-5)


def test_save_and_load_preserve_settings_and_vectors(spark, model, tmp_path):
    model.save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert loaded.settings == SETTINGS
    assert_rows(loaded.vectors, model.vectors.collect(), 0)


def test_fit_without_valid_ratings_returns_empty_model(spark, tmp_path):
    als.fit(create_ratings_df(spark, [(1, None, 3.0)]), SETTINGS).save(str(tmp_path))
    empty_model = FactorModel.load(spark, str(tmp_path))
    assert empty_model.vectors.isEmpty()
    assert empty_model.recommend().isEmpty()
    assert als.fold_in(empty_model, create_ratings_df(spark, VALID_RATINGS)).isEmpty()


def test_block_size_is_bounded_with_hot_keys_and_duplicate_rows(spark):
    ids_df = spark.range(20_000)
    ratings_df = (
        ids_df.select(F.lit(GUEST).alias("user_id"), F.col("id").alias("movie_id"))
        .union(ids_df.select("id", F.lit(1)))
        .union(ids_df.select(F.lit(-1), F.lit(2)))
        .withColumn("rating", F.lit(3.0))
    )
    with (
        session_settings(spark, {limits.BLOCK_ROWS.setting: "2000"}),
        rating_blocks(ratings_df, Steps((als.variant_of(SETTINGS),))) as blocks,
    ):
        table = blocks.rows.toArrow()
    unpacked_blocks = [unpack_block(table.slice(i, 1)) for i in range(len(table))]
    assert sum(block.weight.sum() for block in unpacked_blocks) == 60_000
    assert max(len(block.weight) for block in unpacked_blocks) <= 2 * 2000


@pytest.mark.parametrize("n_movies", [100, 60_000])
def test_shuffle_payload_is_smaller_of_equations_and_ratings(spark, n_movies):
    steps = Steps(tuple(dict.fromkeys(map(als.variant_of, DEFAULT_GRID))))
    columns = ("id div 10 AS user_id", f"id % {n_movies} AS movie_id", "3d AS rating")
    with rating_blocks(spark.range(60_000).selectExpr(*columns), steps) as blocks:
        equations_df = blocks.apply(steps.first_movie_equations, EQUATION_SCHEMA)
        (n_bytes,) = equations_df.agg(F.sum(F.length("equations"))).first()
    assert blocks.n_blocks == 1
    assert n_bytes == 8 * min(
        n_movies * sum(steps.equation_widths), 60_000 * steps.example_width
    )


def test_fit_and_recommend_clean_up_broadcast_files(spark):
    temp_dir = Path(spark.sparkContext._temp_dir)
    files_before = set(temp_dir.iterdir())
    assert als.fit(create_ratings_df(spark, ROWS), SETTINGS).recommend().collect()
    assert set(temp_dir.iterdir()) <= files_before


@pytest.mark.parametrize("layout", ["whole_users", "routed_vectors"])
def test_training_recovers_from_cache_eviction(spark, model, layout):
    steps = Steps((als.variant_of(SETTINGS),))
    with (
        session_settings(spark, LAYOUTS[layout]),
        rating_blocks(create_ratings_df(spark, ROWS), steps) as blocks,
    ):
        trainer = als.AlsTrainer(blocks, steps)
        for shared_vectors in islice(trainer.iterations(), SETTINGS.max_iter):
            spark.catalog.clearCache()
        assert_rows(trainer.all_vectors(shared_vectors), model.vectors.collect(), 1e-6)


def test_routing_vectors_does_not_reshuffle_cached_blocks(spark):
    steps = Steps((als.variant_of(SETTINGS),))
    with (
        session_settings(spark, LAYOUTS["routed_vectors"] | LAYOUTS["merged_repeats"]),
        rating_blocks(create_ratings_df(spark, ROWS), steps) as blocks,
    ):
        errors_df = als.AlsTrainer(blocks, steps).errors(stops=[1, 2, 3])
        leaves = errors_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        plan = errors_df._jdf.queryExecution().executedPlan().toString()
    node_counts = Counter(leaves.apply(i).nodeName() for i in range(leaves.size()))
    assert node_counts["InMemoryRelation"] == 3
    assert "ENSURE_REQUIREMENTS" not in plan


def test_initial_vectors_are_uniform_and_depend_only_on_id_and_seed():
    ids = np.arange(-5000, 5000)
    vectors = random_unit_vectors(ids, 4, seed=1)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    assert vectors.mean(axis=0) == pytest.approx(0, abs=0.02)
    assert np.cov(vectors.T) == pytest.approx(np.eye(4) / 4, abs=0.02)
    assert random_unit_vectors(ids[::-7], 4, seed=1) == pytest.approx(vectors[::-7])
    assert np.mean(random_unit_vectors(ids, 4, seed=2) * vectors) == pytest.approx(
        0, abs=0.01
    )


@pytest.mark.parametrize("wrong", [{"rank": 0}, {"max_iter": 0}, {"reg_param": 0.0}])
def test_settings_must_be_positive(wrong):
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(**wrong)
