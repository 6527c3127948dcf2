import numpy as np
import pyarrow as pa
import pytest

from tallyreel.recommender import ranking, scoring
from tallyreel.sources.literals import create_literal_df
from tests import brute_force
from tests.support import MAX_LONG, MIN_LONG, assert_rows


def create_vectors_df(spark, side, vectors):
    rows = [(key, list(vector)) for key, vector in vectors.items()]
    return create_literal_df(spark, rows, f"{side}_id bigint, factors array<float>")


def create_pairs_df(spark, pairs):
    return create_literal_df(spark, pairs, "user_id bigint, movie_id bigint")


@pytest.fixture(scope="module")
def vectors():
    """Return user and movie vectors of small integers, so scores are exact and ties are common."""
    rng = np.random.default_rng(3)
    users = {
        key: rng.integers(-2, 3, 3).astype(float) for key in [*range(25), MIN_LONG]
    }
    movies = {
        key: rng.integers(-3, 4, 3).astype(float)
        for key in [MAX_LONG, *range(40, 0, -1)]
    }
    return users | {99: np.zeros(3)}, movies


def test_recommend_matches_brute_force(spark, vectors, either_scale):
    users, movies = vectors
    recommendations_df = ranking.recommend(
        create_vectors_df(spark, "user", users),
        create_vectors_df(spark, "movie", movies),
    )
    assert_rows(recommendations_df, brute_force.recommend(users, movies, 5))


def test_recommend_excludes_seen_movies_even_if_fewer_than_k_remain(
    spark, vectors, either_scale
):
    users, movies = vectors
    seen = [(0, movie) for movie in movies] + [(1, movie) for movie in list(movies)[2:]]
    seen += [(user, movie) for user in range(2, 20) for movie in range(1, 41, user)] * 2
    seen += [(2, 12345), (12345, 2), (None, 3), (3, None)]
    recommendations_df = ranking.recommend(
        create_vectors_df(spark, "user", users),
        create_vectors_df(spark, "movie", movies),
        k=8,
        seen=create_pairs_df(spark, seen),
    )
    assert_rows(recommendations_df, brute_force.recommend(users, movies, 8, seen))


@pytest.mark.parametrize("spread", [1, 30])
def test_recommend_handles_large_inputs_with_many_or_few_ties(spark, spread):
    rng = np.random.default_rng(4)
    users = dict(enumerate(rng.integers(-2, 3, (2600, 3)).astype(float)))
    movies = dict(enumerate(rng.integers(-spread, spread + 1, (700, 3)).astype(float)))
    seen = list(map(tuple, rng.integers(0, [2600, 700], (100_000, 2)).tolist()))
    recommendations_df = ranking.recommend(
        create_vectors_df(spark, "user", users),
        create_vectors_df(spark, "movie", movies),
        seen=create_pairs_df(spark, seen),
    )
    assert_rows(recommendations_df, brute_force.recommend(users, movies, 5, seen))


def test_recommend_returns_empty_without_users_or_movies(spark, vectors, either_scale):
    users_df, movies_df = (
        create_vectors_df(spark, *args) for args in zip(("user", "movie"), vectors)
    )
    assert ranking.recommend(users_df.limit(0), movies_df).isEmpty()
    assert ranking.recommend(users_df, movies_df.limit(0)).isEmpty()


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="At least one"):
        ranking.recommend(
            create_vectors_df(spark, "user", {}),
            create_vectors_df(spark, "movie", {}),
            k=0,
        )


def test_recommend_prunes_shards_that_cannot_enter_top_k(
    spark, large_scale, monkeypatch
):
    users = {key: np.ones(1) for key in range(10)}
    movies = {key: np.array([float(key)]) for key in range(1, 101)}
    request_counts = []
    original_score_tiles = ranking._score_tiles

    def spy_score_tiles(requests_df, *args):
        request_counts.append(requests_df.count())
        return original_score_tiles(requests_df, *args)

    monkeypatch.setattr(ranking, "_score_tiles", spy_score_tiles)
    recommendations_df = ranking.recommend(
        create_vectors_df(spark, "user", users),
        create_vectors_df(spark, "movie", movies),
    )
    assert_rows(recommendations_df, brute_force.recommend(users, movies, 5))
    assert request_counts == [len(users), 0]


def test_unpruned_users_are_scored_in_one_batch_per_movie_chunk(monkeypatch):
    user_factors = [[-1.0 if user % 100 == 0 else 1.0] for user in range(2000)]
    users = pa.table(
        {"user_id": range(2000), "factors": user_factors, "seen": [[1]] * 2000}
    )
    movies = pa.table(
        {"movie_id": range(2048), "factors": [[float(m)] for m in range(2048)]}
    )
    batch_sizes = []
    original_highest = scoring._highest

    def spy_highest(scores, k):
        batch_sizes.append(len(scores))
        return original_highest(scores, k)

    monkeypatch.setattr(scoring, "_highest", spy_highest)
    top_movie_ids = (
        scoring.top_k_unseen_movies(users, movies, 2)["movie_id"]
        .to_numpy()
        .reshape(-1, 2)
    )
    assert top_movie_ids.tolist() == [
        [0, 2] if factor < 0 else [2047, 2046] for (factor,) in user_factors
    ]
    assert batch_sizes[-3:] == [20, 20, 20]
