"""Test the rating and word operators against hand-computed values."""

import math

import pytest

from tallyreel.functions.text import raw_tokens
from tallyreel.operators import ratings, words
from tallyreel.sources.literals import create_literal_df
from tests.support import NAN, assert_rows, create_ratings_df

# User 0 is the shared guest account, with an exact duplicate and a re-rated movie. Users 1 and 2 tie
# on rating count, movies 10 and 20 tie on mean rating (3), and only user 3 has rated movie 30.
RATINGS = [
    *[(0, 10, 2.0), (0, 10, 2.0), (0, 20, 1.0), (0, 20, 5.0)],
    *[(1, 10, 5.0), (1, 20, 4.0), (2, 10, 3.0), (2, 20, 2.0), (3, 30, 4.5)],
    *[(None, 10, 5.0), (4, 40, NAN), (1, None, 1.0)],
]
LINES = [
    (1, "The cat, the HAT."),
    (1, "the  cat"),
    (2, "Well-met; a hat"),
    (2, ""),
    (3, "?!"),
]


@pytest.fixture(scope="module")
def rated(spark):
    return create_ratings_df(spark, RATINGS)


@pytest.fixture(scope="module")
def lines(spark):
    return create_literal_df(spark, LINES, "file_id bigint, line string")


def test_top_movies_and_users_break_ties_by_lowest_id(rated):
    movie_stats_df, user_stats_df = (
        ratings.rating_stats(rated, key) for key in ("movie_id", "user_id")
    )
    assert_rows(
        ratings.best_rated(movie_stats_df, 2), [(1, 30, 4.5, 1), (2, 10, 3.0, 4)]
    )
    assert_rows(
        ratings.most_active_users(user_stats_df, 2), [(1, 0, 2.5, 4), (2, 1, 4.5, 2)]
    )


def test_rating_series_includes_movies_without_valid_ratings(rated):
    expected = [(10, 1, 3.0, 4), (20, 2, 3.0, 4), (30, 3, 4.5, 1), (40, 4, None, 0)]
    assert_rows(ratings.rating_series(rated, "movie_id"), expected)


def test_per_user_lists_count_duplicate_ratings_but_deduplicate_movie_ids(rated):
    expected = [(0, 4, [10, 20]), (1, 2, [10, 20]), (2, 2, [10, 20]), (3, 1, [30])]
    assert_rows(ratings.movie_ids_per_user(rated), expected)
    guest_df = ratings.top_ratings_per_user(rated, 3).filter("user_id = 0")
    assert_rows(guest_df, [(0, 1, 20, 5.0), (0, 2, 10, 2.0), (0, 3, 10, 2.0)])


def test_rating_distribution_and_engagement_bands(rated):
    counts = {1.0: 1, 2.0: 3, 3.0: 1, 4.0: 1, 4.5: 1, 5.0: 2}
    assert_rows(
        ratings.rating_distribution(rated), [(r, n, n / 9) for r, n in counts.items()]
    )
    bands = [(1, 1, 1, 1 / 9, 4.5), (2, 2, 4, 4 / 9, 3.5), (4, 1, 4, 4 / 9, 2.5)]
    assert_rows(ratings.engagement_bands(rated), bands)


def test_matrix_profile(rated):
    stddev = math.sqrt((108.25 - 28.5**2 / 9) / 8)
    assert_rows(
        ratings.matrix_profile(rated),
        [(12, 9, 4, 3, 7, 2, 1, 7 / 12, 28.5 / 9, stddev)],
    )


def test_influence_of_most_active_users(rated):
    expected = [
        (1, 0, 4, 4 / 9, 4 / 9, 2.5, 28.5 / 9),
        (2, 1, 2, 2 / 9, 6 / 9, 4.5, 28.5 / 9),
    ]
    assert_rows(ratings.user_influence(rated, k=2), expected)
    assert_rows(
        ratings.top_user_effect(rated, k=2),
        [(10, 4, 3, 3.0, 3.0), (20, 4, 3, 3.0, 2.0)],
    )
    single_rater_df = ratings.top_user_effect(rated, k=4).filter("movie_id = 30")
    assert_rows(single_rater_df, [(30, 1, 1, 4.5, None)])


def test_user_rating_bias_excludes_own_ratings_from_peer_mean(rated, either_scale):
    expected = [
        (0, 4, 2.5, math.sqrt(3), 4, (4 + 4 + 3 + 3) / 4),
        (1, 2, 4.5, math.sqrt(0.5), 2, (7 / 3 + 8 / 3) / 2),
        (2, 2, 2.5, math.sqrt(0.5), 2, (9 / 3 + 10 / 3) / 2),
        (3, 1, 4.5, None, 0, None),
    ]
    assert_rows(ratings.user_rating_bias(rated), expected)


def test_word_counts_for_clean_words_and_raw_tokens(lines):
    counts = [("the", 3), ("cat", 2), ("hat", 2), ("a", 1), ("wellmet", 1)]
    assert_rows(words.word_counts(lines), counts)
    tokens = ["The", "cat,", "HAT.", "cat", "Well-met;", "a", "hat", "?!"]
    counts = [("the", 2), ("", 2), *((token, 1) for token in tokens)]
    assert_rows(words.word_counts(lines, raw_tokens), counts)


def test_exact_and_clean_term_counts(spark, lines):
    terms_df = create_literal_df(
        spark, [("the",), ("the",), ("Cat!",), ("",), (None,)], "term string"
    )
    assert_rows(words.exact_term_counts(lines, terms_df), [("the", 2)])
    assert_rows(words.clean_term_counts(lines, terms_df), [("the", 3), ("cat", 2)])


def test_word_ranks_break_ties_by_code_point(lines):
    counts_df = words.word_counts(lines)
    extremes = [("top", 1, "the", 3), ("top", 2, "cat", 2)]
    extremes += [("bottom", 1, "a", 1), ("bottom", 2, "wellmet", 1)]
    assert_rows(words.most_and_least_frequent(counts_df, k=2), extremes)
    cumulative_counts = [
        ("the", 1, 3),
        ("cat", 2, 5),
        ("hat", 3, 7),
        ("a", 4, 8),
        ("wellmet", 5, 9),
    ]
    assert_rows(
        words.rank_words_with_coverage(counts_df).drop("n"),
        [(*row[:2], row[2] / 9) for row in cumulative_counts],
    )
    per_file = [(1, 1, "the", 3, 3 / 6), (1, 2, "cat", 2, 2 / 6)]
    per_file += [(2, 1, "a", 1, 1 / 3), (2, 2, "hat", 1, 1 / 3)]
    assert_rows(words.top_words_per_group(lines, "file_id", k=2), per_file)
