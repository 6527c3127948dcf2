import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyreel.functions.draws import sampling_hash, fraction_to_hash_threshold
from tallyreel.functions.numeric import is_finite, floor_to_power
from tallyreel.functions.parsing import (
    parse_decimal,
    parse_integer,
    strip_carriage_return,
)
from tallyreel.functions.text import clean_words, raw_tokens
from tallyreel.sources.literals import create_literal_df
from tests import brute_force
from tests.odd_tables import CORPUS_LINES, INTEGER_LINES
from tests.support import INF, MAX_LONG, MIN_LONG, NAN, create_ratings_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_list_strategy(alphabet: str, max_size: int):
    return st.lists(st.text(alphabet, max_size=max_size), min_size=150, max_size=150)


def evaluate(spark, column_func, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_func(F.col("value"))).collect()]


@hypothesis_settings
@given(lines=text_list_strategy("aZ9_ \t \u3000\u0085\u200b'-.éÉ\u0301ßİМ山²🙂𠮷", 12))
def test_tokenization_matches_python_reference(spark, lines):
    lines = lines + CORPUS_LINES + ["ΟΔΟΣ ΟΔΟΣ, Σ ΟΔΟΣ-Α"]
    expected = [re.sub(r"[^\w\s]", "", line).lower().split() for line in lines]
    assert evaluate(spark, clean_words, lines) == expected
    assert evaluate(spark, raw_tokens, lines) == [line.split(" ") for line in lines]


@hypothesis_settings
@given(fields=text_list_strategy("0019+-. \t\re_\x01", 5))
def test_numbers_are_parsed_strictly(spark, fields):
    def expected_integer(text):
        is_valid = (
            re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
            and MIN_LONG <= int(text) <= MAX_LONG
        )
        return int(text) if is_valid else None

    def expected_decimal(text):
        return (
            float(text)
            if re.fullmatch(r"\s*[+-]?\d+(\.\d+)?\s*", text, re.ASCII)
            else None
        )

    fields = fields + INTEGER_LINES + ["NaN", "Infinity", "1d"]
    assert evaluate(spark, parse_integer, fields) == list(map(expected_integer, fields))
    assert evaluate(spark, parse_decimal, fields) == list(map(expected_decimal, fields))


def test_only_one_trailing_carriage_return_is_stripped(spark):
    stripped = evaluate(
        spark, strip_carriage_return, ["𠮷\r", "a\r\r", "\ra", "\r", ""]
    )
    assert stripped == ["𠮷", "a\r", "\ra", "", ""]


def test_floor_to_power_is_exact_at_boundaries(spark):
    powers_of_ten = evaluate(
        spark, lambda n: floor_to_power(n, 10), [1, 999, 1000, 10**18 - 1], "bigint"
    )
    powers_of_two = evaluate(
        spark, lambda n: floor_to_power(n, 2), [1, 3, 2**29, MAX_LONG], "bigint"
    )
    assert powers_of_ten == [1, 100, 1000, 10**17]
    assert powers_of_two == [1, 2, 2**29, 2**62]


def test_nan_and_infinities_are_not_finite(spark):
    finite = evaluate(spark, is_finite, [0.0, -1e308, NAN, INF, -INF, None], "double")
    assert finite == [True, True, False, False, False, None]


def test_sampling_hash_uses_md5_of_seed_and_ids(spark):
    pairs = [(0, 4127), (-3, 5), (MIN_LONG, MAX_LONG)]
    ratings_df = create_ratings_df(spark, [(*pair, 3.0) for pair in pairs])
    hashes = ratings_df.select(sampling_hash(["user_id", "movie_id"], seed=7)).collect()
    assert [int(row[0], 16) for row in hashes] == [
        brute_force.hash_user_movie(7, *pair) for pair in pairs
    ]


@pytest.mark.parametrize(
    "fraction", [0.0, 2**-32, 0.05, 0.7, 0.75, 0.8, 1 - 2**-40, 1.0]
)
def test_hex_hash_comparison_is_exact_at_threshold(spark, fraction):
    threshold = int(fraction * 2**32)
    hashes = [
        n
        for n in (0, threshold - 1, threshold, threshold + 1, 2**32 - 1)
        if 0 <= n < 2**32
    ]
    is_below = evaluate(
        spark,
        lambda hex_hash: hex_hash < fraction_to_hash_threshold(fraction),
        [f"{n:08x}" for n in hashes],
    )
    assert is_below == [n / 2**32 < fraction for n in hashes]
