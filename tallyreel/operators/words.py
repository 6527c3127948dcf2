"""Tokenization and word frequencies for DataFrames with a text column ``line``.

A ``tokenizer`` is one of the functions in :mod:`tallyreel.functions.text`. Ties between words
are always broken in code point order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.functions.text import clean_words, raw_tokens
from tallyreel.operators.joins import filter_by_keys
from tallyreel.operators.ordering import (
    top_rows,
    top_rows_per_group,
    with_running_totals,
)

Tokenizer = Callable[[Column], Column]


def tokenize(
    lines: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode lines into one row per ``word``, with its 1-based ``pos`` and the ``keep`` columns."""
    tokens = lines.select(
        *keep, F.posexplode(tokenizer(F.col("line"))).alias("pos", "word")
    )
    return tokens.withColumn("pos", F.col("pos").cast("bigint") + 1)


def word_counts(
    lines: DataFrame, tokenizer: Tokenizer = clean_words, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each ``word`` in a batch or streaming DataFrame."""
    return (
        tokenize(lines, tokenizer, by).groupBy(*by, "word").agg(F.count("*").alias("n"))
    )


def exact_term_counts(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Count exact token matches for each ``term``. Terms with no matches are omitted."""
    search_words = terms.select(F.col("term").alias("word")).filter(F.col("word") != "")
    return _count_matching_tokens(tokenize(lines, raw_tokens), search_words)


def clean_term_counts(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Count matches for each word of each ``term``, ignoring case and punctuation on both sides."""
    search_words = tokenize(terms.select(F.col("term").alias("line")), clean_words)
    return _count_matching_tokens(tokenize(lines, clean_words), search_words)


def most_frequent(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_rows(counts, k, [F.desc("n"), "word"])


def least_frequent(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_rows(counts, k, ["n", "word"])


def most_and_least_frequent(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom ``k`` words by frequency, labelled by ``side``, in one shuffle."""
    top = most_frequent(counts, k).select(F.lit("top").alias("side"), "*")
    bottom = least_frequent(counts, k).select(F.lit("bottom").alias("side"), "*")
    return top.unionByName(bottom)


def rank_words_with_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of tokens at each rank."""
    measures = {"rank": F.lit(1), "covered": F.col("n")}
    ranked = with_running_totals(counts, [F.desc("n"), "word"], measures)
    share = F.col("covered") / F.col("covered_total")
    return ranked.select("word", "n", "rank", share.alias("cumulative_share"))


def top_words_per_group(lines: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per group (e.g. file), with their ``share`` of its tokens."""
    counts = word_counts(lines, by=[group_col])
    # Aggregate separately, since a window sum would put a group's whole vocabulary in one task.
    group_totals = counts.groupBy(group_col).agg(F.sum("n").alias("length"))
    top_words = top_rows_per_group(counts, [group_col], k, [F.desc("n"), "word"])
    share = F.col("n") / F.col("length")
    return top_words.join(group_totals, group_col).select(
        group_col, "rank", "word", "n", share.alias("share")
    )


def _count_matching_tokens(tokens: DataFrame, search_words: DataFrame) -> DataFrame:
    """Count matching tokens, filtering first to avoid shuffling the rest of the vocabulary."""
    matched = filter_by_keys(tokens.select("word"), search_words, "word")
    return matched.groupBy("word").agg(F.count("*").alias("n"))
