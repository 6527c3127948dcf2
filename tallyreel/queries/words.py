"""Tokenization, word frequency and vocabulary queries for the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyreel.functions.text import clean_words, raw_tokens
from tallyreel.operators import sketches, words
from tallyreel.queries.sql_parts import WORD_COUNTS_CTES, WORDS_CTE, tokenize_sql
from tallyreel.sources.catalog import read_table


def tokenize_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus on single spaces, without normalization."""
    return words.tokenize(_read_corpus(spark, data_dir), raw_tokens, keep=["line_id"])


TOKENIZE_RAW_SQL = """
SELECT line_id, generate_subscripts(tokens, 1)::BIGINT AS pos, unnest(tokens) AS word
FROM (SELECT line_id, string_split(line, ' ') AS tokens FROM corpus_lines)
"""


def tokenize_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into lowercase words without punctuation."""
    return words.tokenize(_read_corpus(spark, data_dir), clean_words, keep=["line_id"])


TOKENIZE_CLEAN_SQL = f"""
SELECT line_id, generate_subscripts(tokens, 1)::BIGINT AS pos, unnest(tokens) AS word
FROM (SELECT line_id, {tokenize_sql("line")} AS tokens FROM corpus_lines)
"""


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each space-separated token, preserving case and punctuation."""
    return words.word_counts(_read_corpus(spark, data_dir), raw_tokens)


WORD_COUNT_RAW_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines) GROUP BY word
"""


def word_count_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word, ignoring case and punctuation."""
    return words.word_counts(_read_corpus(spark, data_dir))


WORD_COUNT_CLEAN_SQL = f"WITH {WORD_COUNTS_CTES} SELECT * FROM counts"


def term_counts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus occurrences of each word in the search terms, ignoring case and punctuation."""
    terms_df = read_table(spark, data_dir, "search_terms")
    return words.clean_term_counts(_read_corpus(spark, data_dir), terms_df)


TERM_COUNTS_CLEAN_SQL = f"""
WITH {WORD_COUNTS_CTES}
SELECT * FROM counts WHERE word IN (SELECT unnest({tokenize_sql("term")}) FROM search_terms)
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words."""
    return words.most_frequent(word_count_clean(spark, data_dir))


TOP_WORDS_SQL = f"""
WITH {WORD_COUNTS_CTES}
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, * FROM counts QUALIFY rank <= 10
"""


def bottom_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten least frequent words."""
    return words.least_frequent(word_count_clean(spark, data_dir))


BOTTOM_WORDS_SQL = f"""
WITH {WORD_COUNTS_CTES}
SELECT row_number() OVER (ORDER BY n, word) AS rank, * FROM counts QUALIFY rank <= 10
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative share of the corpus."""
    return words.rank_words_with_coverage(word_count_clean(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""
WITH {WORD_COUNTS_CTES}
SELECT *, row_number() OVER by_count AS rank,
       sum(n) OVER by_count / sum(n) OVER () AS cumulative_share
FROM counts WINDOW by_count AS (ORDER BY n DESC, word)
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return words.top_words_per_group(_read_corpus(spark, data_dir), "file_id")


TOP_WORDS_PER_FILE_SQL = f"""
WITH {WORDS_CTE}, counts AS (SELECT file_id, word, count(*) AS n FROM words GROUP BY ALL)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, word) AS rank, word, n,
       n / sum(n) OVER (PARTITION BY file_id) AS share
FROM counts QUALIFY rank <= 10
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate frequent words at 0.1% support, without computing a full word count."""
    tokens_df = words.tokenize(_read_corpus(spark, data_dir), clean_words)
    return sketches.approx_frequent_values(tokens_df, "word")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per file and for the whole corpus (null ``file_id``)."""
    tokens_df = words.tokenize(
        _read_corpus(spark, data_dir), clean_words, keep=["file_id"]
    )
    vocab_sizes_df = sketches.approx_distinct_counts(
        tokens_df, ["file_id"], "word", with_overall=True
    )
    return vocab_sizes_df.withColumnRenamed("n", "n_words")


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")
