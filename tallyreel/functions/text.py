"""Raw and normalized tokenization of text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \w and \s match only ASCII, so use explicit Unicode character classes.
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_\p{IsWhite_Space}]+"
WORD_PATTERN = r"\P{IsWhite_Space}+"


def raw_tokens(line: Column) -> Column:
    """Split a line on single spaces without normalization, keeping empty tokens."""
    return F.split(line, " ")


def clean_words(line: Column) -> Column:
    """Tokenize a line into lowercase words.

    Punctuation is removed rather than treated as a delimiter, so "Well-met" becomes "wellmet".
    Unicode letters, numbers and underscores are preserved.
    """
    normalized = F.lower(F.regexp_replace(line, PUNCTUATION_PATTERN, ""))
    return F.regexp_extract_all(normalized, F.lit(WORD_PATTERN), 0)
