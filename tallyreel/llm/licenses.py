"""Detect license notices with an exact set-containment join in Spark SQL (after Xiao et al., 2008).

Text is split into blocks at blank lines and at line breaks that end a sentence, so line wrapping
does not split a notice. A block matches a template if it contains enough of the template's
distinct words. Words are sorted by corpus frequency, rarest first, and a candidate pair is
verified only if it passes three filters, none of which causes false negatives:

* length: the block has enough template words to reach the minimum overlap;
* prefix: their first common word is in the prefix of both;
* position: enough words follow it in both to reach the minimum overlap.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.llm.documents import select_id_and_text
from tallyreel.llm.license_notices import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tallyreel.operators.ordering import top_rows_per_group
from tallyreel.sources.literals import create_literal_df
from tallyreel.workspace import materialize_parquet

# After lowercasing A-Z, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Return the licenses detected in each row by phrase or template matching.

    ``n_words`` is the word count and ``n_base`` the number of ``phrases`` matches. ``first_word``
    and ``last_word`` are the 0-based word offsets of the first and last match. ``base_labels``
    joins the phrase labels; ``labels`` adds the best template's label for each block and family.
    ``score`` is the highest containment: 1 for a phrase match and 0 if nothing matches.

    Null text is treated as empty: no words, empty labels and null offsets. Ties between templates
    go to the longer one, then the smaller label. Rows are scanned independently, regardless of id.
    """
    features = _extract_doc_features(docs, templates, phrases, min_containment)
    order = [F.desc("containment"), F.desc("overlap"), "label"]
    matches = _match_templates(features, templates, min_containment)
    best_matches = top_rows_per_group(matches, ["row", "block", "family"], 1, order)
    template_labels = best_matches.groupBy("row").agg(
        F.collect_set("label").alias("quoted"),
        F.max("containment").alias("containment"),
    )
    phrase_labels = F.col("places.label")
    return features.join(template_labels, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(
            F.coalesce(F.concat(phrase_labels, "quoted"), phrase_labels)
        ).alias("labels"),
        F.greatest("containment", (F.size("places") > 0).cast("double")).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Find all pairs where a block contains at least ``min_containment`` of a template's words.

    Returns ``doc_id``, ``block`` and ``template`` (both 0-based), ``label`` and
    ``containment``.
    """
    matches = _match_templates(
        _extract_doc_features(docs, templates, {}, min_containment),
        templates,
        min_containment,
    )
    return matches.select("doc_id", "block", "template", "label", "containment")


def words_of(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_TO_LOWER))


def _extract_doc_features(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    phrases: Mapping[str, str],
    min_containment: float,
) -> DataFrame:
    """Extract phrase positions and each block's template words in a single pass over the text."""
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"The containment must be above 0 and at most 1, not {min_containment}."
        )
    if not all(map(words_of, [*phrases, *(template.text for template in templates)])):
        raise ValueError("Every phrase and template needs at least one word.")
    vocabulary = _build_vocabulary(templates)

    def filter_to_vocabulary(words: Column) -> Column:
        return F.array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    blocks = F.transform(
        F.split(lowercased, BLOCK_END_PATTERN),
        lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0),
    )
    tokenized = select_id_and_text(docs).select("doc_id", blocks.alias("blocks"))
    features = tokenized.withColumn("words", F.flatten("blocks")).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        _find_phrase_positions(F.col("words"), phrases).alias("places"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )
    return materialize_parquet(
        features.withColumn("row", F.monotonically_increasing_id()), "license-digests"
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty = F.array().cast("array<struct<start: bigint, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_, (F.get(words, start + i) == word for i, word in enumerate(phrase))
            )

        def with_label(start: Column) -> Column:
            return F.struct(
                start.cast("bigint").alias("start"), F.lit(label).alias("label")
            )

        matches = F.transform(
            F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at), with_label
        )
        return F.when(F.array_contains(words, max(phrase, key=len)), matches).otherwise(
            empty
        )

    return F.concat(
        empty, *(find_phrase(words_of(text), label) for text, label in phrases.items())
    )


def _match_templates(
    features: DataFrame, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    blocks = features.select(
        "row", "doc_id", F.posexplode("blocks").alias("block", "words")
    )
    # Safe to collect: at most one row per word in the template vocabulary.
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    rarest_first = sorted(
        _build_vocabulary(templates), key=lambda word: (counts.get(word, 0), word)
    )
    entries = _build_prefix_entries(templates, rarest_first, min_containment)

    has_prefix_word = F.exists(
        "words", lambda word: word.isin([entry[0] for entry in entries])
    )
    sorted_words = F.array_intersect(F.lit(rarest_first).cast("array<string>"), "words")
    candidate_blocks = blocks.filter(has_prefix_word).withColumn("words", sorted_words)
    probes = candidate_blocks.select("*", F.posexplode("words").alias("place", "word"))

    size = F.size("words")
    min_overlap = F.col("needed")
    max_overlap = F.least(
        size - F.col("place"), F.size("wanted") - F.col("wanted_place")
    )
    candidates = (
        probes.join(
            F.broadcast(_build_prefix_index(features.sparkSession, entries)), "word"
        )
        .filter(size >= min_overlap)
        .filter(F.col("place") <= size - min_overlap)
        .filter(max_overlap >= min_overlap)
    )
    # The join emits a pair once per shared prefix word; deduplicate by keeping only the first.
    common = F.array_intersect("words", "wanted")
    verified = candidates.filter(
        (F.get(common, 0) == F.col("word")) & (F.size(common) >= min_overlap)
    )
    return verified.select(
        *("row", "doc_id", "block", "template", "label", "family"),
        F.size(common).alias("overlap"),
        (F.size(common) / F.size("wanted")).alias("containment"),
    )


def _build_prefix_entries(
    templates: Sequence[LicenseTemplate],
    rarest_first: list[str],
    min_containment: float,
) -> list[tuple]:
    """Build one index entry per template prefix word. Any match must contain at least one."""
    entries = []
    for template_id, (label, family, text) in enumerate(templates):
        template_words = set(words_of(text))
        sorted_words = [word for word in rarest_first if word in template_words]
        min_overlap = math.ceil(Fraction(str(min_containment)) * len(sorted_words))
        for pos, word in enumerate(sorted_words[: len(sorted_words) - min_overlap + 1]):
            entries.append(
                (word, pos, sorted_words, min_overlap, template_id, label, family)
            )
    return entries


def _build_prefix_index(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    schema = (
        "word string, wanted_place int, wanted array<string>, needed int, "
        "template int, label string, family string"
    )
    return create_literal_df(spark, entries, schema)


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted({word for template in templates for word in words_of(template.text)})


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
