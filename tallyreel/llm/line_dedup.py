"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Lines are hashed once; counting, pairing and alignment shuffle the hashes rather than the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.functions.partitions import hash_bucket
from tallyreel.llm.batches import map_groups
from tallyreel.llm.documents import (
    doc_id,
    select_id_and_text,
    text_or_empty,
    join_doc_results,
)
from tallyreel.llm.patience import LineFingerprints, iter_common_blocks
from tallyreel.operators.joins import join_lookup
from tallyreel.workspace import materialize_parquet

_TRIM_CHARS = " \t\r"
_PROBE_DOCS_PER_TASK = 128


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds that decide which shared lines count as duplicates.

    A shared block needs at least ``min_chars`` characters across any number of lines; a line that
    reaches this on its own is long. A line or run of lines is rare if it appears in at most
    ``max_rare_holders`` documents.

    Shorter text, such as a closing brace, repeats by chance. It counts only if it is the entire
    content of both documents, or a header or footer: a frequent line that is within the first or
    last ``edge_lines`` lines of most documents containing it.
    """

    min_chars: int = 20
    max_rare_holders: int = 64
    edge_lines: int = 2


DEFAULT_LINE_DEDUP_CONFIG = LineDedupConfig()


def find_common_blocks(
    docs: DataFrame, config: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG
) -> DataFrame:
    """Find the blocks of lines that each document shares with one that has a smaller id.

    Returns ``doc_id``, ``text_hash``, ``first_line``, ``last_line``, ``source_id`` and
    ``source_line``. Lines are numbered from 0 and trimmed before comparison; blank lines are
    skipped. Blocks from different sources may overlap.

    Documents containing a rare long line or a rare run of short lines are paired and aligned with
    the earliest document containing it. A second pass does the same for frequent lines and runs
    not yet covered, including headers and footers. This finds every block of at least ``min_chars``
    characters that appears in an earlier document, regardless of its document frequency.
    """
    fingerprints = materialize_parquet(
        _build_line_fingerprints(docs, config), "line-outlines"
    )
    duplicates = materialize_parquet(
        _find_duplicate_lines(fingerprints, config), "repeated-lines"
    )
    is_rare = F.col("n_holders") <= config.max_rare_holders
    blocks = materialize_parquet(
        _align_document_pairs(duplicates.filter(is_rare), fingerprints), "common-blocks"
    )
    covered = blocks.select("outline", F.explode(_block_line_numbers()).alias("number"))
    uncovered = duplicates.filter(~is_rare).join(
        covered, ["outline", "number"], "left_anti"
    )
    return blocks.unionByName(_align_document_pairs(uncovered, fingerprints)).drop(
        "outline"
    )


def line_dedup_report(
    docs: DataFrame, config: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines_removed`` and ``source_ids`` per row.

    Null and empty texts are returned unchanged. A row with a null id is neither modified nor used
    as a source. Rows with the same id are not compared with each other, and a line repeated within
    one document is kept unless it also appears in an earlier document.
    """
    return _strip_duplicate_blocks(docs, config).select(
        "doc_id",
        "doc.text",
        F.zeroifnull(F.array_size("removed")).cast("bigint").alias("n_lines_removed"),
        F.coalesce("source_ids", F.array().cast("array<bigint>")).alias("source_ids"),
    )


def drop_common_blocks(
    docs: DataFrame, config: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG
) -> DataFrame:
    """Deduplicate text as in :func:`line_dedup_report` and drop documents that become blank."""
    rows = _strip_duplicate_blocks(docs, config)
    has_text = F.col("doc.text").rlike(f"[^{_TRIM_CHARS}\n]")
    return rows.filter(F.col("removed").isNull() | has_text).select("doc.*")


def _strip_duplicate_blocks(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    lines = find_common_blocks(docs, config).withColumn(
        "number", F.explode(_block_line_numbers())
    )
    removals = lines.groupBy("doc_id", "text_hash").agg(
        F.collect_set("number").alias("removed"),
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
    )
    rows = join_doc_results(
        docs,
        materialize_parquet(removals, "line-cuts"),
        doc_id=doc_id(),
        text_hash=F.xxhash64(text_or_empty()),
    )

    def rebuild_text(text_lines: Column) -> Column:
        retained = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained, lambda line_no: text_lines[line_no]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once, not once per retained line.
    deduplicated_text = F.transform(F.array(F.split("doc.text", "\n")), rebuild_text)[0]
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        deduplicated_text
    )
    return rows.withColumn("doc", F.col("doc").withField("text", text))


def _build_line_fingerprints(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    def fingerprint_line(line: Column, line_no: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            line_no.alias("number"),
            F.length(line).alias("length"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    lines = F.filter(
        F.transform(trimmed, fingerprint_line), lambda line: line["length"] > 0
    )
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    hashed = texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines")
    )
    fingerprints = hashed.select(
        "doc_id",
        "text_hash",
        F.col("lines.hash").alias("hashes"),
        F.col("lines.number").alias("numbers"),
        F.col("lines.length").alias("lengths"),
    )
    return fingerprints.distinct().select(
        "doc_id",
        "text_hash",
        "hashes",
        "numbers",
        F.transform("lengths", lambda length: length >= config.min_chars).alias(
            "is_long"
        ),
        _runs(config.min_chars).alias("runs"),
        F.monotonically_increasing_id().alias("outline"),
    )


def _runs(min_chars: int) -> Column:
    """Return the shortest runs reaching ``min_chars`` that start or end at each short line.

    These cover the short lines of any block of that length, regardless of the surrounding lines.
    A document with fewer characters forms a single run.
    """
    lengths = F.col("lengths")
    last_pos = F.size("lengths") - 1

    def find_run_boundary(start: Column, limit: Column) -> Column:
        def extend_run(run: Column, pos: Column) -> Column:
            extended = F.struct(
                (run["chars"] + lengths[pos]).alias("chars"), pos.alias("end")
            )
            return F.when(run["chars"] < min_chars, extended).otherwise(run)

        return F.aggregate(
            F.sequence(start, limit),
            F.struct(F.lit(0).alias("chars"), start.alias("end")),
            extend_run,
            lambda run: F.when(run["chars"] >= min_chars, run["end"]),
        )

    def find_runs_at(length: Column, pos: Column) -> Column:
        first = find_run_boundary(pos, F.greatest(pos - min_chars + 1, F.lit(0)))
        last = find_run_boundary(pos, F.least(pos + min_chars - 1, last_pos))
        candidates = F.array(F.sequence(first, pos), F.sequence(pos, last))
        return F.when(length < min_chars, F.array_compact(candidates))

    def fingerprint_run(positions: Column) -> Column:
        return F.struct(
            F.xxhash64(F.transform(positions, lambda pos: F.col("hashes")[pos])).alias(
                "hash"
            ),
            positions[0].alias("place"),
            F.transform(positions, lambda pos: F.col("numbers")[pos]).alias("numbers"),
        )

    n_chars = F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
    short_doc_run = F.when(
        n_chars.between(1, min_chars - 1), F.array(F.sequence(F.lit(0), last_pos))
    )
    runs = F.array_distinct(
        F.flatten(F.array_compact(F.transform(lengths, find_runs_at)))
    )
    return F.transform(short_doc_run.otherwise(runs), fingerprint_run)


def _find_shared_lines(fingerprints: DataFrame, edge_lines: int) -> DataFrame:
    """Return lines and runs found in multiple documents, each with its earliest document."""
    edge_hashes = F.filter(
        "hashes", lambda _, pos: F.least(pos, F.col("n_lines") - 1 - pos) < edge_lines
    )
    hashes = F.array_distinct(F.concat("hashes", "runs.hash"))
    exploded = fingerprints.withColumn("edges", edge_hashes).withColumn(
        "hash", F.explode(hashes)
    )
    hash_stats = exploded.groupBy("hash").agg(
        F.count("*").alias("n_holders"),
        F.count_if(F.array_contains("edges", F.col("hash"))).alias("n_at_edge"),
        F.min("doc_id").alias("first_id"),
        F.min_by("outline", "doc_id").alias("first_outline"),
        F.min_by("n_lines", "doc_id").alias("first_n_lines"),
    )
    return hash_stats.filter(F.col("n_holders") > 1)


def _find_duplicate_lines(
    fingerprints: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return each line that counts as a duplicate, with the earliest document it matches.

    For short lines, ``run`` holds the start position and line count of the match.
    """
    with_line_count = fingerprints.withColumn("n_lines", F.size("hashes"))
    shared = materialize_parquet(
        _find_shared_lines(with_line_count, config.edge_lines), "shared-lines"
    )
    doc_columns = ["outline", "doc_id", "n_lines"]
    exploded_line = F.posexplode(F.arrays_zip("hashes", "numbers", "is_long")).alias(
        "place", "line"
    )
    lines = with_line_count.select(*doc_columns, exploded_line).select(
        *doc_columns,
        F.col("line.hashes").alias("hash"),
        "place",
        F.array("line.numbers").alias("numbers"),
        "line.is_long",
        F.lit(False).alias("is_run"),
    )
    runs = with_line_count.select(
        *doc_columns,
        F.inline("runs"),
        F.lit(False).alias("is_long"),
        F.lit(True).alias("is_run"),
    )
    duplicates = join_lookup(lines.unionByName(runs), shared, ["hash"])
    doc_freq = F.col("n_holders")
    is_boilerplate = (doc_freq > config.max_rare_holders) & (
        2 * F.col("n_at_edge") > doc_freq
    )
    is_significant = F.col("is_long") | F.col("is_run") | is_boilerplate
    return duplicates.filter(
        is_significant & (F.col("doc_id") > F.col("first_id"))
    ).select(
        "outline",
        F.explode("numbers").alias("number"),
        F.when(~F.col("is_long"), F.array("place", F.size("numbers"))).alias("run"),
        "first_outline",
        "n_holders",
        (F.col("first_n_lines") >= F.col("n_lines")).alias("first_is_longer"),
    )


def _align_document_pairs(duplicates: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Align the document pairs in ``duplicates`` and return their common blocks.

    The shorter document (probe side) is shuffled to the longer one (build side), so a large
    document is not replicated for every pair. Build keys for frequent lines are salted in
    proportion to document frequency to reduce skew.
    """
    pairs = duplicates.groupBy("outline", "first_outline", "first_is_longer").agg(
        F.ceil(F.min("n_holders") / _PROBE_DOCS_PER_TASK).alias("n_salts"),
        F.collect_set("run").alias("runs"),
    )
    build_id = F.when(F.col("first_is_longer"), F.col("first_outline")).otherwise(
        F.col("outline")
    )
    probe_id = F.when(F.col("first_is_longer"), F.col("outline")).otherwise(
        F.col("first_outline")
    )
    salt = hash_bucket([probe_id], F.col("n_salts"))
    salted = pairs.select(build_id, salt, probe_id, "runs").toDF(
        "host", "salt", "outline", "runs"
    )
    probe_side = materialize_parquet(salted, "line-pairs")
    build_side = probe_side.select(
        "host", "salt", F.col("host").alias("outline")
    ).distinct()

    def align_group(_: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        documents = ((*row[:3], LineFingerprints(*row[3:6]), row[6]) for row in rows)
        build_doc = next(documents)
        for probe_doc in documents:
            earlier, later = sorted(
                (build_doc, probe_doc), key=lambda document: document[1]
            )
            for first, last, source_line in iter_common_blocks(
                later[3], earlier[3], probe_doc[4]
            ):
                yield *later[:3], first, last, earlier[1], source_line

    both_sides = build_side.unionByName(probe_side, allowMissingColumns=True)
    alignment_input = both_sides.join(fingerprints.drop("runs"), "outline").select(
        "host",
        "salt",
        "outline",
        "doc_id",
        "text_hash",
        "hashes",
        "numbers",
        "is_long",
        "runs",
    )
    schema = (
        "outline bigint, doc_id bigint, text_hash bigint, "
        "first_line int, last_line int, source_id bigint, source_line int"
    )
    build_side_first = [F.col("outline") != F.col("host")]
    return map_groups(
        alignment_input, ["host", "salt"], align_group, schema, build_side_first
    )


def _block_line_numbers() -> Column:
    return F.sequence("first_line", "last_line")
