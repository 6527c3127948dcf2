"""Replace PII with realistic surrogates while preserving referential integrity.

Each entity maps to one surrogate across the corpus regardless of formatting, and surrogates are
unique within each kind. They never collide with real values in the corpus, except for given names
and dates of birth, which are swapped for other real ones. The output is deterministic for a given
key and corpus.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.llm.batches import make_batched_udf, map_rows
from tallyreel.llm.documents import text_or_empty, join_doc_results
from tallyreel.llm.entities import find_mentions
from tallyreel.llm.surrogates import (
    PERMUTED_KINDS,
    generate_surrogate,
    format_surrogate,
)
from tallyreel.operators.joins import join_lookup
from tallyreel.workspace import materialize_parquet

_ENTITY_KEY = ["kind", "value"]

# Nearly every entity gets its first candidate; the rest retry with several candidates per round.
_ATTEMPT_BATCHES = (range(1), *(range(start, start + 8) for start in range(1, 129, 8)))


def surrogate_report(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the new ``text``, ``n_replaced`` and the replaced ``kinds`` for each row.

    Texts without PII, including null or empty ones, are returned unchanged. Ids do not affect the
    result, so they may be null or duplicated, and identical texts produce identical output.
    """
    kinds = F.array_join(F.array_sort(F.array_distinct("edits.kind")), ",")
    return _with_surrogates(docs, key).select(
        F.col("doc.doc_id").cast("bigint").alias("doc_id"),
        "doc.text",
        F.zeroifnull(F.array_size("edits")).cast("bigint").alias("n_replaced"),
        F.coalesce(kinds, F.lit("")).alias("kinds"),
    )


def pseudonymize_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Return the documents with their text pseudonymized as in :func:`surrogate_report`."""
    return _with_surrogates(docs, key).select("doc.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    A candidate is rejected if it is a real value or already assigned. When entities collide on a
    candidate, it goes to the smallest value and the others retry. Keep the resulting mapping as
    secret as the key.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    pending = materialize_parquet(entities.select(*_ENTITY_KEY).distinct(), "entities")
    real_values = pending.filter(~F.col("kind").isin(*PERMUTED_KINDS)).toDF(
        "kind", "surrogate"
    )
    assigned = pending.withColumn("surrogate", F.col("value")).limit(0)
    for attempts in _ATTEMPT_BATCHES:
        reserved = real_values.unionByName(assigned.drop("value"))
        available = _generate_candidates(pending, key, attempts).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        first_candidates = available.groupBy(*_ENTITY_KEY).agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        accepted = first_candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        accepted = materialize_parquet(accepted, "surrogates")
        assigned = assigned.unionByName(accepted)
        pending = materialize_parquet(
            pending.join(accepted, _ENTITY_KEY, "left_anti"), "entities"
        )
        if pending.isEmpty():
            return assigned
    raise RuntimeError(f"No free surrogate of the kind {pending.first().kind} is left.")


def _generate_candidates(entities: DataFrame, key: bytes, attempts: range) -> DataFrame:
    def generate_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for kind, value in rows:
            for attempt in attempts:
                if (
                    surrogate := generate_surrogate(key, kind, value, attempt)
                ) != value:
                    yield kind, value, attempt, surrogate

    return map_rows(
        entities,
        generate_rows,
        "kind string, value string, attempt int, surrogate string",
    )


def _with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    def detect_mentions(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (digest, *mention)
            for digest, text in rows
            for mention in find_mentions(text)
        )

    schema = "digest binary, start bigint, end bigint, kind string, value string"
    raw_mentions = map_rows(
        docs.select(_text_digest(), text_or_empty()), detect_mentions, schema
    )
    mentions = materialize_parquet(raw_mentions.distinct(), "mentions")
    replacements = join_lookup(mentions, assign_surrogates(mentions, key), _ENTITY_KEY)
    edits = replacements.groupBy("digest").agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "kind", "surrogate"))
        ).alias("edits")
    )
    joined = join_doc_results(
        docs, materialize_parquet(edits, "edits"), digest=_text_digest()
    )
    # Only send texts that have edits to the Python UDF.
    text_to_edit = F.when(F.col("edits").isNotNull(), F.col("doc.text"))
    text = F.coalesce(
        make_batched_udf(_apply_edits, "string")(text_to_edit, "edits"), "doc.text"
    )
    return joined.withColumn("doc", F.col("doc").withField("text", text))


def _apply_edits(text: str | None, edits: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, prev_end = [], 0
    for edit in edits:
        original = text[edit["start"] : edit["end"]]
        parts += [
            text[prev_end : edit["start"]],
            format_surrogate(edit["kind"], edit["surrogate"], original),
        ]
        prev_end = edit["end"]
    return "".join([*parts, text[prev_end:]])


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
