"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document of 2,600 tokens becomes sequences of 1024, 1024, 512, 32 and 8. Sequences of equal length
form a bucket, from which batches are sampled with no padding and no cross-document attention.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyreel.llm.batches import map_batches
from tallyreel.llm.documents import select_id_and_text
from tallyreel.llm.tokens import (
    ID_TYPE,
    DocumentEncoder,
    bytes_and_offsets,
    to_binary_array,
)
from tallyreel.operators.joins import join_lookup
from tallyreel.workspace import materialize_parquet

_CHUNKS_PER_BATCH = 4096


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, max_length: int = 1024
) -> DataFrame:
    """Return one row per training sequence, each a chunk of a single document.

    ``sequence_id`` is contiguous from 0, ordered by bucket (longest first) and then by document
    read order. ``length`` identifies the bucket, ``start`` is the chunk's token offset within the
    document, ``doc_tokens`` is the document's token count including the end-of-document token, and
    ``ids`` holds the chunk's packed token ids.

    A null or empty text produces one sequence with only the end-of-document token. Each row is a
    separate document, even if its id is null or duplicated. Token ids are written once and never
    shuffled: assigning sequence ids only requires the counts per partition and length.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    chunks = materialize_parquet(
        _chunk_documents(select_id_and_text(docs), encoder, max_length), "sequences"
    )
    chunk_counts = chunks.groupBy("length", "task").count()
    # This unpartitioned window only processes one row per task and length.
    preceding_window = Window.orderBy(F.desc("length"), "task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_counts.select(
        "length",
        "task",
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("first"),
    )
    sequence_id = (F.col("first") + F.col("place")).alias("sequence_id")
    with_offsets = join_lookup(
        chunks, materialize_parquet(offsets, "bucket-offsets"), ["length", "task"]
    )
    return with_offsets.select(
        sequence_id, "length", "doc_id", "start", "doc_tokens", "ids"
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the output of :func:`pack_documents` as Parquet, partitioned by length."""
    sequences.write.parquet(folder, partitionBy="length")


def decompose_lengths(
    n_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, longest first within each document."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = n_tokens[:, None] // sizes
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(n_tokens.size), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(sizes, n_tokens.size), counts.ravel())


def _chunk_documents(
    texts: DataFrame, encoder: DocumentEncoder, max_length: int
) -> DataFrame:
    """Tokenize documents and split them into power-of-two chunks.

    ``place`` is a chunk's index among those of the same length in its partition (``task``).
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_length = dict.fromkeys(
            (1 << power for power in range(max_length.bit_length())), 0
        )
        for doc_ids, packed in encoder.encode(batches):
            data, offsets = bytes_and_offsets(packed)
            doc_starts = offsets // ID_TYPE.itemsize
            doc_indices, lengths = decompose_lengths(np.diff(doc_starts), max_length)
            chunk_starts = np.append(0, np.cumsum(lengths))
            positions = np.empty_like(lengths)
            for length in counts_by_length:
                [bucket] = np.nonzero(lengths == length)
                positions[bucket] = counts_by_length[length] + np.arange(bucket.size)
                counts_by_length[length] += bucket.size
            columns = {
                "doc_id": doc_ids.take(doc_indices),
                "start": chunk_starts[:-1] - doc_starts[doc_indices],
                "length": lengths,
                "doc_tokens": np.diff(doc_starts)[doc_indices],
                "place": positions,
                "ids": to_binary_array(data, chunk_starts * ID_TYPE.itemsize).cast(
                    pa.binary()
                ),
            }
            yield from pa.table(columns).to_batches(_CHUNKS_PER_BATCH)

    schema = (
        "doc_id long, start long, length long, doc_tokens long, place long, ids binary"
    )
    return map_batches(texts, chunk_batches, schema).withColumn(
        "task", F.spark_partition_id()
    )
