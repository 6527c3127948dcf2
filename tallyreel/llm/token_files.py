"""Read and write a corpus as token id files with random access to individual documents.

Tasks write :mod:`tallyreel.llm.seekable` files in parallel, using names unique to each task
attempt. Spark commits the Parquet table ``manifest`` to the same folder last, and only the files
it lists belong to the corpus. Failed or duplicate task attempts therefore cannot corrupt it.
"""

import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyreel.limits import MEBIBYTE, max_tasks
from tallyreel.llm.batches import map_batches, map_groups, map_rows
from tallyreel.llm.documents import select_id_and_text
from tallyreel.llm.seekable import FrameReader, FrameWriter
from tallyreel.llm.tokens import ID_TYPE, DocumentEncoder, bytes_and_offsets
from tallyreel.operators.joins import filter_by_keys
from tallyreel.sources.literals import create_key_df
from tallyreel.workspace import get_file_system

_FILE_SCHEMA = (
    "file string, n_documents long, n_tokens long, first_id long, last_id long"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Limits the size of the seek table, which the writer holds in memory.
_MAX_FILE_DOCUMENTS = 250_000

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    file_tokens: int = 256 * MEBIBYTE,
    compression_level: int = 1,
) -> None:
    """Tokenize all documents and write them to ``folder`` in ascending id order.

    The folder must be on shared storage and must not already contain a corpus. Files are compressed
    with Zstandard at ``compression_level`` and roll over once they reach ``file_tokens`` tokens.
    Null text is treated as empty and produces only the end-of-document token. Null ids sort first.
    Rows with duplicate ids are all written, ordered by a hash of their text.
    """
    location = _resolve_uri(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(location)
        documents = _iter_encoded_documents(encoder, batches)
        for file_index, first_document in enumerate(documents):
            name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.zst"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}", None, MEBIBYTE) as stream:
                writer = FrameWriter(
                    stream, 2 if encoder.max_id < 2**16 else 4, compression_level
                )
                for document in chain([first_document], documents):
                    writer.add(*document)
                    if (
                        writer.n_tokens >= file_tokens
                        or len(writer.doc_ids) >= _MAX_FILE_DOCUMENTS
                    ):
                        break
                writer.finish()
            yield _build_manifest_row(name, writer)

    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    start = F.zeroifnull(F.sum("n_tokens").over(preceding_files))
    manifest = map_batches(sorted_docs, write_partition, _FILE_SCHEMA).withColumn(
        "start", start
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | Sequence[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens``, packed ``ids``.

    If ``doc_ids`` is given, as a list or a DataFrame with a ``doc_id`` column, only the matching
    frames are fetched and decompressed. Null, duplicate and unknown ids are ignored. A corrupt
    frame fails the job.
    """
    location = _resolve_uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        keys_df = (
            doc_ids
            if isinstance(doc_ids, DataFrame)
            else create_key_df(spark, doc_ids, "doc_id")
        )
        return _read_documents_by_id(manifest, location, keys_df)

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, start in rows:
            with _open_frame_reader(location, name, read_ahead=4 * MEBIBYTE) as reader:
                yield from _iter_documents(reader, start, range(len(reader.doc_ids)))

    return map_rows(_repartition_manifest(manifest), read_partition, _DOCUMENT_SCHEMA)


def _read_documents_by_id(
    manifest: DataFrame, location: str, keys_df: DataFrame
) -> DataFrame:
    def list_frames(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, start in rows:
            with _open_frame_reader(location, name) as reader:
                yield from (
                    (name, start, *entry) for entry in enumerate(reader.doc_ids)
                )

    def read_frames(group_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        name, start = group_key
        with _open_frame_reader(location, name) as reader:
            yield from _iter_documents(reader, start, (frame for frame, _ in rows))

    min_id, max_id = keys_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    pruned_manifest = manifest.filter(
        (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
    )
    schema = "file string, start bigint, frame int, doc_id bigint"
    frames = filter_by_keys(
        map_rows(_repartition_manifest(pruned_manifest), list_frames, schema),
        keys_df,
        "doc_id",
    )
    return map_groups(
        frames, ["file", "start"], read_frames, _DOCUMENT_SCHEMA, ["frame"]
    )


def _iter_encoded_documents(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for doc_ids, packed in encoder.encode(batches):
        data, offsets = bytes_and_offsets(packed)
        for doc_id, (start, end) in zip(doc_ids.to_pylist(), pairwise(offsets)):
            yield doc_id, data[start:end].view(ID_TYPE)


def _build_manifest_row(name: str, writer: FrameWriter) -> pa.RecordBatch:
    non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [None]
    stats = {
        "n_documents": len(writer.doc_ids),
        "n_tokens": writer.n_tokens,
        "first_id": non_null_ids[0],
        "last_id": non_null_ids[-1],
    }
    columns = {column: pa.array([value], pa.int64()) for column, value in stats.items()}
    return pa.record_batch({"file": [name], **columns})


def _iter_documents(
    reader: FrameReader, file_start: int, frames: Iterable[int]
) -> Iterator[tuple]:
    for frame in frames:
        ids = reader.ids(frame)
        yield reader.doc_ids[frame], file_start + reader.starts[
            frame
        ], ids.size, ids.tobytes()


def _repartition_manifest(manifest: DataFrame) -> DataFrame:
    return manifest.select("file", "start").repartition(
        max_tasks(manifest.sparkSession)
    )


@contextmanager
def _open_frame_reader(
    location: str, name: str, read_ahead: int = io.DEFAULT_BUFFER_SIZE
) -> Iterator[FrameReader]:
    fs, root = FileSystem.from_uri(location)
    with fs.open_input_file(f"{root}/{name}") as file:
        yield FrameReader(io.BufferedReader(file, read_ahead), file.size())


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI so that Arrow on the executors and Spark use the same path."""
    _, path = get_file_system(spark, folder)
    return _with_arrow_scheme(path.toUri().toASCIIString())


def _with_arrow_scheme(uri: str) -> str:
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
