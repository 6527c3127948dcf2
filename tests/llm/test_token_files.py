import io
import random
import struct
from dataclasses import replace

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.errors import AnalysisException, PythonException

from tallyreel.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from tallyreel.llm.token_files import (
    _with_arrow_scheme,
    read_token_files,
    write_token_files,
)
from tallyreel.llm.tokens import pack
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import MAX_LONG, MIN_LONG, assert_rows

TOKEN_IDS = [[1, 2, 3], [65_535] * 500, [9]]


def build_token_file_bytes() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=2, level=1)
    for doc_id, ids in enumerate(TOKEN_IDS):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def create_frame_reader(content: bytes) -> FrameReader:
    return FrameReader(io.BytesIO(content), len(content))


def test_standard_zstd_reader_decompresses_file_to_token_ids():
    stream = zstandard.ZstdDecompressor().stream_reader(
        build_token_file_bytes(), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u2").tolist() == [
        i for ids in TOKEN_IDS for i in ids
    ]


def test_seek_table_follows_zstd_seekable_format():
    content = build_token_file_bytes()
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)
    magic, table_size, compressed_size, raw_size, checksum = struct.unpack_from(
        "<5I", content, -9 - 4 * 12 - 8
    )
    assert (magic, table_size, raw_size) == (0x184D2A5E, 4 * 12 + 9, 6)
    assert (
        checksum
        == xxhash.xxh64_intdigest(zstandard.decompress(content[:compressed_size]))
        % 2**32
    )


def test_detects_corruption_and_reads_intact_frames():
    # Deliberately corrupt the first document's second token ID, then test truncated files.
    reader = create_frame_reader(
        build_token_file_bytes().replace(
            b"\x01\x00\x02\x00\x03", b"\x01\x00\x07\x00\x03", 1
        )
    )
    with pytest.raises(CorruptTokenFile, match="checksum"):
        reader.ids(0)
    assert [reader.ids(frame).tolist() for frame in (2, 1)] == [
        TOKEN_IDS[2],
        TOKEN_IDS[1],
    ]
    for truncated in (build_token_file_bytes()[:-1], build_token_file_bytes()[1:], b""):
        with pytest.raises(CorruptTokenFile):
            create_frame_reader(truncated)


def test_multi_file_round_trip_orders_by_doc_id(
    spark, large_scale, tmp_path, encoder, plain_ids
):
    rng = random.Random(6)
    rows = [
        (None, "no id"),
        (MIN_LONG, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "b"),
        (20, "b"),
    ]
    rows += [
        (doc_id, " ".join(generate_random_words(rng, 40))) for doc_id in range(30, 90)
    ]
    rows.append((MAX_LONG, " ".join(generate_random_words(rng, 30_000))))
    expected, start = [], 0
    for doc_id, text in rows:
        ids = plain_ids(text)
        expected.append((doc_id, start, len(ids), pack(ids)))
        start += len(ids)

    output_dir = tmp_path / "token files"
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rng.sample(rows, len(rows)))
    )
    write_token_files(docs_df, str(output_dir), encoder, file_tokens=1000)
    assert len(list(output_dir.glob("*.zst"))) > 8
    (output_dir / "00000000-000000-left-by-a-lost-task.zst").write_bytes(b"half a file")
    assert_rows(read_token_files(spark, str(output_dir)), expected)
    subset_df = read_token_files(spark, str(output_dir), [20, 20, 77, 25, None])
    assert_rows(subset_df, [row for row in expected if row[0] in (20, 77)])
    assert read_token_files(spark, str(output_dir), []).collect() == []


def test_decompresses_only_requested_frames(spark, tmp_path, encoder, plain_ids):
    wide_id_encoder = replace(encoder, end_id=70_000)
    write_token_files(
        create_documents_df(spark, [(1, "one"), (2, "two")]),
        str(tmp_path),
        wide_id_encoder,
    )
    [file] = tmp_path.glob("*.zst")
    # Deliberately corrupt the first document's frame.
    file.write_bytes(b"junk" + file.read_bytes()[4:])
    expected_row = (2, 2, 2, pack([plain_ids("two")[0], 70_000]))
    assert_rows(read_token_files(spark, str(tmp_path), [2]), [expected_row])
    with pytest.raises(PythonException, match="CorruptTokenFile"):
        read_token_files(spark, str(tmp_path)).collect()


def test_accepts_empty_input_and_rejects_overwrite(spark, tmp_path, encoder):
    write_token_files(create_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(create_documents_df(spark, []), str(tmp_path), encoder)


def test_converts_object_store_uri_to_arrow_scheme():
    assert _with_arrow_scheme("s3a://example/s3a:tokens") == "s3://example/s3a:tokens"
    assert (
        _with_arrow_scheme("hdfs://example:8020/tokens") == "hdfs://example:8020/tokens"
    )
