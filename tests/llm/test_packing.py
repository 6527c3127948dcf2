import numpy as np
import pytest

from tallyreel.llm.packing import decompose_lengths, pack_documents, write_buckets
from tallyreel.llm.tokens import pack
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, session_settings


def test_decomposes_lengths_into_powers_of_two():
    doc_indices, lengths = decompose_lengths(np.array([2600, 1, 1024, 7]), 1024)
    assert lengths.tolist() == [1024, 1024, 512, 32, 8, 1, 1024, 4, 2, 1]
    assert doc_indices.tolist() == [0, 0, 0, 0, 0, 1, 2, 3, 3, 3]


def test_assigns_each_token_to_exactly_one_sequence(
    spark, either_scale, encoder, plain_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "no id"),
        (99, "Many words. " * 5000),
    ]
    expected = []
    for doc_id, text in rows:
        ids, start = plain_ids(text), 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (length, doc_id, start, len(ids), pack(ids[start : start + length]))
            )
            start += length

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        sequences_df = pack_documents(
            with_conflicting_columns(create_documents_df(spark, rows)), encoder, 64
        )
    assert_rows(sequences_df.drop("sequence_id"), expected)
    lengths_desc = sorted((row[0] for row in expected), reverse=True)
    assert_rows(sequences_df.select("sequence_id", "length"), enumerate(lengths_desc))


def test_write_buckets_partitions_by_length(spark, tmp_path, encoder):
    write_buckets(
        pack_documents(create_documents_df(spark, [(1, "a b c d")]), encoder),
        f"{tmp_path}/out",
    )
    assert sorted(path.name for path in tmp_path.glob("out/length=*")) == [
        "length=1",
        "length=4",
    ]


def test_empty_input(spark, encoder):
    assert pack_documents(create_documents_df(spark, []), encoder).collect() == []


def test_rejects_non_power_of_two_max_length(spark, encoder):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(create_documents_df(spark, []), encoder, 1000)
