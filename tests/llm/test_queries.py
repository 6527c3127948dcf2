import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest

from tallyreel.llm import queries
from tallyreel.llm.tokens import pack
from tests.support import assert_matches_sql, assert_rows

TABLES = ("documents", "embeddings")


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(query, statement, id=query.__name__)
        for query, statement in [
            (queries.embedding_near_duplicates, queries.EMBEDDING_NEAR_DUPLICATES_SQL),
            (queries.exact_top_k, queries.EXACT_TOP_K_SQL),
            (queries.minhash_near_duplicates, queries.MINHASH_NEAR_DUPLICATES_SQL),
        ]
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir, TABLES)


def test_license_phrases_match_reference_sql(spark, sample_dir):
    phrases_df = queries.license_scan(spark, sample_dir).drop("labels", "score")
    assert_matches_sql(phrases_df, queries.LICENSE_PHRASES_SQL, sample_dir, TABLES)


def test_byte_bpe_round_trip_is_lossless(spark, sample_dir, texts):
    digests_df = queries.byte_bpe_round_trip(spark, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        digests_df,
        [(i, hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()],
    )


def test_token_files_cover_entire_corpus(spark, sample_dir, texts, plain_ids):
    expected, start = [], 0
    for doc_id, ids in zip(texts, map(plain_ids, texts.values())):
        expected.append((doc_id, start, len(ids), zlib.crc32(pack(ids))))
        start += len(ids)
    assert_rows(queries.seekable_token_files(spark, sample_dir), expected)


def test_packed_sequences_cover_entire_corpus(spark, sample_dir, texts, plain_ids):
    ids = {doc_id: [*plain_ids(text)[:-1], 0] for doc_id, text in texts.items()}
    sequences = queries.power_of_two_packing(spark, sample_dir).collect()
    assert sum(sequence.length for sequence in sequences) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, doc_tokens, _, offset in sequences:
        assert (length.bit_count(), doc_tokens, offset) == (1, len(ids[doc_id]), 0)
        assert checksum == zlib.crc32(pack(ids[doc_id][start : start + length]))


def test_toxicity_recall_and_precision_on_held_out_labels(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.01")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
