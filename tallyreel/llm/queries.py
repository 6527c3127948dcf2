"""Queries that run the operators on the tables in a data directory with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.llm.byte_bpe import ByteBpe, decode_token_ids, encode_documents
from tallyreel.llm.grid_join import cluster_embeddings
from tallyreel.llm.licenses import scan_licenses
from tallyreel.llm.line_dedup import line_dedup_report
from tallyreel.llm.minhash import cluster_near_duplicates
from tallyreel.llm.packing import pack_documents
from tallyreel.llm.pii import surrogate_report
from tallyreel.llm.token_files import read_token_files, write_token_files
from tallyreel.llm.tokens import DocumentEncoder, tokenizer_path
from tallyreel.llm.top_k import quantized, top_inner_products
from tallyreel.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tallyreel.sources.catalog import table_path
from tallyreel.workspace import new_scratch_path

_log = logging.getLogger(__name__)

SURROGATE_KEY_SETTING = "spark.tallyreel.surrogateSecret"
_DEMO_SURROGATE_KEY = "for trials only"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id
"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with the same label, linking pairs with cosine similarity >= 0.93."""
    return cluster_embeddings(read(spark, data_dir, "embeddings"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of their decoded bytes."""
    tokenizer = ByteBpe.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(read(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_token_ids("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def seekable_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    encoder = DocumentEncoder.from_file(tokenizer_path("byte_bpe_50k.json"), end_id=2)
    write_token_files(read(spark, data_dir, "documents"), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


EXACT_TOP_K_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = quantized(read(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return line_dedup_report(read(spark, data_dir, "documents"))


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), phrases(words, label) AS (
    VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'),
        (['general', 'public', 'license'], 'gpl')
), places AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(w)), lambda i: w[i + 1 : i + len(words)] = words)) AS start
    FROM split JOIN phrases ON list_has_all(w, words)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read(spark, data_dir, "documents"))


MINHASH_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(w) - 4, 1)),
        lambda i: array_to_string(w[i + 1 : i + 5], ' '))) AS shingle
    FROM split WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT s.doc_id, s.other
    FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
    WHERE 100 * s.n >= 75 * (a.n + b.n - s.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    return surrogate_report(read(spark, data_dir, "documents"), surrogate_key(spark))


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into sequences of 1, 2, 4, ... 1024 tokens and checksum the ids of each."""
    return training_sequences(read(spark, data_dir, "documents")).drop("ids")


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build sequences of up to 1024 tokens. Each chunk fills its sequence, so ``offset`` is 0."""
    encoder = DocumentEncoder.from_file(tokenizer_path("byte_bpe_50k.json"), end_id=0)
    offset = F.lit(0).cast("bigint").alias("offset")
    return pack_documents(docs, encoder, max_length=1024).select(
        "doc_id",
        "start",
        "length",
        _ids_crc32(),
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third for evaluation."""
    return fit_toxicity(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret for PII surrogates, falling back to a public demo key."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        _log.warning(
            "%s is not set, so surrogates can be traced back.", SURROGATE_KEY_SETTING
        )
    return (secret or _DEMO_SURROGATE_KEY).encode()


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")
