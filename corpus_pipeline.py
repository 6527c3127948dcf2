"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null and empty texts pass every filter and produce a
sequence containing only the end-of-text token ID. Rows with a null ID are never treated as
duplicates, and near-duplicate removal keeps one row per repeated ID.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.llm.line_dedup import drop_common_blocks
from tallyreel.llm.minhash import drop_near_duplicates
from tallyreel.llm.pii import pseudonymize_pii
from tallyreel.llm.queries import (
    read,
    surrogate_key,
    toxicity_model,
    training_sequences,
)
from tallyreel.llm.toxicity import drop_toxic
from tallyreel.session import build_session
from tallyreel.sources.stored import VersionedTable
from tallyreel.workspace import new_scratch_path


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks seen in an earlier document and drop documents left with no content."""
    return _refresh_n_chars(drop_common_blocks(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII by replacing names, addresses, numbers and secrets with surrogates."""
    return _refresh_n_chars(pseudonymize_pii(docs, surrogate_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' tokens into sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", disguise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    Results are written to ``output``, which defaults to a new shared scratch directory. Rerunning
    with the same ``output`` resumes an interrupted run after its last completed stage.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        docs = (
            table.read() if table.exists else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the updated text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder to write to, or to resume in"
    )
    options = parser.parse_args()
    sequences = run(build_session("corpus pipeline"), options.data, options.output)
    sequences.groupBy("length").count().orderBy(F.desc("length")).show()
