"""Helpers for selecting document columns and joining operator results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyreel.operators.joins import join_lookup


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), text_or_empty())


def join_doc_results(
    docs: DataFrame, results: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join ``docs`` with ``results`` on ``join_keys``.

    Document columns are nested in a ``doc`` struct to avoid name collisions with result columns.
    """
    key_cols = (expr.alias(name) for name, expr in join_keys.items())
    return join_lookup(
        docs.select(*key_cols, F.struct("*").alias("doc")),
        results,
        list(join_keys),
        "left",
    )
