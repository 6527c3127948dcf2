"""Small synthetic corpora and reference implementations of the operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.sources.literals import create_literal_df

# Synthetic tokenizer edge cases: assorted whitespace, scripts, Unicode marks and a special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " leading and trailing ",
    "it's  they're   we'll \n\n  done\t\tnow \r\n",
    "no break    em 　wide \u0085next \x1cfile \x00nul",
    "Grüße, café, café — “quoted” €5 3.14",
    "漢字とかな。これは、文です。 😀 👩‍👩‍👧 привет мир",
    "before <|endoftext|> after",
    "x" * 3000 + " " * 3000 + "y",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row group node root label payload kept count score digest edits removed text_hash ids "
    "start length task n_tokens component_id vector words blocks toxic _hash _0 doc.text"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def create_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select(*(F.lit(name).alias(name) for name in extra_columns), "*")


def assert_extra_columns_preserved(
    result_df: DataFrame, input_df: DataFrame
) -> list[tuple]:
    """Assert the :func:`with_conflicting_columns` columns are intact; return the ids and texts."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return [(row.doc_id, row.text) for row in rows]


def generate_random_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ba ce di fo gu ha je ki lo mu ne pi ro su ta ve wi xo yu zé".split()
    return ["".join(rng.choices(syllables, k=3)) for _ in range(n_words)]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
