"""Small DataFrames built from in-memory values, such as a list of user ids or settings."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so the query planner knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_key_df(
    spark: SparkSession, ids: Iterable[int], key_col: str = "user_id"
) -> DataFrame:
    """Create a single-column DataFrame of deduplicated ids for selecting a cohort."""
    return create_literal_df(
        spark, [(value,) for value in dict.fromkeys(ids)], f"{key_col} bigint"
    )
