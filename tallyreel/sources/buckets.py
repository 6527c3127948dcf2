"""Bucketed Parquet directories that can be joined on the bucket key without a shuffle.

Spark only supports bucketing through its catalog, so a directory is registered as an external
table for the duration of the call. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.limits import num_tasks_for_rows
from tallyreel.sources.literals import create_literal_df
from tallyreel.workspace import get_file_system

# The bucket count is stored in the Parquet files, as metadata on the first bucket column.
_N_BUCKETS_KEY = "n_buckets"

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def write_bucketed(
    df: DataFrame, path: str, key_cols: Sequence[str], n_rows: int
) -> None:
    """Write one sorted file per hash bucket to a new directory, then the ``_SUCCESS`` marker.

    The bucket count scales with ``n_rows`` because one task sorts a whole bucket, both here and
    in downstream joins.
    """
    spark = df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(num_tasks_for_rows(spark, n_rows), max_buckets)
    repartitioned_df = df.withMetadata(
        key_cols[0], {_N_BUCKETS_KEY: n_buckets}
    ).repartition(n_buckets, *key_cols)
    writer = (
        repartitioned_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS)
        .bucketBy(n_buckets, *key_cols)
        .sortBy(*key_cols)
    )
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", path=path)
        has_files = bool(spark.table(name).inputFiles())
    if not has_files:
        # Empty buckets produce no files, but readers need at least one to infer the schema.
        empty_df = create_literal_df(spark, [], df.schema).withMetadata(key_cols[0], {})
        empty_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            path, mode="append"
        )
    fs, marker_path = get_file_system(spark, f"{path}/_SUCCESS")
    fs.create(marker_path).close()


def read_bucketed(spark: SparkSession, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Read a Parquet directory, exposing its bucketing, if any, to the query planner."""
    df = spark.read.parquet(path)
    n_buckets = df.schema[key_cols[0]].metadata.get(_N_BUCKETS_KEY)
    if n_buckets is None:
        return df
    bucket_spec = f"CLUSTERED BY ({', '.join(key_cols)}) INTO {n_buckets} BUCKETS"
    with _temporary_table_name(spark) as name:
        ddl = df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet {bucket_spec} LOCATION {path!r}"
        )
        bucketed_df = spark.table(name)
    return bucketed_df.select(
        *(F.col(c.name).alias(c.name, metadata=c.metadata) for c in df.schema)
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallyreel_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
