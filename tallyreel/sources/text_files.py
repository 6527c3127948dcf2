"""Read and write directories of UTF-8 text files as DataFrames of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.functions.partitions import row_index_in_partition

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with the source ``file`` and the ``line`` without its terminator."""
    return _select_file_and_line(spark.read.text(path))


def stream_lines(
    spark: SparkSession, path: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files arriving in a directory, with the schema of :func:`read_lines`."""
    return _select_file_and_line(
        spark.readStream.option("maxFilesPerTrigger", max_files_per_batch).text(path)
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files to a directory that must not already exist."""
    line = F.col("line")
    # Readers strip one BOM from the start of a file, so add another if the first line has its own.
    needs_bom = (row_index_in_partition() == 0) & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    lines_df.select(escaped_line).write.option("maxRecordsPerFile", 0).text(path)


def _select_file_and_line(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
