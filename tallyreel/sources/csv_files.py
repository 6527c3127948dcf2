"""Read and write well-formed rating CSV files with Spark's built-in CSV source.

Use :mod:`tallyreel.plans.ingest` for files that may contain malformed lines or repeated headers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.functions.numeric import is_finite
from tallyreel.sources.line_formats import RATING_LINES

# Maps each column name to its name in the CSV header.
_CSV_HEADER_BY_COLUMN = dict(
    zip(RATING_LINES.schema.names, RATING_LINES.header.split(","), strict=True)
)


def write_ratings_csv(ratings_df: DataFrame, path: str) -> None:
    """Write ratings with a header in each file; nulls and non-finite ratings are left empty."""
    rating = F.col("rating")
    cleaned_df = ratings_df.withColumn("rating", F.when(is_finite(rating), rating))
    cleaned_df.select(*_CSV_HEADER_BY_COLUMN).withColumnsRenamed(
        _CSV_HEADER_BY_COLUMN
    ).write.csv(path, header=True)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read rating files with the declared schema, failing on the first malformed line."""
    return spark.read.csv(path, RATING_LINES.schema, header=True, mode="FAILFAST")


def read_csv_inferred(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read CSV files with a header, inferring the schema in an extra pass over all rows."""
    return spark.read.csv(path, sep=separator, header=True, inferSchema=True)


def conform_ratings(df: DataFrame) -> DataFrame:
    """Rename and cast the CSV columns to match the ratings table schema."""
    return df.select(
        [
            F.col(_CSV_HEADER_BY_COLUMN[field.name])
            .cast(field.dataType)
            .alias(field.name)
            for field in RATING_LINES.schema
        ]
    )
