"""Format definitions for raw input lines, and a parser that validates lines against them.

Spark's CSV reader honours quotes, accepts ``NaN`` and exponents, and rejects both extra fields
and mid-file headers. Manually maintained and concatenated files need the opposite, so they
are read as text and split here.
"""

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyreel.functions.parsing import is_blank, parse_decimal, parse_integer

VALID = "valid"
BLANK = "blank"
HEADER = "header"
REJECTED = "rejected"
STATUSES = (VALID, BLANK, HEADER, REJECTED)

_PARSERS = {
    LongType(): parse_integer,
    DoubleType(): parse_decimal,
    StringType(): lambda text: text,
}


@dataclass(frozen=True)
class LineFormat:
    """A line of typed, unquoted fields delimited by single separators; extra fields are ignored.

    Nullable numeric fields may be empty. Without a separator, the whole line is a single field.
    """

    schema: StructType
    separator: str | None = None
    header: str | None = None

    def classify(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line into typed columns and add a ``status`` column, one of ``STATUSES``."""
        line = F.col("line")
        parsed_cols, checks = {}, []
        for index, field in enumerate(self.schema):
            text = F.get("_fields", index)
            parsed_cols[field.name] = _PARSERS[field.dataType](text)
            is_parsed = F.col(field.name).isNotNull()
            checks.append(is_parsed | is_blank(text) if field.nullable else is_parsed)
        status = (
            F.when(reduce(operator.and_, checks), VALID)
            .when(is_blank(line), BLANK)
            .when(self._is_header(line), HEADER)
            .otherwise(REJECTED)
        )
        parsed_df = lines_df.withColumn("_fields", self._split(line)).withColumns(
            parsed_cols
        )
        return parsed_df.withColumn("status", status).drop("_fields")

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Drop blank and header lines, then classify the rest as valid or rejected."""
        line = F.col("line")
        return self.classify(lines_df.filter(~is_blank(line) & ~self._is_header(line)))

    def _split(self, line: Column) -> Column:
        if self.separator is None:
            return F.array(line)
        return F.split(line, re.escape(self.separator), len(self.schema) + 1)

    def _is_header(self, line: Column) -> Column:
        if self.header is None:
            return F.lit(False)
        return line.rlike(rf"\A\s*{re.escape(self.header)}\s*\z")


INTEGER_LINES = LineFormat(StructType([StructField("n", LongType(), nullable=False)]))

SALARY_LINES = LineFormat(
    StructType(
        [
            StructField("department", StringType(), nullable=False),
            StructField("salary", LongType(), nullable=False),
        ]
    ),
    separator=" ",
)

RATING_LINES = LineFormat(
    StructType(
        [
            StructField("movie_id", LongType(), nullable=False),
            StructField("rating", DoubleType(), nullable=True),
            StructField("user_id", LongType(), nullable=False),
        ]
    ),
    separator=",",
    header="movieId,rating,userId",
)
