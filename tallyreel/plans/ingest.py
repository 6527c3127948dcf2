"""Ingest a directory of raw text files into a typed table, quarantining invalid lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.plans.output import Output
from tallyreel.sources.line_formats import REJECTED, VALID, LineFormat
from tallyreel.sources.text_files import read_lines


@dataclass(frozen=True)
class IngestedTable:
    """A table with the partitions ``status=valid`` and ``status=rejected``.

    Both are written from a single scan and committed atomically, so no line is lost between them.
    """

    table: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The typed fields of the valid lines."""
        return self.table.filter(F.col("status") == VALID).drop("status", "rejected")

    @property
    def quarantine(self) -> DataFrame:
        """The raw rejected lines, with their source file or line number."""
        return self.table.filter(F.col("status") == REJECTED).select("rejected.*")


def ingest(
    source_path: str,
    line_format: LineFormat,
    output: Output,
    table_name: str,
    strict: bool = False,
) -> IngestedTable:
    """Load the files at ``source_path`` into ``table_name``, skipping blank lines and headers.

    With ``strict``, the first rejected line fails the job and leaves the table unchanged. A rerun
    overwrites the table, so it does not duplicate rows.
    """
    records = parse_and_validate_lines(
        read_lines(output.spark, source_path), line_format, strict=strict
    )
    table = output.table(
        table_name, lambda: records, schema=records.schema, partition_by=["status"]
    )
    return IngestedTable(table)


def parse_and_validate_lines(
    lines: DataFrame,
    line_format: LineFormat,
    keep: tuple[str, ...] = (),
    strict: bool = False,
) -> DataFrame:
    """Parse a batch or streaming DataFrame of lines into :class:`IngestedTable` rows.

    Valid rows retain the ``keep`` columns; rejected rows retain all input columns.
    """
    is_rejected = F.col("status") == REJECTED
    raw_record = F.struct(*lines.columns)
    status = F.col("status")
    if strict:
        rejection_error = F.raise_error(
            F.concat(F.lit("Rejected line: "), F.to_json(raw_record))
        )
        status = F.when(is_rejected, rejection_error).otherwise(status)
    return line_format.records(lines).select(
        *keep,
        *line_format.schema.names,
        F.when(is_rejected, raw_record).alias("rejected"),
        status.alias("status"),
    )
