"""Running Python inside tasks over Arrow batches, a bounded number of rows at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyreel.shipping import ship_package

_CONVERSION_CHUNK_ROWS = 256
_MAX_BATCH_ROWS = 8192
_MAX_BATCH_VALUES = 4 * 1024 * 1024
_SIZED_TYPES = (bytes, str, list, np.ndarray)


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for a function that uses this package."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``function``, as tuples."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in _iter_tuples(batch.columns))
        for results in _batch_rows(function(given)):
            columns = map(pa.array, zip(*results), arrow_schema.types)
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return map_batches(rows, run, struct)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    function: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Call ``function`` with each key and the stream of its rows' other columns, in ``order``.

    Unlike with ``applyInArrow``, small groups share a batch and a large one is never held whole.
    """
    width = len(key)

    def run(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for values, group in groupby(sorted_rows, lambda row: row[:width]):
            yield from function(values, (row[width:] for row in group))

    others = [name for name in rows.columns if name not in key]
    together = (
        rows.select(*key, *others).repartition(*key).sortWithinPartitions(*key, *order)
    )
    return map_rows(together, run, schema)


def make_batched_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """``function`` of one value from each of its columns, as a column function."""
    kind = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arguments in batches:
            results = (
                (function(*values),) for values in _iter_tuples(arguments.flatten())
            )
            for some in _batch_rows(results):
                yield pa.array([result for (result,) in some], arrow_type)
        release_memory()

    def call(*columns: Column | str) -> Column:
        ship_package(SparkSession.active())
        named = (
            F.col(column) if isinstance(column, str) else column for column in columns
        )
        fields = (column.alias(f"_{place}") for place, column in enumerate(named))
        return F.arrow_udf(run, kind)(F.struct(*fields))

    return call


def release_memory() -> None:
    """Arrow keeps freed memory for itself, and a worker process outlives its task."""
    pa.default_memory_pool().release_unused()


def _iter_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _CONVERSION_CHUNK_ROWS):
        yield from zip(
            *(
                column.slice(start, _CONVERSION_CHUNK_ROWS).to_pylist()
                for column in columns
            )
        )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    pending, n_values = [], 0
    for row in rows:
        pending.append(row)
        n_values += sum(len(value) for value in row if isinstance(value, _SIZED_TYPES))
        if len(pending) >= _MAX_BATCH_ROWS or n_values >= _MAX_BATCH_VALUES:
            yield pending
            pending, n_values = [], 0
    if pending:
        yield pending
