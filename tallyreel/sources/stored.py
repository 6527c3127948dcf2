"""Versioned Parquet tables with atomic writes that are safe to interrupt and retry.

An in-place overwrite leaves missing or partial data if the job fails midway. Instead, each write
goes to a new numbered subdirectory and is committed only once its ``_SUCCESS`` marker exists::

    movie_stats/00000001-full/
    movie_stats/00000018-since2-17/
    movie_stats/00000019-added-18/

A table consists of its latest full snapshot plus subsequent appends. As appends accumulate, the
most recent are compacted into one version that supersedes all those from number ``since`` onward.
"""

import logging
import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyreel.sources.buckets import read_bucketed, write_bucketed
from tallyreel.sources.literals import create_literal_df
from tallyreel.workspace import get_file_system

_log = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(r"(\d{8,})-(full|added|since\d+)(?:-(-?\d+))?")


class _Version(NamedTuple):
    """A write covering versions ``since`` to ``number``; ``since`` is 0 for a full snapshot."""

    number: int
    since: int
    mark: int | None
    path: str


class VersionedTable:
    """A single-writer table whose writes become visible to readers atomically.

    A write can carry a high-water ``mark``, such as a batch id, identifying the input processed so
    far. It is committed with the data, so a job knows where to resume. With ``sort_by``, filters
    on the first sort column can skip most of the data. A read never opens more than ``max_parts``
    directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self.spark = spark
        self._files, table_dir = get_file_system(spark, path)
        self.path = table_dir.toString()
        self._schema = schema
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._max_parts = max_parts
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._live, self._last_number = self._find_versions()

    @property
    def exists(self) -> bool:
        return bool(self._live)

    @property
    def mark(self) -> int | None:
        """The high-water mark of the last committed write."""
        return self._live[-1].mark if self._live else None

    def has_reached(self, mark: int) -> bool:
        return self.mark is not None and self.mark >= mark

    def read(self) -> DataFrame:
        """Read the table as of this instance's creation or its most recent write."""
        if self._live:
            return self._rows_of(self._live)
        if self._schema:
            return create_literal_df(self.spark, [], self._schema)
        raise FileNotFoundError(f"No finished table at {self.path}")

    def replace(self, df: DataFrame, mark: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        self._live = [self._write(df, 0, mark)]
        return self.read()

    def add(self, df: DataFrame, mark: int | None = None) -> None:
        """Append ``df`` without reading or rewriting the bulk of the existing data."""
        self._live.append(
            self._write(df, self._last_number + 1 if self._live else 0, mark)
        )
        if len(self._live) > self._max_parts:
            self._merge_latest()

    def _merge_latest(self) -> None:
        """Compact the most recent versions into one.

        To limit write amplification, a version before the last two is included only if it is no
        larger than all newer versions combined.
        """
        version_dirs = (self._hadoop_path(version.path) for version in self._live)
        sizes = [
            self._files.getContentSummary(path).getLength() for path in version_dirs
        ]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        to_compact = self._live[start:]
        self._live[start:] = [
            self._write(self._rows_of(to_compact), to_compact[0].since, self.mark)
        ]

    def _rows_of(self, versions: Sequence[_Version]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        paths = [version.path for version in versions]
        if not self._partition_by:
            return reader.parquet(*paths)
        # Partition discovery handles one root path at a time and puts partition columns last.
        df = reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return df.select(self._schema.names) if self._schema else df

    def _write(self, df: DataFrame, since: int, mark: int | None) -> _Version:
        self._last_number += 1
        kind = {0: "full", self._last_number: "added"}.get(since, f"since{since}")
        name = f"{self._last_number:08d}-{kind}"
        path = f"{self.path}/{name}" if mark is None else f"{self.path}/{name}-{mark}"
        version = _Version(self._last_number, since, mark, path)
        self._save(df, version)
        _log.info("Wrote %s", path)
        self._schema = df.schema
        return version

    def _save(self, df: DataFrame, version: _Version) -> None:
        output_df = df.orderBy(*self._sort_by) if self._sort_by else df
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(version.path, partitionBy=self._partition_by)

    def _find_versions(self) -> tuple[list[_Version], int]:
        """Return the live versions and the highest version number used, committed or not."""
        table_dir = self._hadoop_path(self.path)
        all_versions = []
        for entry in (
            self._files.listStatus(table_dir) if self._files.exists(table_dir) else []
        ):
            if match := _VERSION_NAME_PATTERN.fullmatch(entry.getPath().getName()):
                number, kind, mark = match.groups()
                since = {"full": 0, "added": number}.get(
                    kind, kind.removeprefix("since")
                )
                mark = None if mark is None else int(mark)
                path = f"{self.path}/{match.group()}"
                all_versions.append(_Version(int(number), int(since), mark, path))
        live_versions = []
        for version in sorted(all_versions, reverse=True):
            is_superseded = live_versions and version.number >= live_versions[-1].since
            if not is_superseded and self._is_finished(version):
                live_versions.append(version)
        return live_versions[::-1], max(
            (version.number for version in all_versions), default=0
        )

    def _is_finished(self, version: _Version) -> bool:
        return self._files.exists(self._hadoop_path(f"{version.path}/_SUCCESS"))


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per ``key``; upsert cost scales with the changed rows.

    Keys must be unique within each appended batch. ``merge`` is applied on read and reduces each
    key's rows to one with the same columns, for example by summing them or keeping the latest.
    Full snapshots are bucketed by the key, so joining them with changes shuffles only the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        schema: StructType | None = None,
        max_parts: int = 16,
    ):
        super().__init__(spark, path, schema, max_parts=max_parts)
        self._key = list(key)
        self._merge = merge
        self._n_expected: int | None = None

    def replace(
        self, df: DataFrame, mark: int | None = None, n_rows: int | None = None
    ) -> DataFrame:
        """Overwrite the table, sizing buckets from the ``n_rows`` estimate or else a row count."""
        self._n_expected = n_rows
        try:
            return super().replace(df, mark)
        finally:
            self._n_expected = None

    def _rows_of(self, versions: Sequence[_Version]) -> DataFrame:
        if len(versions) == 1:
            return super()._rows_of(versions)
        if versions[0].since:
            return self._merge(super()._rows_of(versions))
        base_df = read_bucketed(self.spark, versions[0].path, self._key)
        updates_df = super()._rows_of(versions[1:])
        changed_keys = updates_df.select(*self._key)
        # A null-safe join could not use the bucketing, so rows with null keys are always merged.
        has_null_key = reduce(or_, (F.col(name).isNull() for name in self._key))
        unchanged_df = base_df.filter(~has_null_key).join(
            changed_keys, self._key, "left_anti"
        )
        affected_df = base_df.join(changed_keys, self._key, "left_semi").unionByName(
            base_df.filter(has_null_key)
        )
        return unchanged_df.unionByName(
            self._merge(affected_df.unionByName(updates_df))
        ).select(base_df.columns)

    def _save(self, df: DataFrame, version: _Version) -> None:
        if version.since:
            super()._save(df, version)
        else:
            n_rows = df.count() if self._n_expected is None else self._n_expected
            write_bucketed(df, version.path, self._key, n_rows)
