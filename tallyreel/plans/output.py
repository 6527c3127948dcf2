"""Job output directories, with support for resuming interrupted runs."""

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyreel.functions.numeric import to_wide_decimal
from tallyreel.recommender.model import FactorModel
from tallyreel.sources.stored import VersionedTable
from tallyreel.workspace import new_scratch_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """Job output directory. Tables are overwritten unless committed with the same ``fingerprint``."""

    spark: SparkSession
    path: str
    fingerprint: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Output":
        """Return a new scratch output in shared storage, for a job run only for its return value."""
        return cls(spark, new_scratch_path(spark, purpose))

    def resuming(self, *inputs: str | DataFrame, settings: object = None) -> "Output":
        """Return a copy that reuses results completed with the same inputs and settings.

        Paths are fingerprinted by file names, sizes and modification times, and DataFrames by their
        rows. Any change triggers a full recompute, so stale and new results are never mixed.
        """

        def hash_input(index: int, source: str | DataFrame) -> DataFrame:
            if isinstance(source, str):
                source = (
                    self.spark.read.format("binaryFile").load(source).drop("content")
                )
            return source.select(
                to_wide_decimal(F.xxhash64(F.lit(index), *source.columns)).alias("hash")
            )

        all_hashes = reduce(
            DataFrame.union,
            (hash_input(*indexed_input) for indexed_input in enumerate(inputs)),
        )
        state = repr((all_hashes.agg(F.sum("hash")).first()[0], settings))
        return replace(
            self, fingerprint=int(hashlib.sha256(state.encode()).hexdigest()[:15], 16)
        )

    def table(
        self, name: str, build: Callable[[], DataFrame], **table_options
    ) -> DataFrame:
        """Write the result of ``build`` unless the existing table is reusable, then read it back."""
        table = self.stored(name, **table_options)
        return (
            table.read()
            if self._keeps(table)
            else table.replace(build(), self.fingerprint)
        )

    def model(self, name: str, train: Callable[[], FactorModel]) -> FactorModel:
        """Load the saved model if its fingerprint matches; otherwise train and save a new one."""
        table = self.stored(name)
        if self._keeps(table):
            return FactorModel.load(self.spark, table.path)
        return train().save(table.path, self.fingerprint)

    def progress(self, name: str) -> VersionedTable:
        """Return a per-fingerprint table for the partial results of a long-running stage."""
        run_id = uuid.uuid4().hex if self.fingerprint is None else self.fingerprint
        return self.stored(f"{name}/{run_id}")

    def stored(self, name: str, **table_options) -> VersionedTable:
        """Return the named table, forwarding ``table_options`` to :class:`VersionedTable`."""
        return VersionedTable(self.spark, f"{self.path}/{name}", **table_options)

    def _keeps(self, table: VersionedTable) -> bool:
        is_reusable = self.fingerprint is not None and table.mark == self.fingerprint
        if is_reusable:
            _log.info("Keeping %s from an earlier run", table.path)
        return is_reusable
