"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_checkpoints: ContextVar[list[DataFrame]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyreel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    checkpoint = df.checkpoint()
    _scoped_checkpoints.get([]).append(checkpoint)
    return checkpoint


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """On exit, delete only the checkpoints that this thread created within the context."""
    checkpoints = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint in checkpoints:
            checkpoint_dir = (
                checkpoint._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            fs, path = get_file_system(checkpoint.sparkSession, checkpoint_dir)
            fs.delete(path, True)


def drop_shuffle_files(df: DataFrame) -> None:
    """Delete the shuffle files of ``df`` after it has been collected or checkpointed.

    Spark otherwise keeps them until the next full garbage collection, so an iterative job can fill
    the disks. Shuffles upstream of a cached dataset are retained.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


def materialize_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize_checkpoint`, but write Parquet to allow column pruning.

    The data goes to a new directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, prefix)
    df.write.parquet(scratch_dir)
    fs, path = get_file_system(spark, scratch_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def get_file_system(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)
