import re
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import SparkFiles
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyreel import workspace
from tallyreel.operators.lines import line_lengths
from tallyreel.shipping import ship_package
from tallyreel.sources import csv_files, text_files
from tallyreel.sources.literals import create_literal_df
from tallyreel.sources.stored import KeyedTable, VersionedTable
from tests.odd_tables import CORPUS_LINES
from tests.support import (
    MAX_LONG,
    NAN,
    assert_rows,
    get_executed_plan,
    create_lines_df,
    create_ratings_df,
)


def create_counts_df(spark, **counts):
    return create_literal_df(spark, counts.items(), "key string, n bigint")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_text_round_trip_preserves_lines(spark, tmp_path):
    text_files.write_lines(create_lines_df(spark, CORPUS_LINES), f"{tmp_path}/text")
    lengths_df = line_lengths(text_files.read_lines(spark, f"{tmp_path}/text"))
    assert_rows(lengths_df, [(line, len(line)) for line in CORPUS_LINES])


def test_text_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = ["\ufefffirst", "\ufeffsecond"]
    text_files.write_lines(
        create_lines_df(spark, lines).coalesce(1), f"{tmp_path}/text"
    )
    assert [
        row.line for row in text_files.read_lines(spark, f"{tmp_path}/text").collect()
    ] == lines


def test_read_lines_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "mixed.txt").write_bytes(b"one\r\n\r\ntwo\nthree")
    lines = text_files.read_lines(spark, str(tmp_path)).collect()
    assert [row.line for row in lines] == ["one", "", "two", "three"]
    assert all(row.file.endswith("/mixed.txt") for row in lines)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None, None)],
        [(1, 2, 3.0), (1, 2, 3.0), (MAX_LONG, -2, 1e-9), (None, 2, NAN)],
    ],
)
def test_csv_round_trip_preserves_ratings(spark, tmp_path, rows):
    path = f"{tmp_path}/csv"
    csv_files.write_ratings_csv(create_ratings_df(spark, rows), path)
    expected = [
        (movie, None if rating is NAN else rating, user) for user, movie, rating in rows
    ]
    assert_rows(csv_files.read_ratings_csv(spark, path), expected)
    assert_rows(
        csv_files.conform_ratings(csv_files.read_csv_inferred(spark, path)), expected
    )


def test_explicit_schema_csv_reader_raises_on_malformed_record(spark, tmp_path):
    # The malformed record is synthetic test data.
    (tmp_path / "ratings.csv").write_text("movieId,rating,userId\n1,good,2\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv_files.read_ratings_csv(spark, str(tmp_path)).collect()


def test_versioned_table_reads_latest_snapshot_and_later_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(create_counts_df(spark, gone=1))
    table.replace(create_counts_df(spark, a=1), mark=-1)
    table.add(create_counts_df(spark, b=2), mark=7)

    reopened = VersionedTable(spark, str(tmp_path))
    assert_rows(reopened.read(), [("a", 1), ("b", 2)])
    assert reopened.has_reached(7) and not reopened.has_reached(8)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(2), mark=1)
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        VersionedTable(spark, str(tmp_path)).replace(failing_df, mark=2)

    reopened = VersionedTable(spark, str(tmp_path))
    assert (reopened.read().count(), reopened.mark) == (2, 1)
    assert reopened.replace(spark.range(5), mark=2).count() == 5


def test_keyed_table_merges_on_read_and_auto_compacts(spark, tmp_path, either_scale):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], add_up, max_parts=3)

    null_key_df = create_literal_df(spark, [(None, 1)], "key string, n bigint")
    open_table().replace(create_counts_df(spark, a=1, untouched=5).union(null_key_df))
    for batch_id in range(1, 5):
        open_table().add(
            create_counts_df(spark, a=1, b=2).union(null_key_df), mark=batch_id
        )
        expected = [
            ("a", 1 + batch_id),
            ("b", 2 * batch_id),
            ("untouched", 5),
            (None, 1 + batch_id),
        ]
        assert_rows(open_table().read(), expected)
        assert open_table().mark == batch_id
    assert len({Path(file).parent for file in open_table().read().inputFiles()}) == 2


def test_small_deltas_do_not_rewrite_or_shuffle_base_snapshot(
    spark, tmp_path, large_scale
):
    def open_table():
        return KeyedTable(spark, f"{tmp_path}/keyed table", ["key"], add_up)

    open_table().replace(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "id AS n")
    )
    for batch_id in range(20):
        open_table().add(create_counts_df(spark, new=1), mark=batch_id)
    assert [path.name for path in tmp_path.glob("*/*-full*")] == ["00000001-full"]
    assert open_table().mark == 19

    df = open_table().read()
    assert len({Path(file).parent for file in df.inputFiles()}) == 6
    assert_rows(df.agg(F.count("*"), F.sum("n")), [(50_001, sum(range(50_000)) + 20)])
    plan_lines = get_executed_plan(df).partition("Initial Plan")[0].splitlines()
    # A third scan of the base snapshot returns only rows with a null key.
    is_full_base_scan = re.compile(r"Bucketed: true, DataFilters: \[isnotnull").search
    scan_indices = [
        index for index, line in enumerate(plan_lines) if is_full_base_scan(line)
    ]
    assert len(scan_indices) == 2
    for index in scan_indices:
        nearest_join_or_exchange = next(
            line for line in plan_lines[index::-1] if re.search("Exchange|Join", line)
        )
        assert "Join" in nearest_join_or_exchange
    assert not spark.catalog.listTables()


def test_keyed_table_accepts_empty_first_write(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], add_up)

    open_table().add(create_counts_df(spark))
    assert open_table().read().isEmpty()
    open_table().add(create_counts_df(spark, a=1))
    assert_rows(open_table().read(), [("a", 1)])


def test_versioned_table_compacts_appends_to_max_parts(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), partition_by=["key"], max_parts=3)

    for batch_id in range(8):
        open_table().add(create_counts_df(spark, a=batch_id, b=batch_id), mark=batch_id)
    df = open_table().read()
    assert_rows(
        df.select("key", "n"),
        [(key, batch_id) for key in "ab" for batch_id in range(8)],
    )
    assert len({Path(file).parents[1] for file in df.inputFiles()}) <= 3


def test_materialized_table_is_read_from_shared_folder(spark):
    df = workspace.materialize_parquet(spark.range(3), "numbers")
    assert_rows(df, [(0,), (1,), (2,)])
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(f"{shared_folder}/numbers-" in file for file in df.inputFiles())


def test_package_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_package(spark)
    [archive] = Path(SparkFiles.getRootDirectory()).glob("tallyreel-*.zip")
    assert "tallyreel/shipping.py" in zipfile.ZipFile(archive).namelist()


def fake_session(master, shared_folder=None):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": shared_folder}
    )


def test_scratch_paths_are_unique_and_under_configured_shared_folder():
    session = fake_session("yarn", "hdfs:///shared/")
    first_path, second_path = (
        workspace.new_scratch_path(session, "job") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(workspace.get_shared_folder(fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_session("yarn"))
