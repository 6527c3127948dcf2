"""Test streaming jobs with incremental input, restarts and micro-batch replay."""

import statistics
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyreel import cli
from tallyreel.plans.ingest import IngestedTable
from tallyreel.queries import streams
from tallyreel.queries.sql_parts import (
    PARSED_RATINGS_CTE,
    PARSED_SALARIES_CTE,
    trim_sql,
)
from tallyreel.recommender import als, model
from tallyreel.recommender.settings import AlsSettings
from tallyreel.sources.catalog import stream_table
from tallyreel.sources.stored import VersionedTable
from tallyreel.streaming import lines, ratings
from tallyreel.streaming.jobs import STATE_STORE_SETTINGS, StreamJob, StreamOutput
from tallyreel.streaming.refresh import BOOTSTRAP_BATCH_ID, start_recommendation_refresh
from tests import brute_force
from tests.odd_tables import (
    edge_case_events,
    edge_case_ratings,
    edge_case_tables,
    write_table,
)
from tests.support import assert_matches_sql, assert_rows, create_ratings_df

SETTINGS = AlsSettings(rank=2, max_iter=2)
STORED_RATINGS = brute_force.filter_valid_ratings(edge_case_ratings())

StreamJobFactory = Callable[[DataFrame, StreamOutput], StreamJob]


class FileStreamHarness:
    """Manage the file source and output directory of a streaming job under test."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.output = StreamOutput(spark, f"{folder}/out")
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def deliver(self, rows: list[tuple]) -> None:
        write_table(
            self.files / f"{len(list(self.files.iterdir()))}.parquet", self.table, rows
        )

    def run(self, start_job: StreamJobFactory) -> DataFrame:
        return start_job(
            stream_table(self.spark, str(self.folder), self.table), self.output
        ).finish()

    def forget_last_commit(self) -> None:
        """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
        for commit_dir in Path(self.output.path).glob("checkpoints/*/commits"):
            last_commit = max(
                commit_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_in_pieces(self, start_job: StreamJobFactory) -> DataFrame:
        rows = edge_case_tables()[self.table]
        self.deliver(rows[::2])
        self.run(start_job)
        self.forget_last_commit()
        self.deliver(rows[1::2])
        return self.run(start_job)


def filter_valid_events(rows: list[tuple]) -> dict[int, tuple]:
    ratings_by_event = {
        event_id: (user, movie, rating) for event_id, movie, rating, user, *_ in rows
    }
    return {
        event_id: row
        for event_id, row in ratings_by_event.items()
        if brute_force.filter_valid_ratings([row])
    }


@pytest.mark.parametrize(
    ("table", "start", "statement"),
    [
        ("corpus_lines", lines.keep_word_counts, streams.STREAM_WORD_COUNTS_SQL),
        ("rating_events", ratings.keep_best_rated, streams.STREAM_TOP_RATED_ITEMS_SQL),
        (
            "rating_events",
            ratings.keep_latest_ratings,
            streams.STREAM_LATEST_RATINGS_SQL,
        ),
        (
            "rating_events",
            ratings.keep_daily_distribution,
            streams.STREAM_DAILY_RATING_DISTRIBUTION_SQL,
        ),
    ],
    ids=["words", "best_rated", "latest", "daily"],
)
def test_results_are_independent_of_restarts_and_batch_boundaries(
    spark, tmp_path, odd_dir, table, start, statement
):
    assert_matches_sql(
        FileStreamHarness(spark, tmp_path, table).run_in_pieces(start),
        statement,
        odd_dir,
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_rating_lines_are_loaded_or_quarantined_exactly_once(spark, tmp_path, odd_dir):
    harness = FileStreamHarness(spark, tmp_path, "rating_lines")
    ingested_df = harness.run_in_pieces(
        lambda *args: lines.ingest_ratings(*args, keep=("line_id",))
    )
    assert_matches_sql(ingested_df, streams.STREAM_RATINGS_CSV_INGEST_SQL, odd_dir)
    quarantine_sql = f"""
        WITH {PARSED_RATINGS_CTE} SELECT line_id, file_id, line FROM parsed_ratings
        WHERE NOT is_valid AND {trim_sql("line")} NOT IN ('', 'movieId,rating,userId')"""
    quarantine_df = IngestedTable(
        spark.read.parquet(f"{harness.output.path}/ratings")
    ).quarantine
    assert_matches_sql(quarantine_df, quarantine_sql, odd_dir)


def test_salary_lines_are_counted_or_quarantined_exactly_once(spark, tmp_path, odd_dir):
    harness = FileStreamHarness(spark, tmp_path, "salary_lines")
    stats_df = harness.run_in_pieces(lines.keep_salary_stats)
    assert_matches_sql(stats_df, streams.STREAM_SALARY_STATS_SQL, odd_dir)
    quarantine_sql = f"""
        WITH {PARSED_SALARIES_CTE} SELECT line_id, file_id, line, count(*) AS n_copies
        FROM parsed_salaries WHERE NOT is_valid AND {trim_sql("line")} <> '' GROUP BY ALL"""
    quarantine_df = VersionedTable(
        spark, f"{harness.output.path}/salary_quarantine"
    ).read()
    assert_matches_sql(quarantine_df, quarantine_sql, odd_dir)


def test_failure_between_stats_and_quarantine_writes_loses_no_data(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, "salary_lines")
    salaries = [2**63 - 1, 2**63 - 4]
    harness.deliver([(1, 1, f"Sales {salaries[0]}"), (2, 1, "Sales none")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            lines, "_bad_rows", lambda summary: summary.select("no_such_column")
        )
        harness.run(lines.keep_salary_stats)
    harness.deliver([(3, 2, f"Sales {salaries[1]}"), (4, 2, "Legal 7")])
    expected = [
        ("Sales", 2, None, sum(salaries) / 2, statistics.stdev(salaries)),
        ("Legal", 1, 7, 7.0, None),
    ]
    assert_rows(harness.run(lines.keep_salary_stats), expected)
    quarantine_df = VersionedTable(
        spark, f"{harness.output.path}/salary_quarantine"
    ).read()
    assert_rows(quarantine_df, [(2, 1, "Sales none", 1)])


def test_saved_model_scores_each_eligible_event_exactly_once(
    spark, tmp_path, either_scale
):
    als.fit(create_ratings_df(spark, STORED_RATINGS), SETTINGS).save(
        f"{tmp_path}/model"
    )
    scored_df = FileStreamHarness(spark, tmp_path, "rating_events").run_in_pieces(
        lambda events_df, output: ratings.score_ratings(
            events_df, f"{tmp_path}/model", output
        )
    )
    factors = brute_force.fit(STORED_RATINGS, SETTINGS)
    expected = [
        (event_id, *prediction)
        for event_id, row in filter_valid_events(edge_case_events()).items()
        for prediction in brute_force.predict(*factors, [row])
    ]
    assert_rows(scored_df, expected, 1e-5)


def test_model_broadcast_size_is_checked_once_across_batches(
    spark, tmp_path, monkeypatch
):
    als.fit(create_ratings_df(spark, STORED_RATINGS), SETTINGS).save(
        f"{tmp_path}/model"
    )
    harness = FileStreamHarness(spark, tmp_path, "rating_events")
    checked_id_columns = []
    for offset in range(3):
        harness.deliver(edge_case_events()[offset::3])
    monkeypatch.setattr(
        model, "fits_broadcast", lambda df: not checked_id_columns.append(df.columns[0])
    )
    events_df = stream_table(spark, str(tmp_path), harness.table, max_bytes_per_batch=1)
    ratings.score_ratings(events_df, f"{tmp_path}/model", harness.output).finish()
    assert VersionedTable(spark, f"{harness.output.path}/scored_ratings").mark == 2
    assert checked_id_columns == ["user_id", "movie_id"]


def expected_recommendations(user_factors, movie_factors, history, batch_id):
    rating_counts = Counter(user for user, _, _ in history)
    recommendations = brute_force.recommend(
        user_factors, movie_factors, 3, seen=history
    )
    return [(*row[:4], rating_counts[row[0]], batch_id) for row in recommendations]


def expected_recommendations_after_batch(stored_ratings, batch):
    """Fold in new movies from their raters' factors, then refit those users on their full history."""
    user_factors, movie_factors = brute_force.fit(stored_ratings, SETTINGS)
    active_users = {user for user, _, _ in batch}
    history = [row for row in stored_ratings + batch if row[0] in active_users]
    initial_user_factors = dict.fromkeys(
        active_users,
        np.mean([movie_factors[movie] for _, movie, _ in stored_ratings], axis=0),
    )
    known_movie_ratings = [row for row in history if row[1] in movie_factors]
    initial_user_factors |= brute_force.solve_vectors(
        known_movie_ratings, movie_factors, SETTINGS.reg_param
    )
    new_movie_ratings = [
        (movie, user, rating)
        for user, movie, rating in batch
        if movie not in movie_factors
    ]
    all_movie_factors = movie_factors | brute_force.solve_vectors(
        new_movie_ratings, initial_user_factors, SETTINGS.reg_param
    )
    updated_user_factors = brute_force.solve_vectors(
        history, all_movie_factors, SETTINGS.reg_param
    )
    inactive_user_factors = {
        user: vector
        for user, vector in user_factors.items()
        if user not in active_users
    }
    return expected_recommendations(
        inactive_user_factors, movie_factors, stored_ratings, BOOTSTRAP_BATCH_ID
    ) + expected_recommendations(updated_user_factors, all_movie_factors, history, 0)


@pytest.mark.parametrize("n_stored", [30, len(STORED_RATINGS)])
def test_new_user_and_movie_are_folded_in_immediately_for_any_history_size(
    spark, tmp_path, monkeypatch, n_stored
):
    stored_ratings = STORED_RATINGS[:n_stored]
    batch = [(777, 888, 5.0), (STORED_RATINGS[0][0], 888, 4.0)]
    harness = FileStreamHarness(spark, tmp_path, "rating_events")
    original_add = VersionedTable.add
    timestamp = datetime(2024, 3, 1)
    harness.deliver(
        [
            (event_id, *row[1:], row[0], timestamp, timestamp)
            for event_id, row in enumerate(batch)
        ]
    )

    def start_job(events_df, output):
        stored_df = create_ratings_df(spark, stored_ratings)
        return start_recommendation_refresh(
            stored_df, events_df, output, k=3, settings=SETTINGS
        )

    def fail_on_recommendations_write(table, rows, mark=None):
        if table.path.endswith("recommendations"):
            raise InterruptedError
        original_add(table, rows, mark)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "add", fail_on_recommendations_write)
        harness.run(start_job)
    result_df = harness.run(start_job)
    assert_rows(
        result_df, expected_recommendations_after_batch(stored_ratings, batch), 1e-4
    )
    assert result_df.filter("user_id = 777").count() == 3
    saved_model = model.FactorModel.load(spark, f"{harness.output.path}/model")
    assert_rows(saved_model.movies.filter("movie_id = 888").select("n_ratings"), [(2,)])
    assert saved_model.users.count() == len(
        {user for user, _, _ in stored_ratings + batch}
    )


def test_batches_refresh_active_users_until_retraining_is_due(
    spark, tmp_path, monkeypatch
):
    def start_job(events_df, output):
        stored_df = create_ratings_df(spark, STORED_RATINGS)
        return start_recommendation_refresh(
            stored_df, events_df, output, 3, 2, SETTINGS
        )

    harness = FileStreamHarness(spark, tmp_path, "rating_events")
    first_batch = edge_case_events()[:20]
    harness.deliver(first_batch)
    expected = expected_recommendations_after_batch(
        STORED_RATINGS, list(filter_valid_events(first_batch).values())
    )
    assert_rows(harness.run(start_job), expected, 1e-4)

    original_replace = VersionedTable.replace

    def fail_on_recommendations_write(table, rows, mark=None):
        if table.path.endswith("recommendations"):
            raise InterruptedError
        return original_replace(table, rows, mark)

    harness.forget_last_commit()
    harness.deliver(edge_case_events())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace", fail_on_recommendations_write)
        harness.run(start_job)
    history = STORED_RATINGS + list(filter_valid_events(edge_case_events()).values())
    assert_rows(
        harness.run(start_job),
        expected_recommendations(*brute_force.fit(history, SETTINGS), history, 1),
        1e-4,
    )
    assert len(list(tmp_path.glob("out/model/*-full-*/_SUCCESS"))) == 2


def test_job_fails_when_output_table_is_ahead_of_checkpoint(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "corpus_lines")
    harness.deliver([(1, 1, "word")])
    VersionedTable(spark, f"{harness.output.path}/word_counts").add(
        spark.range(0), mark=5
    )
    with pytest.raises(StreamingQueryException, match="checkpoint was lost"):
        harness.run(lines.keep_word_counts)


def test_running_job_can_be_read_and_stopped(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "corpus_lines")
    output = StreamOutput(spark, harness.output.path, every="100 milliseconds")
    job = lines.keep_word_counts(
        stream_table(spark, str(tmp_path), harness.table), output
    )
    try:
        assert job.read().isEmpty()
        for n in (1, 2):
            harness.deliver([(n, 1, "Again!")])
            job.queries[0].processAllAvailable()
            assert_rows(job.read(), [("again", n)])
    finally:
        job.stop()
    assert not spark.streams.active


def test_watch_command_processes_new_text_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for n in (1, 2):
        (tmp_path / "in" / f"{n}.txt").write_text("Again!")
        cli.main(
            [
                "watch",
                "words",
                "--folder",
                f"{tmp_path}/in",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        assert f"|again|{n}|" in capsys.readouterr().out.replace(" ", "")


def test_query_command_resumes_event_stream(spark, tmp_path, odd_dir):
    harness = FileStreamHarness(spark, tmp_path, "rating_events")
    query_name = "stream_latest_ratings"
    output_path = harness.output.path
    for batch in (edge_case_events()[::2], edge_case_events()[1::2]):
        harness.deliver(batch)
        cli.main(
            ["query", query_name, "--data", str(tmp_path), "--output", output_path]
        )
    assert (
        VersionedTable(spark, f"{output_path}/{query_name}.job/latest_ratings").mark
        == 1
    )
    result_df = VersionedTable(spark, f"{output_path}/{query_name}").read()
    assert_matches_sql(result_df, streams.STREAM_LATEST_RATINGS_SQL, odd_dir)
