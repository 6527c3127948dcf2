from datetime import datetime, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyreel import cli
from tallyreel.operators import statistics
from tallyreel.plans import descriptive, release
from tallyreel.plans.incremental import CurrentRatings, MovieStats
from tallyreel.plans.ingest import ingest
from tallyreel.plans.output import Output
from tallyreel.queries import arrivals
from tallyreel.recommender.model import FactorModel
from tallyreel.recommender.settings import AlsSettings
from tallyreel.sources.catalog import SCHEMAS, read_table
from tallyreel.sources.line_formats import INTEGER_LINES, RATING_LINES
from tallyreel.sources.literals import create_literal_df
from tallyreel.sources.stored import KeyedTable
from tests import brute_force
from tests.odd_tables import edge_case_ratings
from tests.support import assert_matches_sql, assert_rows, create_ratings_df

SETTINGS = AlsSettings(rank=2, max_iter=2)
VALID_RATINGS = brute_force.filter_valid_ratings(edge_case_ratings())


def write_file(folder: Path, name: str, text: str) -> str:
    """Write a test file and return its path. All test data, including bad lines, is synthetic."""
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def list_committed_writes(folder: Path) -> list[str]:
    return sorted(marker.parent.parent.name for marker in folder.glob("*/*/_SUCCESS"))


def interrupt(*_):
    raise InterruptedError


@pytest.fixture
def rating_file(tmp_path):
    lines = [f"{movie},{rating},{user}" for user, movie, rating in VALID_RATINGS]
    return write_file(
        tmp_path, "ratings.csv", "\r\n".join(["movieId,rating,userId", "x", *lines])
    )


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    text = "movieId,rating,userId\r\n1,4,2\r\n\r\n1;4;2\r\nmovieId,rating,userId\r\n3,,4\r\n1,4,2"
    source_path = write_file(tmp_path, "ratings.csv", text)
    for _ in range(2):
        ingested = ingest(
            source_path, RATING_LINES, Output(spark, f"{tmp_path}/out"), "ratings"
        )
        assert_rows(ingested.rows, [(1, 4.0, 2), (1, 4.0, 2), (3, None, 4)])
        assert_rows(ingested.quarantine, [(f"file:{source_path}", "1;4;2")])


def test_strict_ingest_fails_on_rejected_line_and_preserves_existing_table(
    spark, tmp_path
):
    output = Output(spark, f"{tmp_path}/out")
    valid_path = write_file(tmp_path, "good", "1\n\n 2")
    invalid_path = write_file(tmp_path, "bad", "3\nseven")
    ingest(valid_path, INTEGER_LINES, output, "integers", strict=True)
    with pytest.raises((Py4JJavaError, PySparkException), match="Rejected line.*seven"):
        ingest(invalid_path, INTEGER_LINES, output, "integers", strict=True)
    assert_rows(output.stored("integers").read().select("n"), [(1,), (2,)])


def test_committed_tables_are_reused_until_input_or_settings_change(spark, tmp_path):
    source_dir, builds = tmp_path / "in", []
    source_dir.mkdir()

    def build():
        builds.append(len(builds))
        return spark.range(1)

    def run_and_count_builds(n_rows=1, settings=None):
        output = Output(spark, f"{tmp_path}/out")
        output.resuming(str(source_dir), spark.range(n_rows), settings=settings).table(
            "result", build
        )
        return len(builds)

    write_file(source_dir, "first", "1")
    assert [run_and_count_builds(), run_and_count_builds()] == [1, 1]
    write_file(source_dir, "first", "12")
    assert run_and_count_builds() == 2
    write_file(source_dir, "second", "3")
    assert [run_and_count_builds(), run_and_count_builds()] == [3, 3]
    assert [
        run_and_count_builds(n_rows=2),
        run_and_count_builds(n_rows=2, settings=5),
    ] == [4, 5]


def test_descriptive_analysis_resumes_after_interruption(
    spark, tmp_path, monkeypatch, capsys
):
    command = [
        *("describe", "--output", f"{tmp_path}/out", "--terms", "Lord", "the", "None"),
        *("--integers", write_file(tmp_path, "integers", "1\n2\n-3\nx")),
        *(
            "--salaries",
            write_file(tmp_path, "salaries", "QA 10\nQA 30\nSales 5\nSales"),
        ),
        *("--corpus", write_file(tmp_path, "corpus", "Lord, the Lord\n\nThe end")),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(statistics, "histogram", interrupt)
        cli.main(command)
    assert {"salaries", "box_stats"} <= set(list_committed_writes(tmp_path / "out"))
    assert "histogram" not in list_committed_writes(tmp_path / "out")

    cli.main(command)
    committed_writes = list_committed_writes(tmp_path / "out")
    assert len(committed_writes) == len(set(committed_writes)) == 8
    stdout = capsys.readouterr().out.replace(" ", "")
    for summary in ("histogram|20|3", "box_stats|2|3", "word_frequency_extremes|6|10"):
        assert summary in stdout
    output = Output(spark, f"{tmp_path}/out")
    assert_rows(
        output.stored(descriptive.PARITY_REPORT).read(), [("even", 1), ("odd", 2)]
    )
    assert_rows(
        output.stored(descriptive.TERM_REPORT).read(), [("Lord", 1), ("the", 1)]
    )
    assert_rows(
        output.stored(descriptive.DEPARTMENT_REPORT).read(),
        [("QA", 2, 40, 20.0, 10, 200**0.5), ("Sales", 1, 5, 5.0, 5, None)],
    )


def test_publish_excludes_seen_movies_and_overwrites_previous_recommendations(
    spark, tmp_path, rating_file
):
    command = [
        "publish",
        "--ratings",
        rating_file,
        "--output",
        f"{tmp_path}/out",
        "--rank",
        "2",
    ]
    cli.main([*command, "--max-iter", "1"])
    cli.main([*command, "--max-iter", "2"])
    expected = brute_force.recommend(
        *brute_force.fit(VALID_RATINGS, SETTINGS), 5, seen=VALID_RATINGS
    )
    assert_rows(
        Output(spark, f"{tmp_path}/out").stored("recommendations").read(),
        expected,
        1e-5,
    )


def test_upsert_handles_out_of_order_and_overlapping_batches(spark, tmp_path, odd_dir):
    events_df = read_table(spark, odd_dir, "rating_events")
    for batch_filter in ("event_id > 100", "event_id <= 120", "event_id <= 60"):
        current_ratings = CurrentRatings(spark, str(tmp_path))
        current_ratings.start(read_table(spark, odd_dir, "ratings"))
        current_ratings.upsert(events_df.filter(batch_filter))
    assert_matches_sql(current_ratings.read(), arrivals.RATINGS_UPSERT_SQL, odd_dir)


def test_incremental_load_counts_events_once_regardless_of_batching_or_replay(
    spark, tmp_path, odd_dir
):
    events_df = read_table(spark, odd_dir, "rating_events")
    for day in (10, 11, 11, 10):
        stats = MovieStats(spark, str(tmp_path))
        stats.start(read_table(spark, odd_dir, "ratings"))
        stats.load(events_df.filter(f"received_at <= '2024-03-{day} 12:00'"))
    stats.catch_up(events_df, n_loads=2)
    stats.catch_up(events_df, n_loads=5)
    assert_matches_sql(stats.read(), arrivals.MOVIE_STATS_INCREMENTAL_SQL, odd_dir)


def test_no_events_lost_on_timestamp_ties_late_arrivals_or_interruption(
    spark, tmp_path, odd_dir, monkeypatch
):
    events_df = read_table(spark, odd_dir, "rating_events")
    MovieStats(spark, str(tmp_path)).start(read_table(spark, odd_dir, "ratings"))
    # Events 201 to 203 share a received_at timestamp that precedes nearly all other events.
    MovieStats(spark, str(tmp_path)).catch_up(
        events_df.filter("event_id BETWEEN 100 AND 201"), 1
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "add", interrupt)
        MovieStats(spark, str(tmp_path)).load(events_df.filter("event_id >= 201"))
    for _ in range(2):
        MovieStats(spark, str(tmp_path)).catch_up(events_df.filter("event_id < 110"), 1)
    result_df = MovieStats(spark, str(tmp_path)).read()
    assert_matches_sql(result_df, arrivals.MOVIE_STATS_INCREMENTAL_SQL, odd_dir)


def test_better_model_is_released_and_interruption_preserves_previous_release(
    spark, tmp_path, monkeypatch
):
    max_received_at = datetime(2024, 3, 20)
    retrain_ratings = [*[(1, 100, 9.0)] * 30, (70, 100, 3.0)]
    holdout_ratings = [(1, 100, 9.0), (1, 100, 8.0), (70, 101, 3.0), (71, 100, 3.0)]
    ages = [timedelta(hours=168)] * len(retrain_ratings) + [
        timedelta(hours=h) for h in (0, 1, 2, 167.9)
    ]
    rows = [
        (event_id, movie, rating, user, None, max_received_at - age)
        for event_id, ((user, movie, rating), age) in enumerate(
            zip(retrain_ratings + holdout_ratings, ages)
        )
    ]
    rows += [
        rows[0],
        rows[-1],
        (99, None, 3.0, 1, None, max_received_at + timedelta(days=30)),
    ]
    output = Output(spark, str(tmp_path))

    def run_release(events):
        events_df = create_literal_df(spark, events, SCHEMAS["rating_events"])
        return release.retrain_and_release(
            create_ratings_df(spark, VALID_RATINGS), events_df, output, SETTINGS
        )

    def count_released_model_ratings():
        return FactorModel.load(
            spark, f"{tmp_path}/{release.RELEASED_MODEL}"
        ).n_ratings()

    no_holdout_metrics = (len(VALID_RATINGS), 0, 0, 0, None, None)
    assert_rows(
        run_release([]),
        [
            ("current", *no_holdout_metrics, True),
            ("retrained", *no_holdout_metrics, False),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "_compare", interrupt)
        run_release(rows)
    assert count_released_model_ratings() == len(VALID_RATINGS)

    expected = []
    for name, train, n_covered in (
        ("current", VALID_RATINGS, 2),
        ("retrained", VALID_RATINGS + retrain_ratings, 3),
    ):
        predictions = brute_force.predict(
            *brute_force.fit(train, SETTINGS), holdout_ratings[:2]
        )
        baseline_predictions = [
            (row[2], brute_force.movie_means(train)[100]) for row in predictions
        ]
        errors = [
            brute_force.errors(scored)[0]
            for scored in (predictions, baseline_predictions)
        ]
        expected.append(
            (name, len(train), 4, n_covered, 2, *errors, name == "retrained")
        )
    assert_rows(run_release(rows), expected, 1e-5)
    assert count_released_model_ratings() == len(VALID_RATINGS + retrain_ratings)


def test_cli_runs_named_query_and_writes_result(spark, tmp_path, odd_dir):
    cli.main(
        ["query", "top_active_users", "--data", odd_dir, "--output", str(tmp_path)]
    )
    assert Output(spark, str(tmp_path)).stored("top_active_users").read().count() == 10
