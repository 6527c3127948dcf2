"""Command-line interface: ``python -m tallyreel <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyreel.plans.descriptive import run_analysis
from tallyreel.plans.output import Output
from tallyreel.plans.study import load_ratings, publish_recommendations, run_study
from tallyreel.queries import (
    arrivals,
    lines,
    models,
    ratings,
    salaries,
    splits,
    streams,
    words,
)
from tallyreel.recommender.settings import (
    DEFAULT_SETTINGS,
    MAX_ITERS,
    RANKS,
    REG_PARAMS,
    AlsSettings,
    build_settings_grid,
)
from tallyreel.session import build_session
from tallyreel.sources.literals import create_literal_df
from tallyreel.sources.text_files import stream_lines
from tallyreel.streaming.jobs import StreamOutput
from tallyreel.streaming.lines import (
    ingest_ratings,
    keep_salary_stats,
    keep_word_counts,
)

LINE_STREAM_JOBS = {
    "ratings": ingest_ratings,
    "salaries": keep_salary_stats,
    "words": keep_word_counts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyreel").setLevel(logging.INFO)
    spark = build_session(f"tallyreel {options.command}", options.master)
    options.run(spark, options).show(options.show, truncate=False)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`tallyreel.queries`, keyed by name."""
    return {
        name: func
        for module in (
            lines,
            salaries,
            words,
            ratings,
            splits,
            models,
            arrivals,
            streams,
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _describe(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    terms_df = create_literal_df(
        spark, [(term,) for term in options.terms], "term string"
    )
    output = Output(spark, options.output)
    return run_analysis(
        options.integers,
        options.salaries,
        options.corpus,
        terms_df,
        output,
        options.strict,
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    grid = build_settings_grid(options.ranks, options.reg_params, options.max_iters)
    output = Output(spark, options.output)
    result = run_study(
        options.ratings, options.users, output, options.top, grid, options.strict
    )
    return result.orderBy("user_id", "rank")


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = AlsSettings(options.rank, options.reg_param, options.max_iter)
    run_config = (settings, options.top, options.strict)
    output = Output(spark, options.output).resuming(
        options.ratings, settings=run_config
    )
    ratings_df = load_ratings(options.ratings, output, options.strict)
    return publish_recommendations(ratings_df, output, options.top, settings)


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output = StreamOutput(spark, options.output, options.every)
    return LINE_STREAM_JOBS[options.kind](
        stream_lines(spark, options.folder), output
    ).finish()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = partial(get_query_registry()[options.name], spark, options.data)
    if options.output is None:
        return query()
    if "folder" in inspect.signature(query).parameters:
        query = partial(query, folder=f"{options.output}/{options.name}.job")
    return Output(spark, options.output).table(options.name, query)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument("--show", type=int, default=20, help="result rows to print")

    batch = argparse.ArgumentParser(add_help=False, parents=[common])
    batch.add_argument(
        "--output", required=True, help="folder to write to, or to resume in"
    )
    batch.add_argument(
        "--strict", action="store_true", help="fail on the first rejected line"
    )

    recommender = argparse.ArgumentParser(add_help=False, parents=[batch])
    recommender.add_argument("--ratings", required=True, help="rating CSV files")
    recommender.add_argument("--top", type=int, default=5, help="movies per user")

    parser = argparse.ArgumentParser(prog="tallyreel")
    commands = parser.add_subparsers(dest="command", required=True)

    describe = commands.add_parser(
        "describe", parents=[batch], help="write descriptive reports"
    )
    describe.add_argument(
        "--integers", required=True, help="files of one integer per line"
    )
    describe.add_argument(
        "--salaries", required=True, help="files of '<department> <salary>'"
    )
    describe.add_argument("--corpus", required=True, help="text files")
    describe.add_argument(
        "--terms", nargs="*", default=[], help="terms to count in the corpus"
    )
    describe.set_defaults(run=_describe)

    study = commands.add_parser(
        "study", parents=[recommender], help="evaluate, tune, recommend"
    )
    study.add_argument("--users", type=int, nargs="+", default=models.FEATURED_USERS)
    study.add_argument("--ranks", type=int, nargs="+", default=RANKS)
    study.add_argument("--reg-params", type=float, nargs="+", default=REG_PARAMS)
    study.add_argument("--max-iters", type=int, nargs="+", default=MAX_ITERS)
    study.set_defaults(run=_study)

    publish = commands.add_parser(
        "publish", parents=[recommender], help="recommend to all users"
    )
    publish.add_argument("--rank", type=int, default=DEFAULT_SETTINGS.rank)
    publish.add_argument("--reg-param", type=float, default=DEFAULT_SETTINGS.reg_param)
    publish.add_argument("--max-iter", type=int, default=DEFAULT_SETTINGS.max_iter)
    publish.set_defaults(run=_publish)

    watch = commands.add_parser(
        "watch", parents=[common], help="follow a folder of text files"
    )
    watch.add_argument("kind", choices=LINE_STREAM_JOBS, help="what the files hold")
    watch.add_argument("--folder", required=True, help="where the files arrive")
    watch.add_argument(
        "--output", required=True, help="folder for tables and checkpoints"
    )
    watch.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and end"
    )
    watch.set_defaults(run=_watch)

    query = commands.add_parser(
        "query", parents=[common], help="analyse a folder of tables"
    )
    query.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of the Parquet tables")
    query.add_argument(
        "--output", help="folder to write the result to, and to resume in"
    )
    query.set_defaults(run=_query)
    return parser
