"""Command-line interface: ``reelwise <job> ...`` or ``spark-submit reelwise/__main__.py <job> ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reelwise import queries
from reelwise.functions.scores import SEED, TEST_PERCENT
from reelwise.functions.text import GENRE_STOP_WORDS
from reelwise.operators.popularity import CHART_LENGTH, MIN_RATINGS
from reelwise.operators.ranking import LIST_LENGTH
from reelwise.operators.ratings import Split
from reelwise.operators.recommend import CONTENT_WEIGHT
from reelwise.operators.user_neighbors import DEFAULT_NUM_NEIGHBORS
from reelwise.plans import (
    answers,
    collaborative,
    content,
    exploration,
    loading,
    personal,
    popularity,
    saved_neighbors,
)
from reelwise.session import build_session
from reelwise.sources.csv_files import load_dataset
from reelwise.sources.deliveries import read_lines
from reelwise.sources.files import require_inputs
from reelwise.sources.tables import publish, read_published, single_row
from reelwise.streaming import launch

Results = dict[str, DataFrame]

# Sort keys for printed results: grouping columns first, then rank. Columns missing from a result are skipped.
DISPLAY_ORDER = (
    *(
        "table_name",
        "file_name",
        "section",
        "chart",
        "genre",
        "month_start",
        "period_start",
    ),
    *("request_id", "user_id", "seed_id", "rank", "position", "line_no"),
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`reelwise.queries`, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _read_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.title:
        return spark.createDataFrame(
            list(enumerate(args.title, start=1)), "request_id long, query_text string"
        )
    require_inputs(spark, args.requests)
    return spark.read.parquet(args.requests)


def _read_users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.user:
        return spark.createDataFrame([(user,) for user in args.user], "user_id long")
    require_inputs(spark, args.users)
    return spark.read.parquet(args.users)


def _load_stop_words(args: argparse.Namespace) -> list[str]:
    english_stop_words = (
        StopWordsRemover.loadDefaultStopWords("english")
        if args.english_stop_words
        else []
    )
    return [*args.stop_words, *english_stop_words]


def _build_split(args: argparse.Namespace) -> Split:
    return Split(args.test_percent, args.seed, args.exact_split)


def _explore(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Profile a catalogue and its ratings."""
    return exploration.explore(spark, args.movies, args.ratings, args.output)


def _popular(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Chart the most rated and the best rated movies."""
    return popularity.publish_charts(
        spark, args.movies, args.ratings, args.output, args.length, args.min_ratings
    )


def _similar(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Recommend the movies closest in genre to typed titles."""
    requests = _read_requests(spark, args)
    return content.recommend_by_genre(
        spark, args.movies, requests, args.output, args.length, _load_stop_words(args)
    )


def _collaborative(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Recommend for a user who liked each typed title, judged by similar users."""
    inputs = args.movies, args.ratings, _read_requests(spark, args)
    return collaborative.recommend_by_neighbors(
        spark, *inputs, args.output, args.length, _build_split(args)
    )


def _run_hybrid_job(
    job: Callable[..., Results], spark: SparkSession, args: argparse.Namespace
) -> Results:
    requests = _read_requests(spark, args)
    movies, ratings = load_dataset(spark, args.movies, args.ratings)
    options = (
        args.content_weight,
        args.length,
        _load_stop_words(args),
        _build_split(args),
    )
    return job(requests, ratings, movies, args.output, *options)


def _hybrid(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Recommend for typed titles by a blend of genres and similar users."""
    return _run_hybrid_job(collaborative.recommend_blended, spark, args)


def _answer(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Answer every typed title: by the blend if possible, else by genre, else by popularity."""
    return _run_hybrid_job(answers.answer_requests, spark, args)


def _for_users(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Recommend unrated movies to given users, judged by similar users."""
    users = _read_users(spark, args)
    options = (args.length, args.neighbors, _build_split(args))
    movies, ratings = load_dataset(spark, args.movies, args.ratings)
    return {
        "lists": collaborative.recommend_for_users(
            users, ratings, movies, args.output, *options
        )
    }


def _fit(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Fit the model of similar users once, and save it for the job 'ask'."""
    movies, ratings = load_dataset(spark, args.movies, args.ratings)
    origin = saved_neighbors.fit_and_save(
        ratings, movies, args.output, args.neighbors, _build_split(args)
    )
    return {"model": single_row(spark, {"origin": origin})}


def _ask(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Answer typed titles or users from a saved model of similar users."""
    options = args.output, args.length, args.origin
    if args.title or args.requests:
        return saved_neighbors.answer_titles(
            args.model, _read_requests(spark, args), *options
        )
    return saved_neighbors.answer_users(args.model, _read_users(spark, args), *options)


def _personal(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Recommend new movies to every user, from ratings, plays, genres and cast together."""
    return {
        "lists": personal.recommend_personally(
            spark, args.data, args.output, args.cut_off, args.length
        )
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run a named query over a folder of Parquet tables."""
    query = discover_queries()[args.name]
    kwargs = (
        {"output": f"{args.output}/tables"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return {
        args.name: publish(query(spark, args.data, **kwargs), f"{args.output}/result")
    }


def _load(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Load the CSV files that are new, setting bad lines aside."""
    load = loading.load_movies if args.table == "movies" else loading.load_ratings
    load(read_lines(spark, args.files), args.output)
    return {
        name: read_published(spark, f"{args.output}/{name}")
        for name in ("files", "quarantine")
    }


def _stream(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run a streaming job, resuming from its checkpoint."""
    return {
        args.name: launch.run(
            args.name,
            launch.Setup(spark, args.feeds, args.data, args.output, args.interval),
        )
    }


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Movie rating analytics and recommenders on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, *inputs: str, length: int | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for table in inputs:
            subparser.add_argument(
                f"--{table}", required=True, help=f"CSV file or folder of {table}"
            )
        subparser.add_argument(
            "--output", required=True, help="folder that receives the results"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows of each result to print"
        )
        if length:
            subparser.add_argument(
                "--length", type=_positive, default=length, help="entries per list"
            )
        return subparser

    def add_request_args(
        subparser: argparse.ArgumentParser, *request_types: str
    ) -> argparse.ArgumentParser:
        group = subparser.add_mutually_exclusive_group(required=True)
        if "titles" in request_types:
            group.add_argument(
                "--title", action="append", help="a title as typed; may be repeated"
            )
            group.add_argument(
                "--requests", help="Parquet table of request_id and query_text"
            )
        if "users" in request_types:
            group.add_argument(
                "--user", type=int, action="append", help="a user id; may be repeated"
            )
            group.add_argument("--users", help="Parquet table with a user_id column")
        return subparser

    def add_title_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        return add_request_args(subparser, "titles")

    def add_stop_word_args(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--stop-words",
            nargs="*",
            default=GENRE_STOP_WORDS,
            help="words that genres ignore",
        )
        subparser.add_argument(
            "--english-stop-words",
            action="store_true",
            help="ignore a full English list too",
        )
        return subparser

    def add_split_args(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--test-percent",
            type=int,
            default=TEST_PERCENT,
            help="share of ratings held out",
        )
        subparser.add_argument(
            "--seed", type=int, default=SEED, help="seed of the split"
        )
        subparser.add_argument(
            "--exact-split", action="store_true", help="hold out exactly that share"
        )
        return subparser

    add_job("explore", _explore, "movies", "ratings")
    popular_parser = add_job(
        "popular", _popular, "movies", "ratings", length=CHART_LENGTH
    )
    popular_parser.add_argument(
        "--min-ratings",
        type=_positive,
        default=MIN_RATINGS,
        help="ratings a mean must rest on",
    )
    add_stop_word_args(
        add_title_args(add_job("similar", _similar, "movies", length=LIST_LENGTH))
    )
    add_split_args(
        add_title_args(
            add_job(
                "collaborative", _collaborative, "movies", "ratings", length=LIST_LENGTH
            )
        )
    )
    for name, handler in ("hybrid", _hybrid), ("answer", _answer):
        hybrid_parser = add_stop_word_args(
            add_split_args(
                add_title_args(
                    add_job(name, handler, "movies", "ratings", length=LIST_LENGTH)
                )
            )
        )
        hybrid_parser.add_argument(
            "--content-weight",
            type=float,
            default=CONTENT_WEIGHT,
            help="weight of genres, 0 to 1",
        )

    personal_parser = add_job("personal", _personal, length=LIST_LENGTH)
    personal_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    personal_parser.add_argument(
        "--cut-off",
        type=datetime.fromisoformat,
        help="UTC time from which plays are left out",
    )

    for_users_parser = add_request_args(
        add_job("for-users", _for_users, "movies", "ratings", length=LIST_LENGTH),
        "users",
    )
    for knn_parser in for_users_parser, add_job("fit", _fit, "movies", "ratings"):
        add_split_args(knn_parser).add_argument(
            "--neighbors",
            type=_positive,
            default=DEFAULT_NUM_NEIGHBORS,
            help="raters per estimate",
        )
    ask_parser = add_request_args(
        add_job("ask", _ask, length=LIST_LENGTH), "titles", "users"
    )
    ask_parser.add_argument(
        "--model", required=True, help="output folder of the job 'fit'"
    )
    ask_parser.add_argument(
        "--origin",
        help="refuse a model that was fitted on anything else, as printed by 'fit'",
    )

    query_parser = add_job("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )

    load_parser = add_job("load", _load)
    load_parser.add_argument("table", choices=["movies", "ratings"])
    load_parser.add_argument(
        "--files", required=True, help="delivered CSV file, folder or pattern"
    )

    stream_parser = add_job("stream", _stream)
    stream_parser.add_argument(
        "name", choices=list(launch.JOBS), metavar="name", help="one of: %(choices)s"
    )
    stream_parser.add_argument(
        "--feeds", required=True, help="folder with a landing folder per feed"
    )
    stream_parser.add_argument(
        "--data", default=".", help="folder of the fixed <table>.parquet inputs"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        results = args.run(build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"reelwise: {error}", file=sys.stderr)
        return 1
    for name, df in results.items():
        print(name)
        sort_cols = [
            column for column in DISPLAY_ORDER if column in df.columns
        ] or df.columns[:1]
        df.orderBy(*sort_cols).show(args.show, truncate=False)
    return 0
