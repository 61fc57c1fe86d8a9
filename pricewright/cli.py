"""The command line: one subcommand per kind of job. ``pricewright --help`` lists them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricewright.models.registry import NoCandidateError, Registry
from pricewright.models.search import FULL_SPACE, SearchSpace
from pricewright.models.trend import DEFAULT_SEED, NoTrainingRowsError
from pricewright.operators.quality import QualityError
from pricewright.plans import (
    price_sync,
    sample_training,
    tables,
    trend_scoring,
    trend_training,
)
from pricewright.plans.bulletin_load import BulletinLoad, Mode
from pricewright.plans.database_sync import PriceDatabase
from pricewright.plans.feature_table import update_features
from pricewright.plans.ingestion_jobs import JOBS, JobSettings, run_jobs
from pricewright.queries import (
    bars,
    bulletins,
    operations,
    prices,
    reports,
    requests,
    runs,
    samples,
    streams,
    trend,
)
from pricewright.session import get_spark, temporary_workspaces
from pricewright.sources.database import Database
from pricewright.sources.exchange import read_bars_csv, read_symbol_csvs
from pricewright.sources.inputs import load, read_input
from pricewright.sources.landing import Folder
from pricewright.sources.sheets import decode_workbook_or_export
from pricewright.sources.store import Store
from pricewright.streaming import ingestion
from pricewright.streaming.features import FeatureStream
from pricewright.streaming.feeds import Feed
from pricewright.streaming.requests import monitor_requests, serve_requests

log = logging.getLogger(__name__)

# Errors that say what is wrong with the data, and need no stack trace.
_EXPECTED_ERRORS = (
    NoCandidateError,
    NoTrainingRowsError,
    QualityError,
    price_sync.StrictMergeError,
)

_QUERY_MODULES = (
    bars,
    bulletins,
    operations,
    prices,
    reports,
    requests,
    runs,
    samples,
    streams,
    trend,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = (
    "pages",
    "responses",
    "bulletins",
    "features",
    "predictions",
    "answers",
    "health",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    spark = spark or get_spark(options.master)
    try:
        with temporary_workspaces(spark):
            return options.command(spark, options) or 0
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1


def _setup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the price tables if they are absent, and load existing rows into them."""
    store = _store(spark, options)
    tables.create_price_tables(store)
    if options.data:
        existing = {
            spec: load(spark, options.data, spec.name) for spec in tables.PRICE_TABLES
        }
        tables.import_existing_rows(store, existing)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run ingestion jobs by name, and print one line of JSON for each."""
    for name in options.jobs:
        _require_options(options, name, *JOBS[name].locations)
    given = {
        field.name: getattr(options, field.name, None) for field in fields(JobSettings)
    }
    given["mode"] = Mode[options.mode.upper()]
    settings = JobSettings(
        **{name: value for name, value in given.items() if value is not None}
    )
    outcomes = run_jobs(spark, options.jobs, settings)
    for outcome in outcomes:
        print(json.dumps(asdict(outcome)))
    return int(any(outcome.status != "success" for outcome in outcomes))


def _merge_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert an extracted batch of prices into the store's price table."""
    batch = read_input(spark, options.batch, "staged_prices")
    price_sync.upsert_batch(
        _store(spark, options), batch, datetime.now(UTC), options.strict
    )


def _merge_in_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert an extracted batch of prices into a table of a relational database."""
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    connection = Database(spark, options.url, properties)
    database = PriceDatabase(connection, options.schema, has_merge=not options.no_merge)
    database.create()
    database.merge(read_input(spark, options.batch, "staged_prices"), datetime.now(UTC))


def _update_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the store's feature table up to date with newly received bars."""
    update_features(_store(spark, options), read_input(spark, options.bars, "bars"))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune the direction model on a CSV folder of bars, and record the production candidate."""
    space = SearchSpace(
        **{name: tuple(getattr(options, name)) for name in asdict(FULL_SPACE)}
    )
    study = trend_training.Study(
        options.experiment, options.trials, space, options.seed
    )
    registry = Registry(_store(spark, options))
    history = _read_bars(spark, options)
    trend_training.tune_and_train(registry, history, study).show(
        options.trials + 1, truncate=False
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict with the newest candidate, for each symbol of some bars or for each request."""
    candidate = Registry(_store(spark, options)).load_candidate(options.experiment)
    if options.bars:
        _write_or_show(
            trend_scoring.score_latest(candidate, _read_bars(spark, options)), options
        )
    else:
        asked = read_input(spark, options.requests, "score_requests")
        _write_or_show(trend_scoring.score_requests(candidate, asked), options)


def _train_classifier(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the sample classifier on the deliveries that pass the quality gate."""
    labelled = read_input(spark, options.samples, "wine_samples")
    report = sample_training.train_classifier(
        Registry(_store(spark, options)), labelled
    )
    print(json.dumps(asdict(report)))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream until it has caught up with its feed or, if it polls, until it is stopped."""
    store = _store(spark, options)
    feed = Feed(options.feed, options.poll_every)
    if options.name == "bulletins":
        _require_options(options, options.name, "landing", "archive")
        folders = Folder.at(spark, options.landing), Folder.at(spark, options.archive)
        ingestion.watch_landing(
            BulletinLoad(store, *folders, decode_workbook_or_export), feed
        )
        return
    starts = {
        "pages": partial(ingestion.stream_pages, store),
        "responses": partial(ingestion.stream_responses, store),
        "features": FeatureStream(store).start,
        "predictions": FeatureStream(
            store, "streamed_predictions", options.experiment
        ).start,
        "answers": partial(serve_requests, store, experiment=options.experiment),
        "health": partial(monitor_requests, store),
    }
    starts[options.name](feed).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the queries on a snapshot of the input tables."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def _store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(spark, options.store, options.schema)


def _read_bars(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.symbol is None:
        return read_bars_csv(spark, options.bars)
    return read_symbol_csvs(spark, {options.symbol: options.bars})


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show()


def _require_options(options: argparse.Namespace, job: str, *locations: str) -> None:
    if missing := [f"--{name}" for name in locations if getattr(options, name) is None]:
        options.parser.error(f"{job} needs {' and '.join(missing)}")


def _utc_time(text: str) -> datetime:
    given = datetime.fromisoformat(text)
    return given if given.tzinfo else given.replace(tzinfo=UTC)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="pricewright")
    root.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    commands = root.add_subparsers(required=True)

    store, model, symbol, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store.add_argument(
        "--store", required=True, help="the folder of the stored tables and models"
    )
    store.add_argument(
        "--schema", help="the catalog schema under which to register its tables"
    )
    model.add_argument("--experiment", default=trend_training.TREND_EXPERIMENT)
    symbol.add_argument(
        "--symbol", help="the symbol of bars whose CSV has no column for it"
    )
    output.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        purpose = run.__doc__
        parser = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        parser.set_defaults(command=run, parser=parser)
        return parser

    command(_setup, store).add_argument(
        "--data", help="a snapshot whose price tables to load"
    )

    add = command(_ingest).add_argument
    add("jobs", nargs="+", choices=JOBS)
    add("--pages", help="the kline pages to read")
    add("--bars", help="the CSV folder of bars to replace")
    add("--symbols", nargs="+", help="the symbols to keep; all by default")
    add("--start", type=_utc_time, help="the earliest open time to keep")
    add("--responses", help="the price responses to read")
    add(
        "--input-format",
        choices=("parquet", "json"),
        help="the format of pages and responses",
    )
    add("--landing", help="the folder in which bulletins land")
    add("--archive", help="the folder to which loaded bulletins move")
    add(
        "--mode",
        choices=[mode.name.lower() for mode in Mode],
        default="new",
        help="what to load",
    )
    add("--store", help="the folder of the stored tables")
    add("--schema", help="the catalog schema under which to register them")
    add(
        "--retry-minutes",
        dest="retry_delay",
        type=_minutes,
        help="the wait between price syncs",
    )

    add = command(_merge_batch, store).add_argument
    add("--batch", required=True)
    add(
        "--strict",
        action="store_true",
        help="fail on a repeated key or an unfit record",
    )

    add = command(_merge_in_database).add_argument
    add("--batch", required=True)
    add("--url", required=True, help="the JDBC address of the database")
    add(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as the user",
    )
    add("--schema", default=PriceDatabase.schema)
    add(
        "--no-merge",
        action="store_true",
        help="for a database that has no MERGE statement",
    )

    command(_update_features, store).add_argument("--bars", required=True)

    add = command(_train, store, model, symbol).add_argument
    add("--bars", required=True)
    add("--trials", type=int, default=trend_training.FULL_STUDY.trials)
    add("--seed", type=int, default=DEFAULT_SEED)
    for name, (low, high) in asdict(FULL_SPACE).items():
        flag = f"--{name.replace('_', '-')}"
        add(flag, nargs=2, type=type(low), default=(low, high), metavar=("LOW", "HIGH"))

    scoring = command(_score, store, model, symbol, output)
    scored = scoring.add_mutually_exclusive_group(required=True)
    scored.add_argument("--bars", help="a CSV folder of bars")
    scored.add_argument("--requests", help="a table of prediction requests")

    command(_train_classifier, store).add_argument("--samples", required=True)

    add = command(_stream, store, model).add_argument
    add("name", choices=STREAMS)
    add("--feed", required=True, help="the folder in which Parquet files arrive")
    add(
        "--poll-minutes",
        dest="poll_every",
        type=_minutes,
        help="keep running, at this interval",
    )
    add("--landing", help="the folder in which bulletins land")
    add("--archive", help="the folder to which loaded bulletins move")

    add = command(_query, output).add_argument
    add("name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s")
    add("--data", required=True, help="the folder of the snapshot")
    return root
