"""Run a churn job on Spark. Paths can be anything Spark can reach, such as hdfs:// or s3a://."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from fadeout.models.classifiers import ChurnModel
from fadeout.operators.cleaning import clean_events
from fadeout.plans.best_family import score_with_best_family
from fadeout.plans.end_to_end import run_end_to_end
from fadeout.plans.feature_files import build_feature_files
from fadeout.plans.feature_store import FeatureStore, refresh_from_lines
from fadeout.plans.ingest import import_archive, ingest_files, merge_lines
from fadeout.plans.promotion import ModelStore, retrain_and_promote
from fadeout.plans.scoring import explain_listeners, score_listeners
from fadeout.plans.snapshots import build_snapshots, get_monthly_snapshot_dates
from fadeout.plans.training import train_churn_model
from fadeout.runtime import WorkingTables, open_session
from fadeout.sources.event_files import FILE_TYPES, EventFiles
from fadeout.sources.event_log import read_log
from fadeout.sources.filesystem import require_absent
from fadeout.sources.tables import MAX_BATCH_BYTES, SCHEMAS, stream_files
from fadeout.streaming.aggregates import HourlyActivity, UserState
from fadeout.streaming.clean_log import CleanLog
from fadeout.streaming.features import LiveFeatures
from fadeout.streaming.visits import Visits

# Each streaming job with the table whose schema its source has.
STREAMING_JOBS = {
    "clean-log": (CleanLog, "json_lines"),
    "hourly-activity": (HourlyActivity, "listen_log"),
    "user-state": (UserState, "listen_log"),
    "features": (LiveFeatures, "listen_log"),
    "visits": (Visits, "listen_log"),
}

ARGUMENT_HELP = {
    "events": "file, folder or pattern of raw event files",
    "log": "Parquet event log",
    "quarantine": "folder for rejected lines",
    "load_name": "name of this delivery, recorded with each event that it adds",
    "train": "Parquet feature file of the training users",
    "test": "Parquet feature file of the test users",
    "model": "folder of a saved model",
    "scores": "new Parquet folder for the scores",
    "reasons": "new Parquet folder for each user's ranked reasons",
    "models": "folder of the stored models and the record of the one in service",
    "output": "folder for the job's results and its progress",
    "table": "folder of the snapshot table",
    "base_log": "Parquet event log that the store starts from; it must not change afterwards",
    "lines": "Parquet table of landed JSON lines",
    "store": "folder of the feature store",
    "source": "folder in which Parquet files arrive: JSON lines for clean-log, otherwise events",
}


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load event files into a new log with a folder per date, setting bad lines aside."""
    ingest_files(spark, [_event_files(args)], args.log, args.quarantine)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load Parquet and delimited files into one new log, each file by its own column names."""
    inputs = [EventFiles(path, "parquet") for path in args.parquet]
    inputs += [
        EventFiles(path, "csv", args.delimiter, by_name=True) for path in args.csv
    ]
    if not inputs:
        raise SystemExit("fadeout: name the archive with --parquet or --csv")
    import_archive(spark, inputs, args.output)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add event files to a stored log without adding repeats."""
    merge_lines(
        _event_files(args).parse(spark), args.log, args.quarantine, args.load_name
    )


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn event files into labelled train and test feature files."""
    build_feature_files(spark, _event_files(args), args.train, args.test)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare and tune models on the feature files, and test the final one."""
    train_churn_model(
        spark, args.train, args.test, args.save_model, args.id_column, args.label_column
    )


def select(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the best of the six model families, and score the test users with it."""
    require_absent(spark, args.model, args.scores)
    report = score_with_best_family(
        spark, args.train, args.test, args.model, args.id_column, args.label_column
    )
    report.scores.write.parquet(args.scores)


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model on the log, and put it into service if it beats the one that is."""
    if args.install:
        ModelStore(spark, args.models).install(ChurnModel.load(spark, args.install))
    retrain_and_promote(spark, args.log, args.models)


def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the reasons for each remaining user's risk under a saved linear model."""
    require_absent(spark, args.reasons)
    explain_listeners(spark, args.model, args.log).write.parquet(args.reasons)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the users of a log who have not cancelled, with a saved model."""
    score_listeners(spark, args.model, args.log, args.scores)


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from a stored log to predictions in one job, which resumes after a stop."""
    run_end_to_end(spark, args.log, args.output)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the feature matrix as it stood on past dates."""
    events = clean_events(read_log(spark, args.log))
    build_snapshots(
        events,
        args.table,
        args.as_of or get_monthly_snapshot_dates(events),
        args.replace,
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a feature store up to date with a table of landed JSON lines."""
    store = FeatureStore(spark, args.store, read_log(spark, args.base_log))
    refresh_from_lines(
        store, spark.read.schema(SCHEMAS["json_lines"]).parquet(args.lines)
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a table from the Parquet files that arrive in a folder."""
    job, table = STREAMING_JOBS[args.name]
    source = stream_files(spark, args.source, SCHEMAS[table], args.batch_bytes)
    job(spark, args.output).start(source, args.every).awaitTermination()


def _event_files(args: argparse.Namespace) -> EventFiles:
    return EventFiles(
        args.events, args.file_type, args.delimiter, args.header, args.by_name
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="fadeout", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable, *arguments: str) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in arguments:
            command.add_argument(name, help=ARGUMENT_HELP[name])
        if "events" in arguments:
            command.add_argument("--file-type", choices=FILE_TYPES, default="json")
            command.add_argument(
                "--delimiter", default=",", help="between the fields of csv files"
            )
            command.add_argument(
                "--header", action="store_true", help="csv files have a header"
            )
            command.add_argument(
                "--by-name", action="store_true", help="find csv fields by their header"
            )
        if job in (train, select):
            command.add_argument("--id-column", default="user_id")
            command.add_argument("--label-column", default="churned")
        return command

    add(ingest, "events", "log", "quarantine")
    add(merge, "events", "log", "quarantine", "load_name")
    add(features, "events", "train", "test")
    add(train, "train", "test").add_argument("--save-model", metavar="PATH")
    add(select, "train", "test", "model", "scores")
    add(retrain, "log", "models").add_argument(
        "--install", metavar="MODEL", help="put into service first"
    )
    add(explain, "model", "log", "reasons")
    add(score, "model", "log", "scores")
    add(predict, "log", "output")
    add(refresh, "base_log", "lines", "store")

    archives = add(archive, "output")
    for file_type in ("parquet", "csv"):
        archives.add_argument(f"--{file_type}", nargs="+", default=[], metavar="PATH")
    archives.add_argument(
        "--delimiter", default=",", help="between the fields of csv files"
    )

    snapshots = add(snapshot, "log", "table")
    snapshots.add_argument(
        "--as-of", nargs="+", type=date.fromisoformat, help="default: monthly"
    )
    snapshots.add_argument(
        "--replace", action="store_true", help="build finished dates anew"
    )

    streams = add(stream)
    streams.add_argument("name", choices=STREAMING_JOBS)
    for name in ("source", "output"):
        streams.add_argument(name, help=ARGUMENT_HELP[name])
    streams.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    streams.add_argument(
        "--batch-bytes", type=int, default=MAX_BATCH_BYTES, help="input per batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Its findings go to the log."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("fadeout").setLevel(logging.INFO)
    try:
        with WorkingTables():
            args.job(open_session(f"fadeout {args.job.__name__}"), args)
    except FileExistsError as refusal:
        raise SystemExit(f"fadeout: {refusal}") from None
