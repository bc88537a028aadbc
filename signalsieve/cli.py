"""Classify particle collisions on Spark: load, prepare, train, score and report."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from signalsieve.models.catalog import SUITES
from signalsieve.models.training import MissingClassError
from signalsieve.operators import splitting
from signalsieve.operators.sampling import SAMPLE_ROWS
from signalsieve.plans import (
    dashboard,
    deployment,
    loading,
    preparation,
    publishing,
    reviews,
    suites,
    upserts,
    workflow,
)
from signalsieve.queries import ingest
from signalsieve.queries.catalog import all_queries
from signalsieve.schema import ID, SEED, SchemaError
from signalsieve.session import start_session
from signalsieve.sources import csv, storage
from signalsieve.sources.merged import ConcurrentMergeError
from signalsieve.sources.run_log import RunLog, read_any_log
from signalsieve.sources.tables import read_parquet, read_table
from signalsieve.streaming import labels, monitors, online, outcomes, routing

STREAMING_JOBS = {
    "csv-files": routing.FileIngest,
    "raw-lines": routing.LineIngest,
    "daily-counts": monitors.DailyClassCounts,
    "feature-summary": monitors.LiveFeatureSummary,
    "scoring": routing.SignalSelection,
    "outcome-counts": outcomes.LiveOutcomeCounts,
    "label-completion": labels.LabelCompletion,
    "best-runs": monitors.BestRuns,
    "online-model": online.OnlineLogistic,
}

# Faults of the input or of the call, which a message explains better than a traceback.
EXPECTED_ERRORS = (
    storage.MissingInputError,
    storage.OverlapError,
    ConcurrentMergeError,
    SchemaError,
    MissingClassError,
    workflow.UnfinishedStageError,
)

Arguments = argparse.Namespace

log = logging.getLogger(__name__)


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each CSV file's size, and the width and label of its first line."""
    if args.archived:
        return ingest.raw_file_check(spark, args.source).orderBy("delivery_id")
    return loading.check_csv(spark, args.source).orderBy("file_name")


def load(spark: SparkSession, args: Arguments) -> None:
    """Load headerless CSV files, plain or gzipped, into a Parquet table and a head sample."""
    loading.load_csv(
        spark, args.source, args.table, args.sample, args.files, args.sample_rows
    )


def prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write train and test tables of scaled feature vectors, and show the rows of each label."""
    storage.require_disjoint_paths(spark, args.table, args.prepared)
    rows = read_parquet(spark, args.table, "typed table")
    return preparation.prepare(
        rows, args.prepared, args.files, args.fit_on_train
    ).label_counts


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and measure a suite of classifiers, and log each one as it ends."""
    if args.sample:
        mode = "sample"
        sides = splitting.split_train_test(suites.read_sample(spark, args.prepared))
    else:
        mode = "full"
        sides = preparation.read_splits(spark, args.prepared)
    options = suites.RunOptions(
        seed=args.seed,
        parallelism=args.parallelism,
        resume=args.resume,
        model_folder=args.models,
        rank_by=args.rank_by,
    )
    run_log = RunLog(spark, args.run_log)
    outcome = suites.run_suite(SUITES[args.suite], *sides, mode, run_log, options)
    return (outcome.complete() if args.strict else outcome).metrics(spark)


def baseline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and log the baseline logistic regression on the head sample."""
    rows = suites.read_sample(spark, args.sample)
    return suites.run_baseline(rows, RunLog(spark, args.run_log)).metrics(spark)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's four CSV files."""
    rows = read_parquet(spark, args.table, "typed table")
    dashboard.export_reports(rows, args.run_log, args.folder, args.all_columns)


def run(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run all stages from raw CSV to the dashboard, skipping those that have finished."""
    stages = workflow.Workflow(spark, args.source, args.folder, args.archived)
    stages.run(args.stage)
    return None if args.stage else stages.results()


def publish(spark: SparkSession, args: Arguments) -> None:
    """Turn saved models into the two tables from which the scoring jobs read them."""
    scaler = preparation.read_scaler(spark, args.prepared) if args.prepared else None
    publishing.publish_models(
        spark, publishing.load_saved_models(spark, args.models), args.data_dir, scaler
    )


def predict(spark: SparkSession, args: Arguments) -> None:
    """Store saved models' output for the test rows, for the evaluation queries to read."""
    models = publishing.load_saved_models(spark, args.models)
    _, test = preparation.read_splits(spark, args.prepared)
    publishing.store_predictions(models, test, args.predictions, args.run_id)


def deploy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and log the four full-data models, and store the best together with its scaler."""
    run_log = RunLog(spark, args.run_log)
    outcome = deployment.deploy_best(
        workflow.MODELS, args.prepared, run_log, args.deployed
    )
    return outcome.metrics(spark)


def classify(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score CSV lines, labelled or not, with the deployed model, and set the unsound ones aside."""
    storage.require_disjoint_paths(spark, args.source, args.deployed, args.folder)
    found = loading.read_completed_files(spark, args.source)
    deployed = deployment.load(spark, args.deployed)
    return deployment.classify_lines(
        csv.assign_line_ids(found), deployed, args.folder, [ID, "file_name"]
    ).scored


def adopt(spark: SparkSession, args: Arguments) -> None:
    """Take the entries of an older log over into the run log."""
    RunLog(spark, args.run_log).adopt(read_any_log(spark, args.history))


def evaluate(spark: SparkSession, args: Arguments) -> None:
    """Measure every run and model of a predictions table, and add the results to the run log."""
    predictions = read_parquet(spark, args.predictions, "predictions table")
    reviews.log_evaluations(predictions, RunLog(spark, args.run_log))


def review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit, blend or recalibrate the stored predictions, and keep the resulting tables."""
    predictions = read_table(spark, args.data_dir, "predictions")
    if args.kind == "audit":
        collisions = read_table(spark, args.data_dir, "collisions")
        return reviews.audit(predictions, collisions, args.folder)
    job = reviews.blend if args.kind == "blend" else reviews.recalibrate
    return job(predictions, args.folder)


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new deliveries, log entries or predictions into a table of the current ones."""
    return upserts.upsert_from_source(spark, args.data_dir, args.kind, args.folder)


def relayout(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the typed table into evenly filled Parquet files."""
    return loading.relayout(
        read_parquet(spark, args.table, "typed table"), args.folder, args.files
    )


def unload(spark: SparkSession, args: Arguments) -> None:
    """Write the typed table out as gzipped headerless CSV files, without loss."""
    csv.write_measurements(read_parquet(spark, args.table, "typed table"), args.folder)


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job from where it last stopped."""
    return STREAMING_JOBS[args.job](spark, args.folder, args.interval).run_on(
        args.data_dir
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run one of the ready-made queries over a data folder."""
    result = all_queries()[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def queries() -> None:
    """List the ready-made queries and what each is for."""
    for name, function in all_queries().items():
        print(f"{name:30}{function.__doc__}")


LOCATION_HELP = {
    "source": "CSV file, folder or pattern",
    "table": "Parquet folder of the typed table",
    "sample": "Parquet folder of the head sample",
    "prepared": "folder of the train and test tables",
    "run_log": "folder of the run log",
    "history": "an older log: a .csv file with a header, or a Parquet table",
    "models": "folder of saved models",
    "deployed": "folder of the deployed model",
    "predictions": "folder of the predictions table",
    "data_dir": "folder that holds the tables as <name>.parquet",
    "folder": "folder for the output",
}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. Each one's docstring is its help."""
    parser = argparse.ArgumentParser(prog="signalsieve", description=__doc__)
    option = parser.add_argument
    option(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="Spark setting, KEY=VALUE",
    )
    option(
        "--show", type=int, default=50, help="rows of a result to print (default: 50)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *locations: str, **choices: Sequence[str]) -> Callable:
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.description = command.__doc__
        sub.set_defaults(command=command)
        for name, allowed in choices.items():
            sub.add_argument(
                name, choices=allowed, metavar=name, help=", ".join(allowed)
            )
        for name in locations:
            sub.add_argument(name, help=LOCATION_HELP[name])
        return sub.add_argument

    option = add(check, "source")
    option(
        "--archived",
        action="store_true",
        help="source holds deliveries and raw_lines tables",
    )

    option = add(load, "source", "table", "sample")
    option(
        "--files",
        type=int,
        default=loading.TABLE_FILES,
        help="files; 0 spares the shuffle",
    )
    option(
        "--sample-rows", type=int, default=SAMPLE_ROWS, help="rows of the head sample"
    )

    option = add(prepare, "table", "prepared")
    option(
        "--files",
        type=int,
        default=preparation.FILES_PER_SPLIT,
        help="files of each side, or 0",
    )
    option(
        "--fit-on-train",
        action="store_true",
        help="keep test rows out of the scaler's fit",
    )

    option = add(train, "prepared", "run_log")
    option(
        "--sample",
        action="store_true",
        help="the input is a head sample; train on it unscaled",
    )
    option(
        "--suite",
        choices=list(SUITES),
        default="all",
        help="which classifiers to train",
    )
    option("--seed", type=int, default=SEED, help="seed of the tree models")
    option("--parallelism", type=int, default=1, help="models to train at once")
    option(
        "--resume",
        action="store_true",
        help="skip models already logged for these rows",
    )
    option(
        "--strict", action="store_true", help="end with an error if any model failed"
    )
    option("--models", help="save the fitted models in this folder")
    option(
        "--rank-by",
        choices=["probability", "raw"],
        default="probability",
        help="area scores",
    )

    add(baseline, "sample", "run_log")

    option = add(export, "table", "run_log", "folder")
    option(
        "--all-columns",
        action="store_true",
        help="pass on the log's further columns too",
    )

    option = add(run, "source", "folder")
    option(
        "--stage", choices=workflow.STAGES, help="run only this stage, finished or not"
    )
    option("--archived", action="store_true", help="source is a raw_lines table")

    option = add(publish, "models", "data_dir")
    option(
        "--prepared", help="the prepared folder that the models were trained on, if any"
    )

    option = add(predict, "models", "prepared", "predictions")
    option("--run-id", type=int, required=True, help="number to store the run under")

    add(deploy, "prepared", "run_log", "deployed")
    add(classify, "source", "deployed", "folder")
    add(adopt, "history", "run_log")
    add(evaluate, "predictions", "run_log")
    add(review, "data_dir", "folder", kind=["audit", "blend", "recalibrate"])
    add(merge, "data_dir", "folder", kind=upserts.MERGE_SOURCES)

    option = add(relayout, "table", "folder")
    option("--files", type=int, default=loading.TABLE_FILES, help="files to write")

    add(unload, "table", "folder")

    option = add(stream, "data_dir", "folder", job=list(STREAMING_JOBS))
    option(
        "--interval", help="keep running, and look for new files this often: '1 minute'"
    )

    option = add(query, "data_dir", name=list(all_queries()))
    option("--output", help="write the whole result to this new Parquet folder")

    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(arguments)
    if args.command is queries:
        queries()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = start_session(f"signalsieve {args.command.__name__}", dict(args.conf))
    try:
        result = args.command(spark, args)
    except EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(args.show, truncate=False)
    return 0
