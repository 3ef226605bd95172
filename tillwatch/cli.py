"""Command-line interface for running jobs, updating a lake and inspecting its tables."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.catalog import jobs
from tillwatch.ml.experiments import run_experiment
from tillwatch.ml.tracking import Experiment
from tillwatch.operators.quality import DataQualityError
from tillwatch.plans.medallion.job import run_medallion
from tillwatch.plans.serving import build_customer_overview
from tillwatch.plans.vectors.lookup import (
    find_customer_neighbors,
    log_and_get_neighbors,
)
from tillwatch.plans.vectors.similarity import NUM_NEIGHBORS, SEARCH_PROBES
from tillwatch.session import local_session
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.lake import Lake, MissingInputError
from tillwatch.sources.scratch import temporary_scratch
from tillwatch.streaming.payment_files import PAYMENT_FILES, process_payment_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a message and status 1 on failed validation or missing input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = _session()
    with temporary_scratch(spark):
        try:
            result_df = args.execute(spark, args)
        except (DataQualityError, MissingInputError, ValueError) as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.rows, truncate=40)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = jobs()[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    if args.lake:
        if "lake" not in parameters:
            raise ValueError(f"{args.job} uses no stored tables, so it takes no --lake")
        job_kwargs["lake"] = Lake(spark, args.lake)
    for name, _, value in (setting.partition("=") for setting in args.set):
        default = parameters[name].default if name in parameters else None
        if not isinstance(default, (int, str)):
            raise ValueError(f"{args.job} has no setting {name}")
        job_kwargs[name] = type(default)(value)
    return job(spark, args.data, **job_kwargs)


def _cmd_medallion(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_medallion(Lake(spark, args.lake), args.batch, args.run_id)


def _cmd_payments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, args.lake)
    input_dir = (
        HadoopPath(spark, args.files) if args.files else lake.landing(PAYMENT_FILES)
    )
    return process_payment_files(lake, input_dir).orderBy("run_number", ascending=False)


def _cmd_customers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_customer_overview(Lake(spark, args.lake))


def _cmd_neighbours(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return log_and_get_neighbors(
        find_customer_neighbors(
            Lake(spark, args.lake), args.customer_id, args.k, args.nprobe
        )
    )


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = {name: values[0] for name, values in args.settings}
    if not {"model_type", "feature_set"} <= settings.keys():
        raise ValueError("Training needs a model_type and a feature_set")
    experiment = Experiment.begin(spark, args.data, Lake(spark, args.lake))
    return run_experiment(experiment, args.sweep, **settings)


def _parse_setting(text: str) -> tuple[str, list]:
    """Parse `name=value,...`, decoding each value as JSON and falling back to a string."""

    def parse_value(value: str):
        try:
            return json.loads(value)
        except ValueError:
            return value

    name, _, values = text.partition("=")
    return name, [parse_value(value) for value in values.split(",")]


def _cmd_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lake = Lake(spark, args.lake)
    lake.require(args.table)
    table = lake.table(args.table)
    return table.history() if args.version is None else table.read(args.version)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Lake(spark, args.lake).register_views()
    return spark.sql(args.query)


def _session() -> SparkSession:
    started_by_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if started_by_spark_submit or SparkSession.getActiveSession():
        return SparkSession.builder.getOrCreate()
    return local_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--lake", required=name != "run", help="folder of the stored tables"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
        subparser.set_defaults(execute=handler)
        return subparser

    run_parser = add_command("run", _cmd_run, "run one job")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the raw tables")
    run_parser.add_argument(
        "--set", action="append", default=[], help="a job's setting, as name=value"
    )

    medallion_parser = add_command(
        "medallion", _cmd_medallion, "take all landed sales files through to gold"
    )
    medallion_parser.add_argument(
        "--batch", required=True, help="the batch that must have arrived"
    )
    medallion_parser.add_argument(
        "--run-id", required=True, help="this run's name in the audit table"
    )

    payments_parser = add_command(
        "payments", _cmd_payments, "take new payment files through to closed windows"
    )
    payments_parser.add_argument(
        "--files", help="folder of the files, if not the lake's landing folder"
    )

    add_command(
        "customers", _cmd_customers, "describe every customer from the published stores"
    )

    neighbours_parser = add_command(
        "neighbours", _cmd_neighbours, "search the stored index for one customer"
    )
    neighbours_parser.add_argument("customer_id", type=int)
    neighbours_parser.add_argument(
        "-k", type=int, default=NUM_NEIGHBORS, help="neighbours to find"
    )
    neighbours_parser.add_argument(
        "--nprobe", type=int, default=SEARCH_PROBES, help="lists to search"
    )

    train_parser = add_command(
        "train", _cmd_train, "train and record models with settings of your choice"
    )
    train_parser.add_argument(
        "settings", nargs="+", type=_parse_setting, help="each as name=value"
    )
    train_parser.add_argument("--data", required=True, help="folder of the raw tables")
    train_parser.add_argument(
        "--sweep", type=_parse_setting, help="a setting to vary, as name=value,value"
    )

    history_parser = add_command("history", _cmd_history, "show a table's versions")
    history_parser.add_argument("table")
    history_parser.add_argument(
        "--version", type=int, help="show this version's rows instead"
    )

    add_command("sql", _cmd_sql, "query the stored tables with Spark SQL").add_argument(
        "query"
    )
    return parser
