"""Refresh a warehouse, build the report, ask SQL questions or run a single job."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallywing.functions.csv_fields import Dialect
from tallywing.plans import models, reports
from tallywing.plans.deliveries import DELIVERIES, Delivery
from tallywing.plans.refresh import REPLICATED_TABLES, refresh
from tallywing.plans.replication import support_snapshot
from tallywing.session import build_session
from tallywing.sources.datasets import SCHEMAS, read_table
from tallywing.sources.jdbc import JdbcDatabase
from tallywing.sources.warehouse import Warehouse

_JOB_MODULES = (
    "plans.queries",
    "quality.queries",
    "incremental.queries",
    "analytics.queries",
    "learning.queries",
    "streaming.queries",
    "plans.steps",
)
_MANIFEST_SCHEMA = (
    "archive_id bigint, dataset string, address string, description string"
)
_CREDENTIAL_ENV_VARS = {
    "user": "TALLYWING_DB_USER",
    "password": "TALLYWING_DB_PASSWORD",
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a data directory, keyed by name."""
    modules = (import_module(f"tallywing.{name}") for name in _JOB_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_sources(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    if options.warehouse:
        return {
            name: Warehouse(spark, options.warehouse).read(name)
            for name in models.SOURCE_COLUMNS
        }
    return {
        name: read_table(spark, options.data, name) for name in models.SOURCE_COLUMNS
    }


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.manifest:
        archives = spark.read.csv(
            options.manifest, _MANIFEST_SCHEMA, header=True, escape='"', mode="FAILFAST"
        )
    else:
        archives = read_table(spark, options.data, "zip_archives")
    if options.jdbc_url:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        read_database = JdbcDatabase(spark, options.jdbc_url, credentials).read
    else:
        read_database = support_snapshot(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse, options.database)
    overrides = [
        Delivery(table, tuple(datasets.split(","))) for table, datasets in options.load
    ]
    dialect = Dialect(options.delimiter, header=not options.no_header)
    deliveries = [
        replace(delivery, dialect=dialect, by_name=options.by_header)
        for delivery in overrides or DELIVERIES
    ]
    replicas = dict(options.copy) or REPLICATED_TABLES
    return refresh(
        archives,
        read_database,
        warehouse,
        not options.start_over,
        deliveries,
        replicas,
        options.only,
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    sources = _read_sources(spark, options)
    observations = models.all_birds(
        sources["birds"], sources["sites"], sources["species"]
    )
    posts = spark.read.schema(SCHEMAS["posts"]).parquet(options.posts)
    return reports.describe_report(
        reports.build_report(observations, posts, options.folder)
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    models.register_temp_views(spark, _read_sources(spark, options))
    return spark.sql(options.query)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = (
        {"warehouse": Warehouse(spark, options.warehouse)} if options.warehouse else {}
    )
    return discover_jobs()[options.job](spark, options.data, **job_kwargs)


def _assignment(text: str) -> tuple[str, str]:
    key, value = text.split("=")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallywing", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that `run` knows")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--out",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_source_arguments(subparser: argparse.ArgumentParser) -> None:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--warehouse", help="read the tables that a refresh loaded into this folder"
        )
        source_group.add_argument(
            "--data", help="read the source tables of this data folder"
        )

    refresh_cmd = add_command(
        "refresh",
        _refresh,
        "rebuild all tables and models, or finish a refresh that stopped",
    )
    refresh_cmd.add_argument("warehouse", help="the folder of the tables")
    refresh_cmd.add_argument(
        "--database",
        default="tallywing",
        help="the catalog database of tables and models",
    )
    refresh_cmd.add_argument(
        "--manifest", help="a CSV file of archive_id, dataset, address and description"
    )
    refresh_cmd.add_argument(
        "--jdbc-url",
        help=f"the support database; see {' and '.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    refresh_cmd.add_argument(
        "--data", help="a data folder, for whichever of the two is not given"
    )
    refresh_cmd.add_argument(
        "--start-over",
        action="store_true",
        help="ignore what a stopped refresh had finished",
    )
    kv_kwargs = {"type": _assignment, "action": "append", "default": []}
    refresh_cmd.add_argument(
        "--load",
        metavar="TABLE=DATASET,...",
        help="load these tables instead",
        **kv_kwargs,
    )
    refresh_cmd.add_argument(
        "--copy",
        metavar="SCHEMA.TABLE=COPY",
        help="replicate these tables instead",
        **kv_kwargs,
    )
    refresh_cmd.add_argument(
        "--only",
        nargs="+",
        help="rebuild only these tables or models, and what depends on them",
    )
    refresh_cmd.add_argument(
        "--by-header",
        action="store_true",
        help="stack files by column name, not by position",
    )
    refresh_cmd.add_argument(
        "--delimiter",
        default=",",
        help="the character between the fields of the delivered files",
    )
    refresh_cmd.add_argument(
        "--no-header", action="store_true", help="the delivered files start with data"
    )

    report_cmd = add_command("report", _report, "write the report's six datasets")
    report_cmd.add_argument("folder", help="the folder of the datasets")
    report_cmd.add_argument(
        "--posts", required=True, help="the Parquet table of social posts"
    )
    add_source_arguments(report_cmd)

    sql_cmd = add_command(
        "sql", _sql, "answer a query over the three models and their four sources"
    )
    sql_cmd.add_argument("query")
    add_source_arguments(sql_cmd)

    run_cmd = add_command("run", _run, "run one job over a data folder")
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="job")
    run_cmd.add_argument("--data", required=True, help="the data folder")
    run_cmd.add_argument(
        "--warehouse",
        help="a lasting folder for what the job stores; a stream resumes from it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command-line interface."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:28} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return
    if options.command == "refresh" and not (
        options.data or (options.manifest and options.jdbc_url)
    ):
        parser.error(
            "refresh needs --manifest and --jdbc-url, or --data in place of either"
        )
    if options.command == "run" and options.warehouse:
        if (
            "warehouse"
            not in inspect.signature(discover_jobs()[options.job]).parameters
        ):
            parser.error(f"{options.job} takes no --warehouse")

    result = options.action(SparkSession.getActiveSession() or build_session(), options)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=60)
