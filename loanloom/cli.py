"""Command-line interface. Run with `python -m loanloom <command>` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import (
    bronze,
    bureau_history,
    checks,
    dashboard,
    delivery,
    gold,
    incremental,
    model_inputs,
    modelling,
    profiles,
    refresh,
    silver,
)
from loanloom.session import build_session
from loanloom.sources.publish import publish_table
from loanloom.sources.warehouse import LAYERS, Warehouse
from loanloom.streaming import jobs as streams
from loanloom.streaming.plumbing import TriggerConfig

_JOB_MODULES = (
    bronze,
    profiles,
    silver,
    checks,
    gold,
    dashboard,
    model_inputs,
    modelling,
    incremental,
    bureau_history,
    streams,
)


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that build a DataFrame from a directory of raw tables, keyed by name."""

    def is_job(func: Callable) -> bool:
        signature = inspect.signature(func)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        return has_job_params and signature.return_annotation == "DataFrame"

    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func) and not name.startswith("_") and is_job(func)
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_table_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    warehouse = (
        Warehouse(spark, args.warehouse, args.name, args.table_format)
        if args.warehouse
        else None
    )
    args.action(spark, warehouse, args).show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Loan-default analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` accepts")

    def add_command(
        name: str, description: str, action: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=name != "run", help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--name", help="prefix of the warehouse's namespaces in the catalog"
        )
        subparser.add_argument(
            "--table-format", default="parquet", choices=("parquet", "orc")
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many result rows to print"
        )
        return subparser

    refresh_parser = add_command(
        "refresh",
        "build every layer from CSV files; safe to restart",
        lambda spark, warehouse, args: refresh.full_refresh(
            spark, args.source, warehouse, args.replace_schema
        ),
    )
    bronze_parser = add_command(
        "bronze",
        "load CSV files into the bronze layer",
        lambda spark, warehouse, args: bronze.build_bronze(
            spark, args.source, warehouse
        ),
    )
    silver_parser = add_command(
        "silver",
        "rebuild the silver layer from the bronze layer",
        lambda _, warehouse, args: refresh.refresh_silver(
            warehouse, args.replace_schema
        ),
    )
    for subparser in (refresh_parser, bronze_parser):
        subparser.add_argument(
            "--source", required=True, help="folder of the delivered CSV files"
        )
    for subparser in (refresh_parser, silver_parser):
        subparser.add_argument(
            "--replace-schema",
            action="store_true",
            help="let the profile's columns change",
        )

    add_command(
        "reload",
        "rebuild silver, the published profile and gold from changed bronze tables, and list the columns",
        lambda _, warehouse, args: delivery.reload_delivery(
            refresh.bronze_tables(warehouse), warehouse
        ),
    )
    add_command(
        "gold",
        "rebuild the gold layer from the customer profile",
        lambda _, warehouse, args: refresh.refresh_gold(warehouse, args.drop),
    ).add_argument(
        "--drop", nargs="+", default=(), metavar="TABLE", help="obsolete gold tables"
    )
    add_command(
        "train",
        "train, tune and select a model on the feature table",
        lambda _, warehouse, args: refresh.refresh_model(warehouse),
    )
    add_command(
        "dashboard",
        "rebuild the dashboard's tables from the gold and model layers",
        lambda _, warehouse, args: dashboard.store_dashboard(warehouse),
    )

    publish_parser = add_command(
        "publish",
        "copy the stored customer profile to an outside store",
        _publish_profile,
    )
    publish_parser.add_argument(
        "--destination", help="path, unless the format's options name the table"
    )
    publish_parser.add_argument(
        "--format", default="parquet", help="any Spark data source"
    )
    publish_parser.add_argument(
        "--option", action="append", default=[], metavar="KEY=VALUE"
    )

    derive_parser = add_command(
        "derive",
        "create or replace a table with the result of an SQL query",
        _create_derived_table,
    )
    derive_parser.add_argument(
        "table", metavar="LAYER.TABLE", help="such as gold.large_loans"
    )
    derive_parser.add_argument(
        "query",
        help="names the tables of that layer plainly, and others as <name>_<layer>.<table>",
    )

    run_parser = add_command(
        "run", "run one job on a folder of raw Parquet tables", _run_job
    )
    run_parser.add_argument(
        "job", choices=get_table_jobs(), metavar="JOB", help="see the `jobs` command"
    )
    run_parser.add_argument(
        "--tables", required=True, help="folder of raw tables, such as a bronze layer"
    )
    run_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep a stream running, such as "1 minute"'
    )
    run_parser.add_argument(
        "--replace-schema",
        action="store_true",
        help="let a guarded table's columns change",
    )
    run_parser.add_argument(
        "--promote", action="store_true", help="put a model that the job fits to use"
    )
    run_parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def _publish_profile(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame:
    options = dict(option.split("=", 1) for option in args.option)
    return publish_table(
        warehouse.silver.read_table(silver.PROFILE),
        args.destination,
        args.format,
        options,
    )


def _create_derived_table(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> DataFrame:
    layer, _, table = args.table.partition(".")
    if layer not in LAYERS or not table:
        raise SystemExit(
            f"Name the table as LAYER.TABLE, with one of these layers: {', '.join(LAYERS)}"
        )
    layers = {name: warehouse.ensure_layer(name) for name in LAYERS}
    original_database = spark.catalog.currentDatabase()
    layers[layer].use()
    try:
        return layers[layer].create_table_as(table, args.query)
    finally:
        spark.catalog.setCurrentDatabase(original_database)


def _run_job(
    spark: SparkSession, warehouse: Warehouse | None, args: argparse.Namespace
) -> DataFrame:
    job = get_table_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    if warehouse and "warehouse" not in job_params:
        raise SystemExit(f"{args.job} uses no warehouse; keep its result with --output")
    if args.every and "pace" not in job_params:
        raise SystemExit(f"{args.job} is not a stream, so --every does not apply")
    options = {
        "warehouse": warehouse,
        "pace": TriggerConfig(interval=args.every),
        "replace_schema": args.replace_schema,
        "promote": args.promote,
    }
    result_df = job(
        spark,
        args.tables,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)
