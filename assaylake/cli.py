"""Command-line interface: `load`, `open`, `step`, `stage`, `clean`, `run`, `list` and `superseded`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from assaylake import __version__
from assaylake.jobs import all_jobs
from assaylake.plans.cleaning import clean_table
from assaylake.plans.etl import (
    OPTIONAL_STEPS,
    STEPS,
    InputSources,
    EtlPipeline,
    run_etl,
)
from assaylake.plans.ingest import READERS, load_table
from assaylake.plans.runs import CodeVersion, Run
from assaylake.schemas import AD_HOC_RUN_ID, CLEANING_THRESHOLD
from assaylake.session import build_session
from assaylake.sources.database import Database
from assaylake.sources.store import TableStore
from assaylake.sources.warehouse import Warehouse

FINALIZE = "finalize"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    options.command(options)


def _cmd_load(options: argparse.Namespace) -> None:
    spark = build_session()
    manifest = run_etl(
        _build_deliveries(options),
        Warehouse(spark, options.warehouse),
        CodeVersion(options.de_version, options.git_commit),
        tables=_build_database(spark, options),
        resume=options.resume,
        also=options.also,
    )
    _show_manifest(manifest)


def _cmd_open(options: argparse.Namespace) -> None:
    spark = build_session()
    version = CodeVersion(options.de_version, options.git_commit)
    run = Run.start(Warehouse(spark, options.warehouse), version, options.resume)
    EtlPipeline(run, tables=_build_database(spark, options)).announce()
    print(run.run_id)


def _cmd_step(options: argparse.Namespace) -> None:
    spark = build_session()
    run = Run.join(Warehouse(spark, options.warehouse), options.run_id)
    pipeline = EtlPipeline(
        run, _build_deliveries(options), _build_database(spark, options)
    )
    if options.step == FINALIZE:
        _show_manifest(pipeline.finalize())
    else:
        pipeline.do(options.step)


def _cmd_stage(options: argparse.Namespace) -> None:
    store = _build_store(options)
    load_table(
        store,
        options.table,
        READERS[options.format](store.spark, options.path),
        options.run_id,
    )
    store.read(options.table).show(options.preview)


def _clean(options: argparse.Namespace) -> None:
    clean_table(
        _build_store(options),
        options.table,
        options.column,
        options.threshold,
        preview=options.preview,
    )


def _cmd_run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    if options.run_id is not None and "run_id" not in parameters:
        raise SystemExit(f"{options.job} takes no run id")
    optional_args = {"output_dir": options.output_dir, "run_id": options.run_id}
    job_kwargs = {
        name: value
        for name, value in optional_args.items()
        if value is not None and name in parameters
    }

    spark = build_session()
    result = job(spark, options.data_dir, **job_kwargs)
    if options.output_dir and "output_dir" not in parameters:
        warehouse = Warehouse(spark, options.output_dir)
        result = warehouse.read(warehouse.replace(options.job, result).table_name)
    result.show(options.preview)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _cmd_superseded(options: argparse.Namespace) -> None:
    for table in Warehouse(build_session(), options.warehouse).tables():
        for folder in table.superseded_folders():
            print(folder)


def _show_manifest(manifest: DataFrame) -> None:
    manifest.select("run_id", "table_name", "row_count", "path").show(truncate=False)


def _build_deliveries(options: argparse.Namespace) -> InputSources:
    return InputSources(
        **{field.name: getattr(options, field.name) for field in fields(InputSources)}
    )


def _build_store(options: argparse.Namespace) -> TableStore:
    spark = build_session()
    return _build_database(spark, options) or Warehouse(spark, options.warehouse)


def _build_database(
    spark: SparkSession, options: argparse.Namespace
) -> Database | None:
    if not options.jdbc_url:
        return None
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(spark, options.jdbc_url, properties, options.jdbc_schema)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assaylake", description="Load, check and analyse protein assay data."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _cmd_load, "load one set of deliveries as a run")
    load_parser.add_argument(
        "--also",
        nargs="+",
        choices=OPTIONAL_STEPS,
        default=(),
        help="optional steps to include",
    )

    open_parser = add_command("open", _cmd_open, "register a run and print its id")

    step_parser = add_command("step", _cmd_step, "do one step of the open run")
    step_parser.add_argument("step", choices=(*STEPS, FINALIZE))
    step_parser.add_argument(
        "--run-id", type=int, required=True, help="the id that `open` printed"
    )

    stage_parser = add_command(
        "stage", _cmd_stage, "load files of any layout into a table of their own"
    )
    stage_parser.add_argument("table")
    stage_parser.add_argument("format", choices=READERS)
    stage_parser.add_argument("path", help="a file or a folder of them")
    stage_parser.add_argument(
        "--run-id", type=int, default=AD_HOC_RUN_ID, help="run to tag the rows with"
    )

    clean_parser = add_command(
        "clean", _clean, "store a table's rows above a threshold as cleaned_<table>"
    )
    clean_parser.add_argument("table")
    clean_parser.add_argument("column")
    clean_parser.add_argument("--threshold", type=float, default=CLEANING_THRESHOLD)

    run_parser = add_command("run", _cmd_run, "run one job on a data folder")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name shown by `list`"
    )
    run_parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of <table>.parquet inputs, or a warehouse",
    )
    run_parser.add_argument(
        "--output-dir", help="warehouse to keep the job's tables in"
    )
    run_parser.add_argument(
        "--run-id", type=int, help="run to tag the rows with, for jobs that tag them"
    )

    add_command("list", _cmd_list, "list the jobs")

    superseded_parser = add_command(
        "superseded", _cmd_superseded, "list the folders that hold no current rows"
    )
    superseded_parser.add_argument(
        "--warehouse", required=True, help="a warehouse that no job is writing to"
    )

    for command in (load_parser, open_parser, step_parser):
        command.add_argument(
            "--warehouse",
            required=True,
            help="folder for the registry, the manifest and the tables",
        )
        command.add_argument("--jdbc-url", help="keep the tables in this database")
    for command in (load_parser, open_parser):
        command.add_argument(
            "--de-version", default=__version__, help="code version to record"
        )
        command.add_argument("--git-commit", help="commit to record")
        command.add_argument(
            "--resume",
            action="store_true",
            help="carry on with the last run if it did not finish",
        )
    for command in (load_parser, step_parser):
        _add_delivery_options(command, required=command is load_parser)
    for command in (stage_parser, clean_parser):
        store_group = command.add_mutually_exclusive_group(required=True)
        store_group.add_argument("--warehouse", help="folder that holds the table")
        store_group.add_argument("--jdbc-url", help="database that holds the table")
    for command in (load_parser, open_parser, step_parser, stage_parser, clean_parser):
        command.add_argument(
            "--jdbc-schema", help="schema of the tables in the database"
        )
        command.add_argument(
            "--jdbc-properties",
            type=Path,
            help="JSON file of JDBC properties, such as the user",
        )
    for command in (stage_parser, clean_parser, run_parser):
        command.add_argument(
            "--preview", type=int, default=10, help="number of result rows to print"
        )
    return parser


def _add_delivery_options(command: argparse.ArgumentParser, required: bool) -> None:
    command.add_argument(
        "--binding",
        required=required,
        help="CSV file, folder of them, or Parquet table of files",
    )
    command.add_argument(
        "--proteins",
        required=required,
        help="JSON file, folder of them, or Parquet table of files",
    )
    command.add_argument("--in-vivo", required=required, help="Parquet file or folder")
    command.add_argument(
        "--json-lines",
        action="store_true",
        help="the protein files hold one record per line",
    )
    command.add_argument(
        "--multi-line-csv",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail if any file is rejected"
    )
    command.add_argument(
        "--keep-new-columns",
        action="store_true",
        help="also load columns beyond the declared ones",
    )
