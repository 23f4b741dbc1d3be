"""Command-line interface with one subcommand per job, all operating on a single warehouse directory."""

from __future__ import annotations

import csv
import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame

from hirelake.entities import COMPANIES, ENTITIES, FACETS, OFFERS, STUDENTS
from hirelake.jobs.audit import quarantine_invalid_offers, run_audit
from hirelake.jobs.backfill import backfill_fact
from hirelake.jobs.build import attach_raw_tables, build_warehouse, compact_table
from hirelake.jobs.delivery import process_delivery
from hirelake.jobs.erasure import erase_classes
from hirelake.jobs.load import create_raw_tables, load_landing
from hirelake.jobs.predict import score_offers, train_models
from hirelake.jobs.publish import publish_catalog
from hirelake.jobs.refresh import refresh_warehouse
from hirelake.jobs.rollback import withdraw_delivery
from hirelake.jobs.serve import refresh_dashboard
from hirelake.plans import checks, diagnostics, expectations, explorer
from hirelake.plans.catalog import count_rows_by_relation
from hirelake.plans.layers import Layers
from hirelake.plans.reports import REPORTS
from hirelake.plans.triage import FILE_TRIAGE_SQL
from hirelake.reader import Reader
from hirelake.session import create_session
from hirelake.sources.export import export_csv
from hirelake.sources.inputs import SCHEMAS, InputTables
from hirelake.sources.landing import LandingZone
from hirelake.sources.warehouse import Warehouse
from hirelake.streaming import late_parents, live_tables, monitor
from hirelake.streaming.ingest import ingest_files
from hirelake.streaming.replay import read_raw_stream
from hirelake.streaming.sink import MAX_BATCH_BYTES

# Streaming job name -> (source entities, job function).
STREAMS = {
    "students": ([STUDENTS], live_tables.maintain_clean_students),
    "companies": ([COMPANIES], live_tables.maintain_dim_company),
    "fact": ([OFFERS], live_tables.maintain_fact),
    "kpis": ([OFFERS], live_tables.maintain_company_kpis),
    "monitor": ([OFFERS], monitor.monitor_offers),
    "cleaned": (ENTITIES, late_parents.maintain_clean_tables),
}


def _print_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated text, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    row_iter = df.toLocalIterator()
    if (first_row := next(row_iter, None)) is None:
        print("No rows.")
    else:
        writer.writerows(chain([map(str.upper, df.columns), first_row], row_iter))


def _output_result(df: DataFrame, args: Namespace) -> None:
    df = df if args.limit is None else df.limit(args.limit)
    if args.to:
        export_csv(df, args.to)
    else:
        _print_rows(df)


def _report_failures(results_df: DataFrame, failure_condition: str) -> int:
    """Print one row per check and return the number matching the SQL predicate `failure_condition`."""
    results_pdf = results_df.selectExpr(
        "*", f"{failure_condition} AS failed"
    ).toPandas()
    print(results_pdf.drop(columns="failed").to_string(index=False))
    return int(results_pdf["failed"].sum())


def _read_delivery_notes(warehouse: Warehouse, path: str | None) -> DataFrame | None:
    return (
        None
        if path is None
        else warehouse.spark.read.schema(SCHEMAS["delivery_notes"]).parquet(path)
    )


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the raw tables with all landed CSV files."""
    audit_df = load_landing(
        warehouse.spark,
        args.landing,
        warehouse.root,
        _read_delivery_notes(warehouse, args.notes),
    )
    _print_rows(
        diagnostics.summarize_deliveries(audit_df).orderBy("batch_id", "entity")
    )


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Append the landed CSV files that haven't been loaded yet."""
    create_raw_tables(warehouse)
    landing_zone = LandingZone(warehouse.spark, args.landing)
    while True:
        ingest_files(
            landing_zone,
            warehouse,
            _read_delivery_notes(warehouse, args.notes),
            batch_bytes=args.batch_bytes,
        )
        if args.every is None:
            return
        time.sleep(args.every)


def attach(warehouse: Warehouse, args: Namespace) -> None:
    """Use existing raw_NAME.parquet tables as the raw tables, without copying them."""
    attach_raw_tables(warehouse, InputTables(warehouse.spark, args.folder))


def build(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild every layer from the raw tables."""
    _print_rows(count_rows_by_relation(build_warehouse(warehouse, args.run_id)))


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Clean the raw tables, snapshot students and companies, and merge changed offers into the fact table."""
    _print_rows(refresh_warehouse(warehouse, args.at, args.run_id)["executive_summary"])


def deliver(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest newly landed files and refresh the warehouse in a single run."""
    landing_zone = LandingZone(warehouse.spark, args.landing)
    _print_rows(
        process_delivery(
            landing_zone,
            warehouse,
            _read_delivery_notes(warehouse, args.notes),
            args.at,
        )["executive_summary"]
    )


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill missed runs by merging into the fact table once per cutoff."""
    _print_rows(backfill_fact(warehouse, args.cutoffs, args.run_id).orderBy("run_no"))


def audit(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data-quality checks, store their violations and quarantine the offers that cleaning drops."""
    failure_count = _report_failures(
        checks.summarize_check_results(run_audit(warehouse, args.run_id)).orderBy(
            "check_no"
        ),
        "status = 'FAILED'",
    )
    quarantine_invalid_offers(warehouse)
    return failure_count if args.strict else 0


def verify(warehouse: Warehouse, args: Namespace) -> int:
    """Run the declared column tests and release checks; exit with an error if any fail."""
    layers = Layers.of(warehouse.latest())
    test_results_df = expectations.get_column_test_results(layers).orderBy(
        "model", "column_name", "test"
    )
    failed_test_count = _report_failures(test_results_df, "status = 'FAIL'")
    return failed_test_count + _report_failures(
        expectations.release_checks(layers), "NOT passed"
    )


def dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the tables behind the dashboard pages."""
    _print_rows(refresh_dashboard(warehouse).groupBy("chart").count().orderBy("chart"))


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the offer explorer rows that match the facet filters to a new directory of CSV files."""
    visible_df = Reader(warehouse, args.role).sql("SELECT * FROM offer_explorer")
    layers = Layers(warehouse.spark, {"offer_explorer": visible_df})
    export_csv(
        explorer.filter_offers(
            layers, {facet: getattr(args, facet) for facet in FACETS}
        ),
        args.folder,
    )


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query against the relations the role can read and print the result."""
    _output_result(Reader(warehouse, args.role).sql(args.query), args)


def triage(warehouse: Warehouse, args: Namespace) -> None:
    """List files that were incomplete, were skipped or had records rejected by the latest audit."""
    _output_result(
        Reader(warehouse, "ROLE_ETL")
        .sql(FILE_TRIAGE_SQL)
        .where("needs_attention")
        .orderBy("file_name"),
        args,
    )


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Register the latest release in Spark's catalog, in the schemas bronze, silver, gold and sem."""
    print(*publish_catalog(warehouse.latest(), args.prefix).values(), sep="\n")


def withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back a faulty delivery in every layer and print the affected offer lines."""
    _output_result(withdraw_delivery(warehouse, args.batch_id), args)


def erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase names and birth dates for the given graduating classes and list the old directories you must then delete."""
    for folder in erase_classes(warehouse, args.classes):
        print(folder)


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Store a report as the table report_NAME and print it."""
    with warehouse.update() as update:
        report_df = update.replace(
            f"report_{args.name}", REPORTS[args.name](Layers.of(update))
        )
    _output_result(report_df, args)


def tables(warehouse: Warehouse, args: Namespace) -> None:
    """List the stored tables."""
    print(*sorted(warehouse.latest()), sep="\n")


def show(warehouse: Warehouse, args: Namespace) -> None:
    """Print a relation, such as load_audit or rejects, with the role's access policies applied."""
    _output_result(
        Reader(warehouse, args.role).sql(f"SELECT * FROM {args.table}"), args
    )


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Update a live table by streaming raw Parquet files from one subdirectory per entity."""
    entities, job = STREAMS[args.job]
    input_streams = (
        read_raw_stream(
            warehouse.spark, entity, f"{args.folder}/{entity.folder}", args.batch_bytes
        )
        for entity in entities
    )
    job(
        *input_streams, warehouse, args.every and f"{args.every} seconds"
    ).awaitTermination()


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train the acceptance and package models and save them to a new directory."""
    train_models(Layers.of(warehouse.latest()), args.folder, args.before)


def score(warehouse: Warehouse, args: Namespace) -> None:
    """Score offers with the saved models and write the results to offer_scores."""
    score_offers(warehouse, args.folder, args.since)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a table into evenly sized files."""
    compact_table(warehouse, args.table)


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the directories that can be deleted once no jobs or readers are active."""
    for folder in warehouse.unused_folders():
        print(folder)


FACET_OPTIONS = tuple(f"--{facet.replace('_', '-')}" for facet in FACETS)
ARGUMENTS = {
    "landing": {"help": "the folder into which senders deliver"},
    "cutoffs": {
        "nargs": "+",
        "type": datetime.fromisoformat,
        "help": "a run sees the rows loaded before its cutoff",
    },
    "name": {"choices": REPORTS, "metavar": "name", "help": "one of %(choices)s"},
    "classes": {"nargs": "+", "type": int, "help": "graduation years"},
    "job": {"choices": STREAMS},
    "--notes": {
        "help": "a Parquet table of announced totals: file_name, expected_rows"
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running at this interval",
    },
    "--batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "how much of a backlog one batch takes",
    },
    "--limit": {"type": int, "help": "give only so many rows (default: all)"},
    "--to": {
        "metavar": "FOLDER",
        "help": "write the rows to a new folder of CSV files instead of printing them",
    },
    "--prefix": {"default": "", "help": "put this before the name of each schema"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the time of the run in UTC (default: now)",
    },
    "--run-id": {"help": "give the same id again to resume a run that stopped"},
    "--strict": {"action": "store_true", "help": "fail if any check has violations"},
    "--role": {
        "default": "ROLE_ANALYST",
        "help": "whose grants and policies apply (default: %(default)s)",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "learn from the offers made before this day",
    },
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "score the offers made since this day",
    },
    **dict.fromkeys(FACET_OPTIONS, {"nargs": "+", "metavar": "VALUE"}),
}
COMMANDS = {
    deliver: ("landing", "--notes", "--at"),
    ingest: ("landing", "--notes", "--every", "--batch-bytes"),
    load: ("landing", "--notes"),
    attach: ("folder",),
    refresh: ("--at", "--run-id"),
    build: ("--run-id",),
    backfill: ("run_id", "cutoffs"),
    publish: ("--prefix",),
    withdraw: ("batch_id", "--limit", "--to"),
    erase: ("classes",),
    audit: ("--strict", "--run-id"),
    triage: ("--limit", "--to"),
    verify: (),
    dashboard: (),
    report: ("name", "--limit", "--to"),
    export: ("folder", "--role", *FACET_OPTIONS),
    sql: ("query", "--role", "--limit", "--to"),
    stream: ("job", "folder", "--every", "--batch-bytes"),
    train: ("folder", "--before"),
    score: ("folder", "--since"),
    tables: (),
    show: ("table", "--role", "--limit", "--to"),
    compact: ("table",),
    unused: (),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hirelake", description="A campus-recruitment warehouse on Spark."
    )
    parser.add_argument(
        "warehouse",
        help="the warehouse's folder, on any file system that Spark can reach",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS.get(name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it reports failed checks."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    failure_count = args.run(Warehouse(create_session(), args.warehouse), args)
    return 1 if failure_count else 0
