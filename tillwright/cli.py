"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

import inspect
import json
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from tillwright.functions.dates import date_argument
from tillwright.jobs import extraction, ingestion, intake, reports, serving, summaries
from tillwright.operators.conventions import CONVENTIONS, CalculationRules
from tillwright.operators.selection import select_drawers
from tillwright.plans.catalog import PLANS
from tillwright.schemas import DRAWER_KEY, SchemaError
from tillwright.session import build_session
from tillwright.sources.database import Database
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table
from tillwright.sources.tsv import export_tsv
from tillwright.streaming import activity, alerts, current, matching, requests


def query(
    inputs: InputTables,
    output: str,
    name: str,
    run_time: datetime,
    store: str | None = None,
    day: date | None = None,
    ws: str | None = None,
    limit: Decimal | None = None,
    tsv: bool = False,
) -> None:
    """Run a predefined query and write the result under its name, optionally filtered by store, day or workstation."""
    filters = {"store": store, "day": day, "ws": ws}
    has_filters = any(value is not None for value in filters.values())
    options = {
        "run_time": run_time,
        "limit": limit,
        "selections": {"selected": filters} if has_filters else None,
    }
    parameters = inspect.signature(PLANS[name]).parameters
    plan_kwargs = {
        option: value
        for option, value in options.items()
        if option in parameters and value is not None
    }
    result = PLANS[name](inputs.spark, inputs.folder, **plan_kwargs)
    for column, value in zip(DRAWER_KEY, filters.values()):
        if value is not None and column not in result.columns:
            raise SchemaError(f"{name} has no column {column} to select by")
    result = select_drawers(result, **filters)
    if tsv:
        export_tsv(result, f"{output}/{name}")
    else:
        Table(inputs.spark, f"{output}/{name}").replace(result)


def list_queries() -> None:
    """List the predefined queries with a one-line description of each."""
    sys.stdout.write(
        "".join(
            f"{name:26}{_get_help_text(PLANS[name]).splitlines()[0]}\n"
            for name in sorted(PLANS)
        )
    )


def fetch(
    spark: SparkSession, output: str, file_name: str, table: str = "receipts"
) -> None:
    """Print a stored receipt or document."""
    sys.stdout.write(reports.Outputs(spark, f"{output}/{table}").fetch(file_name))


COMMANDS: dict[str, Callable] = {
    "validate": intake.validate_till_rows,
    "ingest": ingestion.ingest_store_sources,
    "extract": extraction.extract_store_days,
    "summary": summaries.write_drawer_summary,
    "refresh-summary": summaries.refresh_drawer_summary,
    "documents": reports.write_report_documents,
    "snapshots": reports.write_snapshots,
    "text-receipts": reports.write_receipts,
    "late-receipts": reports.rewrite_late_receipts,
    "store-receipts": reports.write_store_receipts,
    "serve-receipts": serving.serve_receipt_requests,
    "serve-reports": serving.serve_report_requests,
    "serve-store-days": serving.serve_store_day_requests,
    "export-receipts": serving.export_receipt_files,
    "resume": serving.resume_stalled_requests,
    "complete": serving.complete_requests,
    "load-archive": intake.load_archive,
    "import-reports": intake.import_report_folder,
    "correct-archive": intake.apply_corrections,
    "reprint": intake.reprint_saved_reports,
    "stream-reports": requests.incremental_reports,
    "stream-balances": current.stream_drawer_balances,
    "stream-settings": current.stream_store_settings,
    "stream-invoices": current.stream_first_invoices,
    "stream-traffic": activity.stream_hourly_traffic,
    "stream-sessions": activity.stream_cashier_sessions,
    "stream-unmatched": matching.stream_unmatched_rows,
    "stream-alerts": alerts.stream_reversal_alerts,
    "queries": list_queries,
    "query": query,
    "fetch": fetch,
}


def store_databases(path: str) -> dict[str, Database]:
    """Load store database configs from a JSON file, keeping credentials out of the process list and shell history."""
    return {
        store: Database(config.pop("url"), config)
        for store, config in json.loads(Path(path).read_text()).items()
    }


# A command exposes an option if its job has a parameter of the same name.
_OPTIONS = {
    "store": {"help": "only this store"},
    "day": {
        "type": date_argument,
        "help": "only this business date, written yyyy-MM-dd or yyyy/MM/dd",
    },
    "ws": {"help": "only this workstation"},
    "staging": {
        "metavar": "FOLDER",
        "help": "start from the staging tables in this folder",
    },
    "till_totals": {
        "action": "store_true",
        "help": "add the tills' own closing counters",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "take in only the rows loaded before this time",
    },
    "on_time_only": {
        "action": "store_true",
        "help": "leave out the rows that missed the morning run",
    },
    "text_layout": {
        "action": "store_true",
        "help": "render the text layout instead of the store's XML layout",
    },
    "limit": {
        "type": Decimal,
        "help": "the amount of refunds and voids that raises an alert",
    },
    "sources": {"metavar": "FOLDER", "help": "where the stores' folders lie"},
    "databases": {
        "type": store_databases,
        "metavar": "FILE",
        "help": "JSON with each store's JDBC url and options",
    },
    "expected": {
        "nargs": "+",
        "metavar": "STORE",
        "help": "stores whose source must be there",
    },
    "reports": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where the saved JSON reports lie",
    },
    "name": {
        "required": True,
        "choices": sorted(PLANS),
        "metavar": "NAME",
        "help": "as the queries command lists it",
    },
    "tsv": {
        "action": "store_true",
        "help": "write tab-separated text into a numbered folder instead of a table",
    },
    "file_name": {"required": True, "help": "such as HUB_2024_02_10_1.txt"},
    "table": {
        "choices": ["receipts", "reports", "snapshots"],
        "help": "where it is stored; default: receipts",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    cli_args = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    job = COMMANDS[cli_args["command"]]
    job_args = (
        cli_args | _build_job_context(cli_args) if "output" in cli_args else cli_args
    )
    try:
        job(
            **{
                name: job_args[name]
                for name in inspect.signature(job).parameters
                if name in job_args
            }
        )
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_job_context(cli_args: dict) -> dict:
    """Build the job arguments derived from multiple CLI options, keyed by parameter name."""
    spark = build_session()
    inputs = InputTables(spark, cli_args.get("input"), cli_args.get("files_per_batch"))
    rules, style = CONVENTIONS[cli_args.get("conventions", "current")]
    rules = replace(
        rules,
        **{
            rule.name: True
            for rule in fields(CalculationRules)
            if cli_args.get(rule.name)
        },
    )
    run_time = cli_args.get("run_time") or datetime.now(UTC).replace(
        tzinfo=None, microsecond=0
    )
    run = reports.ReportRun(inputs, run_time, rules, style)
    return {
        "spark": spark,
        "inputs": inputs,
        "rules": rules,
        "run_time": run_time,
        "run": run,
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwright", description="Cash drawer reports for a retail chain."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        command = subparsers.add_parser(
            name,
            help=_get_help_text(job).splitlines()[0],
            description=_get_help_text(job),
        )
        parameters = inspect.signature(job).parameters
        if "run" in parameters or "inputs" in parameters:
            command.add_argument(
                "--input",
                required=True,
                metavar="FOLDER",
                help="where the input tables lie",
            )
        if "output" in parameters:
            command.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="where the job's tables are kept",
            )
        for option in (parameter for parameter in parameters if parameter in _OPTIONS):
            command.add_argument(_to_flag(option), **_OPTIONS[option])
        if name.startswith("stream-"):
            command.add_argument(
                "--files-per-batch",
                type=int,
                help="take at most this many new files at once",
            )
        if "run" in parameters or "run_time" in parameters:
            command.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                help="the time of the run; default: now",
            )
        if "run" in parameters or "rules" in parameters:
            command.add_argument(
                "--conventions",
                choices=CONVENTIONS,
                help="which generation of the report to follow",
            )
            for rule in fields(CalculationRules):
                command.add_argument(
                    _to_flag(rule.name),
                    action="store_true",
                    help=rule.metadata["effect"],
                )
    return parser


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _to_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
