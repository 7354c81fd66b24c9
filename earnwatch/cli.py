"""Command-line interface. Results are previewed on stdout; full results are written to files."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earnwatch.catalog import get_jobs
from earnwatch.operators.audit_views import publish_views
from earnwatch.operators.reports import ALL_REPORTS, REPORTS, select_reports
from earnwatch.plans.audit_run import (
    report_stored_ledger,
    run_monthly_audit,
    load_stored_audit,
)
from earnwatch.plans.ledger_store import LedgerStore
from earnwatch.policy import DEFAULT_POLICY, Policy
from earnwatch.session import build_session
from earnwatch.sources.deliveries import read_delivered_files
from earnwatch.sources.folders import Folder
from earnwatch.streaming.runner import TriggerConfig

_POLICY_FIELDS = (
    "period",
    "threshold",
    "default_multiplier",
    "tolerance",
    "iva_rate",
    "presumptive_multiple",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        policy = _build_policy(arguments)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("earnwatch").setLevel(logging.INFO)
    arguments.command(arguments, policy)


def _handle_audit(arguments: argparse.Namespace, policy: Policy) -> None:
    spark = build_session()
    warehouse = Folder(spark, arguments.warehouse)
    lines = _read_input_lines(spark, arguments.deliveries)
    summary = run_monthly_audit(lines, warehouse, policy, arguments.report)
    if arguments.rows:
        audit = load_stored_audit(warehouse, policy)
        for name, report in select_reports(arguments.report).items():
            print(name)
            report.build(audit).show(arguments.rows, truncate=False)
    summary.show(truncate=False)
    _print_quarantine(LedgerStore(warehouse))


def _handle_load(arguments: argparse.Namespace, policy: Policy) -> None:
    spark = build_session()
    store = LedgerStore(Folder(spark, arguments.warehouse))
    lines = _read_input_lines(spark, arguments.deliveries)
    if arguments.mode == "replace":
        store.load(lines)
    elif arguments.mode == "append":
        store.append(lines)
    else:
        store.reload_month(lines, policy.period)
    print(f"rows in the ledger: {store.read().count()}")
    _print_quarantine(store)


def _handle_compact(arguments: argparse.Namespace, policy: Policy) -> None:
    months = LedgerStore(_require_loaded_warehouse(arguments)).compact()
    print(f"months compacted: {', '.join(months) or 'none'}")


def _handle_report(arguments: argparse.Namespace, policy: Policy) -> None:
    reports = select_reports(arguments.report)
    report_stored_ledger(_require_loaded_warehouse(arguments), policy, reports).show(
        truncate=False
    )


def _handle_sql(arguments: argparse.Namespace, policy: Policy) -> None:
    spark = build_session()
    audit = load_stored_audit(_require_loaded_warehouse(arguments), policy)
    publish_views(audit.ledger, audit.results)
    _output_result(spark.sql(arguments.query, args=dict(arguments.param)), arguments)


def _handle_run(arguments: argparse.Namespace, policy: Policy) -> None:
    job = get_jobs()[arguments.job]
    available_options = {
        "policy": policy,
        "warehouse_dir": arguments.warehouse,
        "pace": TriggerConfig(arguments.files_per_batch, arguments.interval),
    }
    job_params = inspect.signature(job).parameters
    options = {
        name: value for name, value in available_options.items() if name in job_params
    }
    _output_result(job(build_session(), arguments.data, **options), arguments)


def _handle_list_jobs(arguments: argparse.Namespace, policy: Policy) -> None:
    for name, job in get_jobs().items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def _require_loaded_warehouse(arguments: argparse.Namespace) -> Folder:
    warehouse = Folder(build_session(), arguments.warehouse)
    if not LedgerStore(warehouse).exists():
        raise SystemExit(f"no ledger is stored in {arguments.warehouse}")
    return warehouse


def _read_input_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the delivered lines. Exit on empty input, since loading it could wipe the ledger."""
    lines = read_delivered_files(spark, path)
    if lines.isEmpty():
        raise SystemExit(f"nothing has been delivered to {path}")
    return lines


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
        result = result.sparkSession.read.parquet(arguments.output)
    if arguments.rows:
        result.show(arguments.rows, truncate=False)


def _print_quarantine(store: LedgerStore) -> None:
    for reason, line_count in sorted(
        store.read_quarantine().groupBy("reason").count().collect()
    ):
        print(f"lines in quarantine as {reason}: {line_count}")


def _build_policy(arguments: argparse.Namespace) -> Policy:
    options = vars(arguments)
    overrides = {
        name: options[name] for name in _POLICY_FIELDS if options.get(name) is not None
    }
    multipliers = {**DEFAULT_POLICY.multipliers, **dict(options.get("multiplier", ()))}
    return replace(DEFAULT_POLICY, multipliers=multipliers, **overrides)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }

    policy_parser = argparse.ArgumentParser(add_help=False)
    policy_group = policy_parser.add_argument_group("policy")
    for name in _POLICY_FIELDS:
        flag = f"--{name.replace('_', '-')}"
        policy_group.add_argument(flag, help=f"default {getattr(DEFAULT_POLICY, name)}")
    policy_group.add_argument(
        "--multiplier", help="a vehicle category's multiplier", **key_value_kwargs
    )

    delivery_parser = argparse.ArgumentParser(add_help=False)
    delivery_parser.add_argument(
        "--deliveries", required=True, help="a CSV file or a folder of them"
    )
    delivery_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )

    preview_parser = argparse.ArgumentParser(add_help=False)
    preview_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print, default 20"
    )

    output_parser = argparse.ArgumentParser(add_help=False, parents=[preview_parser])
    output_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )

    parser = argparse.ArgumentParser(
        prog="earnwatch", description="Audit platform earnings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    audit_parser = subparsers.add_parser(
        "audit",
        parents=[delivery_parser, preview_parser, policy_parser],
        help="run the monthly audit on CSV files",
    )
    audit_parser.add_argument(
        "--report", choices=[ALL_REPORTS, *REPORTS], default=ALL_REPORTS
    )
    audit_parser.set_defaults(command=_handle_audit)

    load_parser = subparsers.add_parser(
        "load",
        parents=[delivery_parser, policy_parser],
        help="load CSV files into the stored ledger",
    )
    load_parser.add_argument(
        "--mode", choices=["append", "replace", "replace-month"], default="append"
    )
    load_parser.set_defaults(command=_handle_load)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the stored ledger's small files"
    )
    compact_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    compact_parser.set_defaults(command=_handle_compact)

    report_parser = subparsers.add_parser(
        "report",
        parents=[policy_parser],
        help="write reports and exports from the stored ledger",
    )
    report_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    report_parser.add_argument(
        "--report", choices=[ALL_REPORTS, *REPORTS], default=ALL_REPORTS
    )
    report_parser.set_defaults(command=_handle_report)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[output_parser, policy_parser],
        help="query the stored ledger and its views",
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    sql_parser.add_argument(
        "--param", help="the text of a :NAME parameter", **key_value_kwargs
    )
    sql_parser.set_defaults(command=_handle_sql)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser, policy_parser], help="run a job on input tables"
    )
    run_parser.add_argument("job", choices=get_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument("--warehouse", help="the folder of the stored tables")
    run_parser.add_argument(
        "--files-per-batch", type=int, help="for streams: input files per batch"
    )
    run_parser.add_argument(
        "--interval", help="for streams: keep running at this interval"
    )
    run_parser.set_defaults(command=_handle_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(
        command=_handle_list_jobs
    )
    return parser
