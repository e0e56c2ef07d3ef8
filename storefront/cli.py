"""Command-line interface: ``python -m storefront list | run | sql | stream | generate``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storefront.functions.calendar import Period
from storefront.operators.spellings import with_canonical_spellings
from storefront.plans.export import SECTIONS
from storefront.registry import discover_queries, supports_period_filter, is_report
from storefront.session import build_session
from storefront.sources.exports import ExportStore, write_csv_parts
from storefront.sources.shop import Shop, open_shop
from storefront.sources.synthetic import SyntheticShop
from storefront.streaming.funnel import HourlyStageCounts, UserFunnelState
from storefront.streaming.ingest import EventIngest
from storefront.streaming.mismatches import PurchaseOrderMismatches
from storefront.streaming.reminders import CartReminders
from storefront.streaming.roas import DailyChannelRoas
from storefront.streaming.sessions import StreamingSessionizer

STREAMS = {
    "event_ingest": EventIngest,
    "hourly_stage_counts": HourlyStageCounts,
    "user_funnel_state": UserFunnelState,
    "cart_reminders": CartReminders,
    "sessions": StreamingSessionizer,
    "daily_channel_roas": DailyChannelRoas,
    "purchase_order_mismatches": PurchaseOrderMismatches,
}

# Maps options of the ``run`` command to query parameter names.
_QUERY_OPTION_PARAMS = {
    "output": "output_dir",
    "section": "section",
    "max_multiple": "max_multiple",
}


class UsageError(ValueError):
    """Raised when the options are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        raise UsageError(f"there is no query {options.name!r}; 'list' shows them all")
    parameters = inspect.signature(query).parameters
    query_kwargs = {}
    for flag, parameter in _QUERY_OPTION_PARAMS.items():
        if (value := getattr(options, flag)) is not None:
            if parameter not in parameters:
                raise UsageError(f"{options.name} takes no --{flag.replace('_', '-')}")
            query_kwargs[parameter] = value

    period = _parse_period(options)
    if period != Period() and "period" in parameters:
        query_kwargs["period"] = period
    elif period != Period() and not supports_period_filter(query):
        raise UsageError(
            f"{options.name} needs the whole history, so it takes no --from or --to"
        )
    if options.ignore_case and not is_report(query):
        raise UsageError(f"{options.name} takes no --ignore-case")

    spark = build_session(options.master)
    data = _load_shop(spark, options) if is_report(query) else options.data
    _output_result(query(spark, data, **query_kwargs), options)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    _load_shop(spark, options).create_views()
    _output_result(spark.sql(options.statement), options)


def _parse_period(options: argparse.Namespace) -> Period:
    try:
        return Period(options.first, options.last)
    except ValueError as error:
        raise UsageError(str(error)) from error


def _load_shop(spark: SparkSession, options: argparse.Namespace) -> Shop:
    shop = open_shop(spark, options.data, _parse_period(options))
    return with_canonical_spellings(shop) if options.ignore_case else shop


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        ExportStore(result.sparkSession, options.csv).write(options.name, result)
    elif options.csv_parts:
        write_csv_parts(result, options.csv_parts)
    else:
        result.show(options.rows, truncate=40)


def _run_stream(options: argparse.Namespace) -> None:
    job_class = STREAMS[options.name]
    if job_class.lookups and not options.data:
        raise UsageError(f"{options.name} needs --data for the tables that it looks up")
    spark = build_session(options.master)
    lookups = (
        open_shop(spark, options.data).read(table) for table in job_class.lookups
    )
    job = job_class(spark, options.inbox, options.output, *lookups)
    job.start(options.every).awaitTermination()
    _output_result(job.result(), options)


def _generate_data(options: argparse.Namespace) -> None:
    shop = SyntheticShop(options.users, options.guest_share, seed=options.seed)
    write = shop.write_csv if options.format == "csv" else shop.write_parquet
    write(build_session(options.master), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "storefront", description="Online-shop analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if not the one that Spark is set up with"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="name and describe all queries").set_defaults(
        command=_list_queries
    )

    run = subparsers.add_parser("run", help="run one query or job")
    run.set_defaults(command=_run_query)
    run.add_argument("name")
    run.add_argument(
        "--data", required=True, help="folder of Parquet tables or of CSV files"
    )
    run.add_argument(
        "--output", help="where a job keeps its tables; reuse it to resume"
    )
    run.add_argument(
        "--section", choices=SECTIONS, help="for the exports: only this section"
    )
    run.add_argument(
        "--max-multiple", type=float, help="for the budget: most growth of a channel"
    )

    sql = subparsers.add_parser(
        "sql", help="run Spark SQL on users, sessions, events, orders, ..."
    )
    sql.set_defaults(command=_run_sql)
    sql.add_argument("statement")
    sql.add_argument("--data", required=True, help="folder of Parquet tables")
    sql.add_argument("--name", default="result", help="name of the export")

    stream = subparsers.add_parser(
        "stream", help="keep a table current from arriving files"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder with subfolders events and orders"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    stream.add_argument(
        "--data", help="folder of the Parquet tables of users and ad spend"
    )
    stream.add_argument(
        "--every", help="like '1 minute'; without it, catch up once and stop"
    )

    for subparser in (run, sql):
        date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        subparser.add_argument(
            "--from", dest="first", help="first day to report on", **date_kwargs
        )
        subparser.add_argument(
            "--to", dest="last", help="last day to report on", **date_kwargs
        )
        subparser.add_argument(
            "--ignore-case", action="store_true", help="and accents, in labels"
        )

    for subparser in (run, sql, stream):
        export_group = subparser.add_mutually_exclusive_group()
        export_group.add_argument(
            "--csv", help="save the result as one file in this folder"
        )
        export_group.add_argument(
            "--csv-parts", help="save a large result as a new folder of files"
        )
        subparser.add_argument("--rows", type=int, default=40, help="rows to show")

    generate = subparsers.add_parser("generate", help="write a made-up shop for trials")
    generate.set_defaults(command=_generate_data)
    generate.add_argument("--output", required=True)
    generate.add_argument("--users", type=int, default=10_000)
    generate.add_argument(
        "--guest-share", type=float, default=0.1, help="sessions on one account"
    )
    generate.add_argument("--seed", type=int, default=0)
    generate.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser
