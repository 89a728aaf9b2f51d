"""The command line: one command per job, for a scheduler or an operator to call.

Jobs print a summary as JSON. The exit status is 1 if a table or a merge failed, and 2 if the
command cannot work as it was given.
"""

from __future__ import annotations

import argparse
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trendmill.feeds import DEFAULT_REGIONS, FEEDS
from trendmill.monitoring.backlog import backlog, preview
from trendmill.plans import upkeep
from trendmill.plans.database_sync import DatabaseSync
from trendmill.plans.flow import run_flow
from trendmill.plans.ingest import IngestJob, audit_summary, single_run
from trendmill.plans.inventory import existing_tables, register_tables
from trendmill.plans.refine import pending_changes, rebuild, refresh
from trendmill.plans.repair import repair_landing, requeue_repairable
from trendmill.plans.sync import DEFAULT_TABLES, Sync
from trendmill.reports import REPORTS, run_report
from trendmill.runtime import UsageError, build_session, log
from trendmill.sources.api import LiveApi, RecordedApi, VideoApi
from trendmill.sources.database import Database, DatabaseSource
from trendmill.sources.extracts import FolderSource, SyncSource, WarehouseSource
from trendmill.sources.tables import read_table
from trendmill.storage.warehouse import Warehouse, discover_tables
from trendmill.streaming.batches import DEFAULT_INTERVAL
from trendmill.streaming.chart_views import LIVE_VIEWS
from trendmill.streaming.merge import MergeRule, SilverMerge

# JDBC connection properties, and the environment variables that hold them.
JDBC_ENV_VARS = {"user": "TRENDMILL_JDBC_USER", "password": "TRENDMILL_JDBC_PASSWORD"}
TARGET_ENV_VARS = {
    "user": "TRENDMILL_TARGET_USER",
    "password": "TRENDMILL_TARGET_PASSWORD",
}
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    try:
        base = discover_tables(spark, options.base) if options.base else None
        warehouse = Warehouse(spark, options.warehouse, base)
        if options.writes:
            warehouse.ensure()
        return options.command(warehouse, options)
    except (UsageError, AnalysisException) as error:
        log.error("%s", error)
        return 2


def _setup(warehouse: Warehouse, _options: Namespace) -> int:
    """Create the layers and tables that are absent."""
    return _print_summary(
        {"tables": [table.spec.name for table in existing_tables(warehouse)]}
    )


def _ingest(warehouse: Warehouse, options: Namespace) -> int:
    """Fetch both feeds for each region, load bronze and audit the run."""
    api, runs = _build_api_and_runs(warehouse, options)
    return _print_summary(audit_summary(IngestJob(warehouse, api).run(runs)))


def _sync(warehouse: Warehouse, options: Namespace) -> int:
    """Copy each table's new rows to landing, or into a database."""
    new_mark = warehouse.clock() - timedelta(minutes=options.lag_minutes)
    if options.into:
        url, schema = options.into
        target = Database(warehouse.spark, url, _read_credentials(TARGET_ENV_VARS))
        sync = DatabaseSync(_build_sync_source(warehouse, options), target, schema)
    else:
        sync = _build_landing_sync(warehouse, options)
    report = sync.run(options.tables, new_mark)
    return _print_summary(report.summary(), report.failures)


def _backfill(warehouse: Warehouse, options: Namespace) -> int:
    """Copy the rows behind each table's mark that landing lacks."""
    return _print_summary(
        _build_landing_sync(warehouse, options).backfill(options.tables)
    )


def _refine(warehouse: Warehouse, options: Namespace) -> int:
    """Merge the pending landing rows of both feeds into silver."""
    report = refresh(warehouse, _build_merge_rule(options))
    return _print_summary(report.summary(), report.failures)


def _flow(warehouse: Warehouse, options: Namespace) -> int:
    """Ingest, sync and refine, in that order."""
    report = run_flow(
        warehouse, *_build_api_and_runs(warehouse, options), _build_merge_rule(options)
    )
    return _print_summary(report.summary(), report.failures)


def _stream(warehouse: Warehouse, options: Namespace) -> int:
    """Keep merging as rows arrive, until stopped or until a merge fails."""
    jobs = [SilverMerge(warehouse, feed, _build_merge_rule(options)) for feed in FEEDS]
    jobs += [view(warehouse) for view in LIVE_VIEWS if options.views]
    queries = [job.start(options.interval) for job in jobs]
    try:
        warehouse.spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
    return 0


def _views(warehouse: Warehouse, _options: Namespace) -> int:
    """Bring the live gold views up to date with bronze, then stop."""
    for view in LIVE_VIEWS:
        view(warehouse).catch_up()
    return _print_summary({"views": [view.spec.name for view in LIVE_VIEWS]})


def _rebuild(warehouse: Warehouse, options: Namespace) -> int:
    """Replace a silver table by the latest state in the whole of bronze."""
    return _print_summary(
        {"silver_rows": rebuild(warehouse, FEEDS_BY_NAME[options.feed])}
    )


def _repair(warehouse: Warehouse, options: Namespace) -> int:
    """Write a copy of a landing table in which Python literal payloads are JSON."""
    handled = repair_landing(warehouse, FEEDS_BY_NAME[options.feed])
    return _print_summary(dict(handled.groupBy("state").count().collect()))


def _requeue(warehouse: Warehouse, options: Namespace) -> int:
    """Put quarantined payloads that can be repaired back into landing."""
    return _print_summary(
        {
            "requeued": requeue_repairable(
                SilverMerge(warehouse, FEEDS_BY_NAME[options.feed])
            )
        }
    )


def _maintain(warehouse: Warehouse, _options: Namespace) -> int:
    """Compact keyed tables, update the chart history and catalog, list superseded folders."""
    return _print_summary({"superseded": upkeep.run_maintenance(warehouse)})


def _pending(warehouse: Warehouse, options: Namespace) -> int:
    """Show the rows that wait for a merge, without consuming them."""
    look = {"count": backlog, "rows": preview, "changes": pending_changes}[options.show]
    return _write_output(
        look(SilverMerge(warehouse, FEEDS_BY_NAME[options.feed])), options
    )


def _report(warehouse: Warehouse, options: Namespace) -> int:
    """Run a report or a model on a warehouse, or on a folder of NAME.parquet tables."""
    rows = run_report(
        warehouse.spark, warehouse.root.path, options.name, dict(options.set)
    )
    return _write_output(rows, options)


def _sql(warehouse: Warehouse, options: Namespace) -> int:
    """Run a Spark SQL query over the warehouse's tables."""
    register_tables(warehouse)
    return _write_output(warehouse.spark.sql(options.query), options)


def _build_api_and_runs(
    warehouse: Warehouse, options: Namespace
) -> tuple[VideoApi, DataFrame]:
    spark = warehouse.spark
    if options.recorded:
        responses = read_table(spark, options.recorded, "api_responses")
        return RecordedApi(responses), read_table(
            spark, options.recorded, "run_settings"
        )
    return LiveApi().require_key(), single_run(
        spark, warehouse.clock(), options.regions
    )


def _build_landing_sync(warehouse: Warehouse, options: Namespace) -> Sync:
    if unknown := {feed for _, feed in options.feed} - FEEDS_BY_NAME.keys():
        raise UsageError(f"There is no feed {', '.join(sorted(unknown))}")
    feeds = {table: FEEDS_BY_NAME[feed] for table, feed in options.feed}
    return Sync(warehouse, _build_sync_source(warehouse, options), feeds)


def _build_sync_source(warehouse: Warehouse, options: Namespace) -> SyncSource:
    if options.jdbc_url:
        return DatabaseSource(
            warehouse.spark,
            options.jdbc_url,
            _read_credentials(),
            split_column=options.split_column,
        )
    if options.folder:
        return FolderSource(warehouse.spark, options.folder)
    return WarehouseSource(warehouse)


def _read_credentials(variables: Mapping[str, str] = JDBC_ENV_VARS) -> dict[str, str]:
    return {key: value for key, name in variables.items() if (value := os.getenv(name))}


def _build_merge_rule(options: Namespace) -> MergeRule:
    return MergeRule(
        only_if_newer=options.only_if_newer,
        strict=options.strict,
        repair=options.repair,
    )


def _print_summary(summary: dict, failures: Sequence = ()) -> int:
    print(json.dumps(summary))
    return 1 if failures else 0


def _write_output(rows: DataFrame, options: Namespace) -> int:
    if options.where:
        rows = rows.where(options.where)
    if options.output:
        rows.write.parquet(options.output)
    elif options.append_to:
        url, table = options.append_to
        Database(rows.sparkSession, url, _read_credentials()).write(
            rows, table, "append"
        )
    else:
        rows.show(options.lines, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trendmill", description=__doc__)
    parser.add_argument(
        "warehouse", help="root folder, on a file system that all executors share"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.set_defaults(base=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *option_groups: Callable, writes: bool = True):
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command, writes=writes)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add(_setup).add_argument(
        "--base", help="folder of NAME.parquet tables to take over in place"
    )
    add(_ingest, _fetch_options)
    sync = add(_sync, _source_options)
    sync.add_argument(
        "--into",
        nargs=2,
        metavar=("JDBC_URL", "SCHEMA"),
        help="database to copy into instead",
    )
    sync.add_argument(
        "--lag-minutes",
        type=float,
        default=0,
        help="keep the mark this far behind the clock",
    )
    add(_backfill, _source_options)
    add(_refine, _rule_options)
    add(_flow, _fetch_options, _rule_options)
    stream = add(_stream, _rule_options)
    stream.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    stream.add_argument(
        "--views", action="store_true", help="keep the live gold views current too"
    )
    add(_views)
    add(_rebuild, _feed_option)
    add(_repair, _feed_option)
    add(_requeue, _feed_option)
    add(_maintain)
    add(_pending, _feed_option, _output_options, writes=False).add_argument(
        "--show",
        choices=("count", "rows", "changes"),
        default="count",
        help="their number, the oldest of them, or what merging them would change",
    )
    report = add(_report, _output_options, writes=False)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    report.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    )
    add(_sql, _output_options, writes=False).add_argument("query")
    return parser


def _fetch_options(parser: argparse.ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument(
        "--regions", default=DEFAULT_REGIONS, help="default: %(default)s"
    )
    origin.add_argument(
        "--recorded", help="folder with run_settings and api_responses to replay"
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", default=DEFAULT_TABLES, help="default: %(default)s")
    parser.add_argument(
        "--feed",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FEED"),
        help="a listed table that holds a feed's responses, and so is merged into silver",
    )
    parser.add_argument(
        "--split-column", help="integer column that splits a database's bulk loads"
    )
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument(
        "--jdbc-url", help="database to read instead of the warehouse's own tables"
    )
    origin.add_argument(
        "--folder", help="folder of NAME.parquet tables to read instead"
    )


def _rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on the first bad record"
    )
    parser.add_argument(
        "--only-if-newer", action="store_true", help="never overwrite newer rows"
    )
    parser.add_argument(
        "--repair", action="store_true", help="read Python literal payloads too"
    )


def _feed_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("feed", choices=FEEDS_BY_NAME)


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--where", help="SQL condition on the result's columns")
    target = parser.add_mutually_exclusive_group()
    target.add_argument(
        "--lines", type=int, default=20, help="rows to show; default: %(default)s"
    )
    target.add_argument("--output", help="new folder for the whole result as Parquet")
    target.add_argument(
        "--append-to",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="database table for the result",
    )
