"""Command-line interface with one subcommand per scheduled job, plus ``run`` for any plan."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs import (
    compaction,
    daily_load,
    dashboard,
    erasure,
    late_data,
    nightly,
    predictions,
    quality,
    refresh,
    segment_history,
    snapshots,
)
from tillhouse.operators.silver import parse_items
from tillhouse.plans import inputs, registry
from tillhouse.quality import profiles, rules, suites
from tillhouse.quality.facts import compare_fact_tables
from tillhouse.schemas import MissingColumnsError
from tillhouse.session import build_session
from tillhouse.sources.lakehouse import CORE_TABLES, Lakehouse
from tillhouse.sources.landing import DeliveryRejectedError
from tillhouse.sources.live import MergeOnReadTable
from tillhouse.sources.scratch import materialise
from tillhouse.streaming.catalogue import STREAMS, start_stream
from tillhouse.streaming.runs import LateRowsError, await_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

INPUT_ERRORS = (
    DeliveryRejectedError,
    MissingColumnsError,
    LateRowsError,
    rules.DataQualityError,
)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_lakehouse(args: Arguments) -> Lakehouse:
    return Lakehouse(_get_spark(), args.base)


def _read_raw_tables(args: Arguments) -> tuple[DataFrame, DataFrame]:
    if args.data:
        return inputs.raw_tables(_get_spark(), args.data)
    lakehouse = _get_lakehouse(args)
    return lakehouse.raw_order_items.read(), lakehouse.raw_order_item_options.read()


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _cmd_list(_args: Arguments) -> None:
    """List the available plans."""
    for name, plan in registry.get_all_plans().items():
        print(f"{name:33}{inspect.getdoc(plan).splitlines()[0]}")


def _cmd_run(args: Arguments) -> None:
    """Run a plan on a directory of source tables, and show or write the result."""
    _write_or_show(registry.get_all_plans()[args.plan](_get_spark(), args.data), args)


def _cmd_view(args: Arguments) -> None:
    """Show or write a dashboard view over the gold tables."""
    _write_or_show(refresh.publish_views(_get_lakehouse(args))[args.view], args)


def _cmd_sql(args: Arguments) -> None:
    """Run a SQL query that references silver tables, gold tables or dashboard views by name."""
    lakehouse = _get_lakehouse(args)
    lakehouse.calendar.read().createOrReplaceTempView("calendar")
    refresh.publish_views(lakehouse)
    _write_or_show(lakehouse.spark.sql(args.statement), args)


def _cmd_nightly(args: Arguments) -> None:
    """Ingest new and changed CSV deliveries into the raw, silver and gold tables."""
    if rejected_dates := nightly.run_nightly(
        _get_lakehouse(args), args.through
    ).refused:
        raise DeliveryRejectedError(
            f"Refused {', '.join(map(str, rejected_dates))}; other days are loaded"
        )


def _cmd_load_day(args: Arguments) -> None:
    """Load one ingest day's CSV files into the order facts, overwriting affected partitions."""
    daily_load.load_day(_get_spark(), args.base, args.day, strict=args.strict)


def _cmd_catch_up(args: Arguments) -> None:
    """Load every ingest day not yet recorded in the load ledger."""
    daily_load.catch_up(
        _get_lakehouse(args), *_read_raw_tables(args), max_days=args.max_days
    )


def _cmd_recompute(args: Arguments) -> None:
    """Merge new ingest days into the order facts, preserving unaffected orders."""
    late_data.recompute_days(
        _get_lakehouse(args).fct_order, *_read_raw_tables(args), args.days
    )


def _cmd_refresh(args: Arguments) -> None:
    """Rebuild the silver and gold tables from the raw data, and show the control totals."""
    refresh.refresh_lakehouse(_get_lakehouse(args), *_read_raw_tables(args)).show(
        truncate=False
    )


def _cmd_load_calendar(args: Arguments) -> None:
    """Overwrite the business calendar from a CSV file."""
    refresh.load_calendar(_get_lakehouse(args), args.file)


def _cmd_stream(args: Arguments) -> None:
    """Start or resume a streaming job that reads the lakehouse's inbox directories."""
    lakehouse = _get_lakehouse(args)
    await_stream(start_stream(lakehouse, args.stream, args.every, args.max_files))
    if args.merge and isinstance(
        table := STREAMS[args.stream].table(lakehouse), MergeOnReadTable
    ):
        table.merge()


def _cmd_snapshot(args: Arguments) -> None:
    """Build customer snapshots for the given dates (default: the dates the views require)."""
    lakehouse = _get_lakehouse(args)
    snapshots.build_snapshots(
        lakehouse.fct_customer_day, lakehouse.fct_order.read(), args.dates
    )


def _cmd_backfill(args: Arguments) -> None:
    """Backfill daily customer snapshots for a date range (default: the full history)."""
    lakehouse = _get_lakehouse(args)
    facts_df = lakehouse.fct_order.read()
    snapshots.backfill_snapshots(
        lakehouse.fct_customer_day, facts_df, args.first, args.last
    )


def _cmd_advance(args: Arguments) -> None:
    """Add missing customer snapshots up to the latest order date."""
    lakehouse = _get_lakehouse(args)
    added_dates = snapshots.advance_snapshots(
        lakehouse.fct_customer_day, lakehouse.fct_order.read()
    )
    log.info("Added %d snapshot(s)", len(added_dates))


def _cmd_segment_history(args: Arguments) -> None:
    """Extend the customer segment and value band history to the latest order date."""
    lakehouse = _get_lakehouse(args)
    table = segment_history.segment_history_table(lakehouse)
    segment_history.extend_segment_history(table, lakehouse.fct_order.read())


def _erase(args: Arguments) -> None:
    """Erase IDs of customers inactive beyond the retention period from silver and gold tables."""
    erased_df = erasure.erase_inactive_customers(
        _get_lakehouse(args), args.as_of, args.retention_days
    )
    erased_df.groupBy("table_name").sum("erased_rows").show(truncate=False)


def _cmd_compact(args: Arguments) -> None:
    """Compact small files in each partition of a table directory."""
    compaction.compact_folder(
        _get_spark(), args.folder, args.target_mib * 2**20, args.partition_by
    )


def _cmd_register(args: Arguments) -> None:
    """Register silver tables, gold tables and views in the catalog; loads keep them up to date."""
    refresh.register_lakehouse(_get_lakehouse(args), args.database)


def _publish(args: Arguments) -> None:
    """Compute all dashboard panels from the gold tables and write the results."""
    lakehouse = _get_lakehouse(args)
    facts_df = lakehouse.fct_order.read()
    snapshots_df = lakehouse.fct_customer_day.read()
    dashboard.publish_panels(lakehouse, facts_df, snapshots_df, args.database)


def _cmd_backtest(args: Arguments) -> None:
    """Backtest every model on held-out days and record the results in the lakehouse."""
    lakehouse = _get_lakehouse(args)
    lines_df = parse_items(lakehouse.raw_order_items.read())
    predictions.backtest_all(
        lakehouse, lakehouse.fct_order.read(), lines_df, lakehouse.calendar.read()
    )


def _cmd_predict(args: Arguments) -> None:
    """Generate and write churn, customer value, sales and item predictions."""
    lakehouse = _get_lakehouse(args)
    facts_df = lakehouse.fct_order.read()
    predictions.predict_customers(lakehouse, facts_df)
    predictions.predict_sales(lakehouse, facts_df, lakehouse.calendar.read())
    predictions.predict_items(lakehouse, parse_items(lakehouse.raw_order_items.read()))


def _cmd_compare(args: Arguments) -> None:
    """Compare the order facts with another Parquet fact table, and fail if they differ."""
    lakehouse = _get_lakehouse(args)
    expected_df = lakehouse.spark.read.parquet(args.expected)
    diff_df = materialise(compare_fact_tables(lakehouse.fct_order.read(), expected_df))
    _write_or_show(diff_df.orderBy("order_date"), args)
    if mismatch_count := diff_df.count():
        raise rules.DataQualityError(
            f"The facts differ from {args.expected} on {mismatch_count} date(s)"
        )


def _cmd_profile(args: Arguments) -> None:
    """Store a table's column profile as the baseline for later validation."""
    lakehouse = _get_lakehouse(args)
    quality.store_profile(
        lakehouse, args.table, lakehouse.core_tables[args.table].read()
    )


def _cmd_validate(args: Arguments) -> None:
    """Validate a table against its stored profile, and fail if any check fails."""
    lakehouse = _get_lakehouse(args)
    df = lakehouse.core_tables[args.table].read()
    profile = quality.get_latest_profile(lakehouse, args.table)
    rules.raise_on_failures(profiles.validate_against_profile(df, profile))


def _cmd_check(args: Arguments) -> None:
    """Run JSON rule suites against a table, and fail if any rule fails or cannot be evaluated."""
    rule_suites = suites.read_suite_files(_get_spark(), args.suites, args.table)
    if not rule_suites or not all(suite.expectations for suite in rule_suites):
        raise rules.DataQualityError(f"A suite in {args.suites} is empty or unreadable")
    dfs_by_table = {args.table: _get_lakehouse(args).core_tables[args.table].read()}
    results_df = suites.run_suites(_get_spark(), rule_suites, dfs_by_table)
    rules.raise_on_failures(results_df.withColumn("passed", col("status") == "passed"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A restaurant order lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    base_args, raw_args, table_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    base_args.add_argument("--base", required=True, help="the lakehouse's base folder")
    raw_args.add_argument(
        "--data", help="a folder of source tables to read in place of the raw tables"
    )
    table_args.add_argument("table", choices=CORE_TABLES)
    output_args.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ):
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _cmd_list)
    run_parser = add_command("run", _cmd_run, output_args)
    run_parser.add_argument("plan", choices=registry.get_all_plans(), metavar="PLAN")
    run_parser.add_argument("--data", required=True, help="the folder of source tables")
    add_command("view", _cmd_view, base_args, output_args).add_argument(
        "view", choices=dashboard.VIEWS
    )
    add_command("sql", _cmd_sql, base_args, output_args).add_argument("statement")

    add_command("nightly", _cmd_nightly, base_args).add_argument(
        "--through", default=date.max, **date_kwargs
    )
    load_day_parser = add_command("load-day", _cmd_load_day, base_args)
    load_day_parser.add_argument("day", **date_kwargs)
    load_day_parser.add_argument(
        "--strict", action="store_true", help="accept exact headers only"
    )
    add_command("catch-up", _cmd_catch_up, base_args, raw_args).add_argument(
        "--max-days", type=int
    )
    add_command("recompute", _cmd_recompute, base_args, raw_args).add_argument(
        "days", nargs="+", **date_kwargs
    )
    add_command("refresh", _cmd_refresh, base_args, raw_args)
    add_command("load-calendar", _cmd_load_calendar, base_args).add_argument("file")

    stream_parser = add_command("stream", _cmd_stream, base_args)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running, with batches this far apart: '5 minutes'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files per inbox in one batch"
    )
    stream_parser.add_argument(
        "--merge", action="store_true", help="then merge its log into its table"
    )

    add_command("snapshot", _cmd_snapshot, base_args).add_argument(
        "--dates", nargs="+", **date_kwargs
    )
    backfill_parser = add_command("backfill", _cmd_backfill, base_args)
    backfill_parser.add_argument("--first", **date_kwargs)
    backfill_parser.add_argument("--last", **date_kwargs)
    add_command("advance", _cmd_advance, base_args)
    add_command("segment-history", _cmd_segment_history, base_args)

    erase_parser = add_command("erase", _erase, base_args)
    erase_parser.add_argument("as_of", **date_kwargs)
    erase_parser.add_argument(
        "--retention-days", type=int, default=erasure.RETENTION_DAYS
    )
    compact_parser = add_command("compact", _cmd_compact)
    compact_parser.add_argument("folder")
    compact_parser.add_argument(
        "--target-mib", type=int, default=compaction.TARGET_BYTES // 2**20
    )
    compact_parser.add_argument("--partition-by", default="dt")

    add_command("register", _cmd_register, base_args).add_argument("database")
    add_command("publish", _publish, base_args).add_argument(
        "--database", help="also declare them there"
    )
    add_command("backtest", _cmd_backtest, base_args)
    add_command("predict", _cmd_predict, base_args)

    add_command("compare", _cmd_compare, base_args, output_args).add_argument(
        "expected", help="the other table"
    )
    add_command("profile", _cmd_profile, base_args, table_args)
    add_command("validate", _cmd_validate, base_args, table_args)
    add_command("check", _cmd_check, base_args, table_args).add_argument(
        "suites", help="a JSON file or a folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit status 1 if its input is rejected or fails validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.action(args)
    except INPUT_ERRORS as exc:
        log.error("%s", exc)
        return 1
    return 0
