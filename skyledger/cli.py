"""The command line. A command exits with status 1 if a gate or check fails, so any scheduler can act on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc

from skyledger.clocks import SYSTEM_CLOCK
from skyledger.functions.clock import month_start
from skyledger.operators.checks import DataCheckFailed, enforce_checks, run_checks
from skyledger.plans.catalog import build_data_dictionary, layer_names, publish_layers
from skyledger.plans.incremental import IncrementalDailyMart
from skyledger.plans.ingest import load_extract
from skyledger.plans.marts import Marts
from skyledger.plans.night import TaskCrashed
from skyledger.plans.nightly import NightlyRun
from skyledger.plans.nightly_stations import StationRun
from skyledger.queries.catalog import discover_queries
from skyledger.queries.checks import check_freshness
from skyledger.session import build_session
from skyledger.settings import (
    BY_STATION,
    DEFAULT_BOUNDS,
    GRACE_PERIOD,
    POOLED,
    TemperatureBounds,
)
from skyledger.sources.declared import read_observations
from skyledger.sources.files import Folder
from skyledger.sources.published import PublishedTable
from skyledger.sources.scratch import materialize

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _get_temperature_bounds(args: Arguments) -> TemperatureBounds:
    return TemperatureBounds(args.min_temp, args.max_temp)


def _get_group_keys(args: Arguments) -> tuple[str, ...]:
    return BY_STATION if args.by_station else POOLED


def _create_marts(spark: SparkSession, args: Arguments) -> Marts:
    return Marts(spark, args.output, _get_group_keys(args))


def _observations(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_observations(spark, args.input, _get_group_keys(args))


def _save_or_show(result: DataFrame, args: Arguments) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def nightly(spark: SparkSession, args: Arguments) -> bool:
    """Run the whole night: gates, marts, checks, summary and notices."""
    if args.by_station:
        outcomes = StationRun(
            spark, args.input, args.output, args.run_date, _get_temperature_bounds(args)
        ).run()
        outcomes.groupBy("outcome").count().orderBy("outcome").show()
        failed_share = outcomes.agg(
            avg((col("outcome") != "published").cast("int"))
        ).first()[0]
        return failed_share is not None and failed_share <= args.max_failed_share
    run_log = NightlyRun(
        spark, args.input, args.output, args.run_date, _get_temperature_bounds(args)
    ).run()
    enforce_checks(run_log)
    _save_or_show(run_log, args)
    return True


def freshness(spark: SparkSession, args: Arguments) -> bool:
    """Check that the source has rows for the day before the run."""
    _save_or_show(check_freshness(spark, args.input, args.run_date), args)
    return True


def build(spark: SparkSession, args: Arguments) -> bool:
    """Replace the daily and trends tables."""
    marts = _create_marts(spark, args)
    run = marts.resume if args.resume else marts.rebuild
    run(_observations(spark, args), args.run_date, _get_temperature_bounds(args))
    return True


def check(spark: SparkSession, args: Arguments) -> bool:
    """Check the source and the stored daily table."""
    report = materialize(
        run_checks(_observations(spark, args), _create_marts(spark, args).daily.read())
    )
    enforce_checks(report)
    _save_or_show(report, args)
    return True


def audit(spark: SparkSession, args: Arguments) -> bool:
    """List the months in which the stored daily table no longer agrees with the source."""
    stale = _create_marts(spark, args).audit(_observations(spark, args))
    months = materialize(
        stale.groupBy(month_start(col("data_date")).alias("month"), "finding").count()
    )
    months.orderBy(desc("month"), "finding").show(n=months.count())
    return months.isEmpty()


def backfill(spark: SparkSession, args: Arguments) -> bool:
    """Rebuild a range of dates in the stored daily table, then the trends."""
    marts = _create_marts(spark, args)
    marts.backfill(
        _observations(spark, args), args.first, args.last, _get_temperature_bounds(args)
    )
    marts.build_trends(args.run_date)
    return True


def refresh(spark: SparkSession, args: Arguments) -> bool:
    """Take the source's new files into the incremental daily table."""
    IncrementalDailyMart(spark, args.output, _get_temperature_bounds(args)).refresh(
        args.input
    )
    return True


def catalog(spark: SparkSession, args: Arguments) -> bool:
    """Publish source, staging view and marts in a schema, and show their data dictionary."""
    marts = _create_marts(spark, args)
    publish_layers(args.name, args.input, marts)
    dictionary = materialize(
        build_data_dictionary(spark, args.name, layer_names(marts))
    )
    dictionary.orderBy("relation", "column_name").drop("relation_description").show(
        dictionary.count(), truncate=False
    )
    return True


def expired(spark: SparkSession, args: Arguments) -> bool:
    """List the folders that no table needs any more, one a line, for your storage tool to remove."""
    for name in Folder(spark, args.output).subfolders():
        table = PublishedTable(spark, f"{args.output}/{name}")
        for folder in table.expired_folders(
            SYSTEM_CLOCK.now(), timedelta(hours=args.grace_hours)
        ):
            print(folder)
    return True


def load(spark: SparkSession, args: Arguments) -> bool:
    """Load a CSV extract of the observations, setting aside the records that don't fit."""
    loaded, quarantined = load_extract(
        spark, args.input, args.output, "\r\n" if args.crlf else "\n"
    )
    print(f"{loaded.count()} rows loaded, {quarantined.count()} records set aside")
    return True


def query(spark: SparkSession, args: Arguments) -> bool:
    """Run a named query, and show its first rows or save them all."""
    run = discover_queries()[args.name].run
    offered = {"run_date": args.run_date, "output_dir": args.output, "strict": True}
    accepted = {
        name: value
        for name, value in offered.items()
        if value and name in inspect.signature(run).parameters
    }
    _save_or_show(run(spark, args.input, **accepted), args)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather observation analytics on Spark."
    )
    parser.set_defaults(schema=None, save=None)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(
        command: Callable,
        builds: bool = False,
        bounded: bool = False,
        keyed: bool = False,
    ):
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        if command is not expired:
            options.add_argument(
                "--input", required=True, help="folder of the source tables"
            )
        if command is not freshness:
            options.add_argument(
                "--output",
                required=command is not query,
                help="folder of the published tables",
            )
        if builds or command is freshness:
            today = SYSTEM_CLOCK.now().date()
            options.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=today,
                help="default: today, in UTC",
            )
        if builds:
            options.add_argument(
                "--schema",
                help="catalog schema in which dashboards should find the new tables",
            )
        if bounded:
            options.add_argument(
                "--min-temp", type=float, default=DEFAULT_BOUNDS.min_temp
            )
            options.add_argument(
                "--max-temp", type=float, default=DEFAULT_BOUNDS.max_temp
            )
        if keyed:
            options.add_argument(
                "--by-station",
                action="store_true",
                help="treat each station as its own location",
            )
        return options

    options = add(nightly, builds=True, bounded=True, keyed=True)
    options.add_argument(
        "--max-failed-share",
        type=float,
        default=0,
        help="share of stations that may fail, 0 to 1",
    )
    add(freshness)
    options = add(build, builds=True, bounded=True, keyed=True)
    options.add_argument(
        "--resume",
        action="store_true",
        help="skip tables already published for this run date",
    )
    add(check, keyed=True)
    add(audit, keyed=True)
    options = add(backfill, builds=True, bounded=True, keyed=True)
    options.add_argument("--first", type=date.fromisoformat, required=True)
    options.add_argument("--last", type=date.fromisoformat, required=True)
    add(refresh, bounded=True)
    add(catalog, keyed=True).add_argument("name", metavar="SCHEMA")
    add(expired).add_argument(
        "--grace-hours", type=float, default=GRACE_PERIOD / timedelta(hours=1)
    )
    options = add(load)
    options.add_argument(
        "--crlf", action="store_true", help="records end as on Windows"
    )
    options = add(query)
    options.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    options.add_argument("--run-date", type=date.fromisoformat)
    options.add_argument("--save", help="new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, named in discover_queries().items():
            print(f"{named.area:<11}{name:<34}{named.purpose}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        passed = args.command(spark, args)
    except (DataCheckFailed, TaskCrashed) as failure:
        log.error("%s", failure)
        passed = False
        if isinstance(failure, DataCheckFailed) and failure.report is not None:
            _save_or_show(failure.report, args)
    if args.schema:
        publish_layers(args.schema, args.input, _create_marts(spark, args))
    return 0 if passed else 1
