"""Command-line interface. Run it locally with ``python -m orderlake``, or submit it with ``spark-submit``."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from importlib import import_module

from pyspark.sql import SparkSession

from orderlake.lakehouse import Lakehouse
from orderlake.plans.compaction import TARGET_FILE_BYTES, compact
from orderlake.plans.erasure import erase_customers
from orderlake.plans.refresh import LAYERS, verify
from orderlake.plans.rollback import roll_back_load
from orderlake.session import get_or_create_session
from orderlake.settings import read_settings
from orderlake.sources.landing import write_events
from orderlake.sources.synthetic import generate_events
from orderlake.streaming.medallion import run_stages
from orderlake.streaming.scheduled import refresh_incrementally

_MIB = 2**20


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    options.run(get_or_create_session(), options)


def _seed(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _build_lakehouse(spark, options)
    now = dt.datetime.now(dt.UTC)
    events = generate_events(
        spark, options.events, now, seed=options.seed, first_event=options.first_event
    )
    write_events(
        events,
        lake.stream_landing if options.live else lake.batch_landing,
        options.rows_per_file,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _build_lakehouse(spark, options)
    for layer, rebuild in LAYERS.items():
        if layer in options.layers:
            rebuild(lake)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    refresh_incrementally(_build_lakehouse(spark, options))


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    checks = verify(_build_lakehouse(spark, options)).collect()
    for check in checks:
        print(f"{check.check_name}: {check.violations} of {check.checked} wrong")
    if any(check.violations for check in checks):
        raise SystemExit("the layers disagree")


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    change_feed = roll_back_load(_build_lakehouse(spark, options), options.load_date)
    change_feed.where("change_type = 'retract'").groupBy("effect").count().show()


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    for table in erase_customers(
        _build_lakehouse(spark, options), spark.read.parquet(options.requests)
    ):
        print(f"not masked: {table.path}")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    reason = run_stages(
        _build_lakehouse(spark, options), options.seconds, until_idle=options.until_idle
    )
    print(f"stopped: {reason}")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compact(
        _build_lakehouse(spark, options).table(options.table), options.target_mib * _MIB
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_lakehouse(spark, options).table(options.table).read().show(options.rows)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    package, _, name = options.name.partition(".")
    result = getattr(import_module(f"orderlake.{package}.queries"), name)(
        spark, options.archive
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_lakehouse(spark: SparkSession, options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, *read_settings(options.settings))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlake", description="Refine order events into sales tables."
    )
    parser.add_argument(
        "--settings",
        default="orderlake.toml",
        help="the settings file (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: object, summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    seed = add_command("seed", _seed, "land made-up events, a tenth of them defective")
    seed.add_argument("--events", type=int, default=120)
    seed.add_argument(
        "--first-event", type=int, default=1, help="the number of the first order"
    )
    seed.add_argument("--seed", type=int, default=7)
    seed.add_argument("--rows-per-file", type=int, default=0, help="0 sets no limit")
    seed.add_argument(
        "--live", action="store_true", help="land them in the streaming folder"
    )

    refresh = add_command(
        "refresh", _refresh, "rebuild the batch tables from the landing folder"
    )
    refresh.add_argument(
        "--layers", nargs="+", choices=list(LAYERS), default=list(LAYERS)
    )

    add_command(
        "update",
        _update,
        "bring the batch tables up to date with the files that are new",
    )
    add_command(
        "verify",
        _verify,
        "check the batch tables against one another, and fail if they disagree",
    )

    rollback = add_command(
        "rollback", _rollback, "withdraw one day's load from the batch tables"
    )
    rollback.add_argument(
        "load_date",
        type=dt.date.fromisoformat,
        help="the UTC date of the load, such as 2025-04-13",
    )

    erase = add_command("erase", _erase, "mask the customers who asked to be forgotten")
    erase.add_argument("requests", help="a Parquet table with the column customer_id")

    stream = add_command("stream", _stream, "run the three streaming stages")
    stream.add_argument(
        "--seconds", type=float, help="stop after this long (default: never)"
    )
    stream.add_argument(
        "--until-idle", action="store_true", help="stop once all stages have caught up"
    )

    compaction = add_command(
        "compact", _compact, "rewrite a table into few large files"
    )
    compaction.add_argument("table", help="such as silver/orders")
    compaction.add_argument("--target-mib", type=int, default=TARGET_FILE_BYTES // _MIB)

    show = add_command("show", _show, "print some rows of a table")
    show.add_argument("table", help="such as gold/daily_sales")
    show.add_argument("--rows", type=int, default=20)

    query = add_command("query", _query, "run a job or report over an archive")
    query.add_argument("name", help="such as reports.top_products")
    query.add_argument("archive", help="a folder of Parquet feeds")
    query.add_argument(
        "--output", help="a new folder for the result (default: print its first rows)"
    )
    return parser
