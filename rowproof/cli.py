"""Validate, load and reconcile order data. Commands exit with status 1 on data errors."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowproof.audit.figures import LoadedTables
from rowproof.audit.reconciliation import reconcile, require_all_passed
from rowproof.audit.sql_checks import run_sql_checks, combine_check_reports
from rowproof.errors import QualityError
from rowproof.functions.draws import DEFAULT_SEED
from rowproof.operators.catalog import read_rules
from rowproof.orders import STANDARD_POLICY, OrderPolicy
from rowproof.plans import (
    batch,
    deliveries,
    intake,
    loading,
    merging,
    publishing,
    seeding,
)
from rowproof.plans.backfill import Backfill
from rowproof.plans.daily_run import run_daily_pipeline
from rowproof.queries import get_queries_by_name
from rowproof.session import get_session
from rowproof.sources.database import open_database
from rowproof.sources.exports import Export
from rowproof.sources.inputs import (
    read_answer_key,
    read_source,
    read_orders,
    read_snapshots,
)
from rowproof.sources.landing import LandingStore
from rowproof.sources.scratch import materialize
from rowproof.streaming import intake as stream_intake
from rowproof.streaming import monitors

MERGED_TABLES = {
    "current": merging.CurrentOrders,
    "versions": merging.OrderVersions,
    "quarantine": merging.Quarantine,
}
STREAM_JOBS = {
    "validate": stream_intake.ValidateOrders,
    "drop-resends": stream_intake.DeduplicateDeliveries,
    "upsert": stream_intake.UpsertOrders,
    "windows": monitors.QualityWindows,
    "incidents": monitors.QualityIncidents,
    "silences": monitors.FeedSilences,
    "balance": monitors.SourceTargetBalance,
}

QUERY_HELP = "\n".join(
    f"{name}: {query.__doc__}" for name, query in get_queries_by_name().items()
).replace("%", "%%")
ARGUMENTS = {
    "source": {
        "help": "the orders: a file or folder of CSV or Parquet, or a catalog table"
    },
    "snapshots": {
        "help": "orders with snapshot_date and row_num: a Parquet file or folder, or a catalog table"
    },
    "export": {
        "help": "a headed CSV file of any size, or a folder of files with one header"
    },
    "table": {"choices": MERGED_TABLES},
    "job": {"choices": STREAM_JOBS},
    "inboxes": {
        "nargs": "+",
        "help": "folders in which Parquet files arrive; for balance, of raw, clean and log rows",
    },
    "name": {"choices": get_queries_by_name(), "metavar": "NAME", "help": QUERY_HELP},
    "data_dir": {"help": "the folder of tables"},
    "--output": {"required": True, "help": "the job's output folder"},
    "--store": {"required": True, "help": "the root of the landing store"},
    "--database": {
        "required": True,
        "help": "a folder of Parquet tables, or a catalog database if it has no slash",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the snapshot's date; today by default",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "snapshot dates; the latest by default",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to record in the history; now by default",
    },
    "--answer-key": {"help": "planted defects to score the rules against"},
    "--catalog": {"help": "a table of rules to apply in place of the standard ten"},
    "--table": {"default": loading.RAW_TABLE, "help": "the table to replace"},
    "--prefix": {"default": "", "help": "list only keys that start with this"},
    "--size": {"type": int, "default": 2000, "help": "the number of orders"},
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--tables": {
        "nargs": 4,
        "default": loading.LOADED_TABLES[:4],
        "metavar": ("RAW", "CLEAN", "LOG", "SUMMARY"),
    },
    "--load-key": {
        "nargs": "+",
        "default": (),
        "help": "the columns that tell loads apart, if there are many",
    },
    "--sql": {
        "nargs": "+",
        "type": Path,
        "default": (),
        "help": "files with one further check each",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default, stop when caught up"
    },
    "--save": {"help": "a new folder for the whole result, as Parquet"},
}

Command = Callable[[SparkSession, argparse.Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand that accepts the named ``ARGUMENTS``."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("generate", "--output", "--size", "--seed")
def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """generate valid orders, a copy with injected defects and its answer key"""
    corrupted_df = seeding.seed_dataset(
        spark, args.size, args.output, args.seed, args.policy
    )
    _show(seeding.count_defects(corrupted_df).orderBy("defect_type"), args)


@command("self-test", "source", "--output", "--seed")
def _self_test(spark: SparkSession, args: argparse.Namespace) -> None:
    """inject defects into a batch's valid rows and report what the rules detect"""
    results_df = seeding.run_self_test(
        read_orders(spark, args.source), args.output, args.seed, args.policy
    )
    _show(results_df.orderBy("rule_id"), args)


@command("validate", "source", "--output", "--answer-key", "--catalog")
def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """split a batch into valid rows, failure log and summary"""
    orders_df = read_orders(spark, args.source)
    rules = (
        read_rules(read_source(spark, args.catalog), orders_df)
        if args.catalog
        else args.policy.rules
    )
    _report_batch(spark, batch.validate_batch(orders_df, args.output, rules), args)


@command("validate-latest", "--store", "--output", "--answer-key")
def _validate_latest(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate the files of the store's latest snapshot"""
    _report_batch(
        spark,
        intake.validate_latest(
            LandingStore(spark, args.store), args.output, args.policy
        ),
        args,
    )


@command("land", "source", "--store", "--date")
def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """store a batch unchanged as a daily raw snapshot"""
    LandingStore(spark, args.store).land(
        read_orders(spark, args.source, missing=()), args.date or date.today()
    )


@command("publish", "--store", "--dates")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate landed or delivered snapshots and publish to the store's results folders"""
    landing = LandingStore(spark, args.store)
    snapshot_dates = args.dates or [landing.require_latest_date()]
    publishing.publish_snapshots(
        landing,
        intake.read_received_snapshots(landing, snapshot_dates),
        snapshot_dates,
        args.policy,
    )
    _show(
        publishing.count_published_records(landing, snapshot_dates).orderBy(
            "snapshot_date", "output_name"
        ),
        args,
    )


@command("list", "--store", "--prefix", "--save")
def _list(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the objects in the store"""
    _save_or_show(
        LandingStore(spark, args.store).inventory(args.prefix).orderBy("object_key"),
        args,
    )


@command("load", "source", "--output", "--database", "--run-time")
def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """load a batch and its validation outputs into the database"""
    database = open_database(spark, args.database)
    loading.load_results(
        read_orders(spark, args.source),
        args.output,
        database,
        args.run_time or datetime.now(),
    )
    _show(loading.count_table_rows(database), args)


@command("reconcile", "--database", "--tables", "--load-key", "--sql")
def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """run the nine standard checks and any custom SQL checks, and fail unless all pass"""
    database = open_database(spark, args.database)
    tables = {name: database.read(name) for name in args.tables}
    report_dfs = [
        reconcile(
            LoadedTables(
                *tables.values(), load_key=tuple(args.load_key), policy=args.policy
            )
        )
    ]
    if args.sql:
        report_dfs.append(
            run_sql_checks(
                [path.read_text(encoding="utf-8") for path in args.sql], tables
            )
        )
    report_df = materialize(combine_check_reports(*report_dfs))
    _show(report_df, args)
    require_all_passed(report_df)


@command("run", "source", "--store", "--database", "--date", "--run-time")
def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """land, validate, publish, load, reconcile and report, and fail unless all checks pass"""
    landing = LandingStore(spark, args.store)
    database = open_database(spark, args.database)
    orders_df = read_orders(spark, args.source, missing=())
    snapshot_date = args.date or date.today()
    run = run_daily_pipeline(
        orders_df,
        landing,
        database,
        snapshot_date,
        run_time=args.run_time,
        policy=args.policy,
        strict=False,
    )
    _show(run.batch.validation.metrics(), args)
    _show(run.checks, args)
    require_all_passed(run.checks)


@command("run-store", "--store", "--database", "--output")
def _run_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate, publish, load and reconcile the delivered files for all dates, and fail unless all checks pass"""
    landing = LandingStore(spark, args.store)
    database = open_database(spark, args.database)
    checks_df = deliveries.warehouse_deliveries(
        landing, database, args.output, args.policy, strict=False
    )
    _show(checks_df.orderBy("snapshot_date", "check_name"), args)
    require_all_passed(checks_df)


@command("ingest", "export", "--database", "--table")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """overwrite a table with the records of one CSV export, numbered in file order"""
    database = open_database(spark, args.database)
    deliveries.ingest_export(spark, args.export, database, args.table)
    _show(loading.count_table_rows(database, [args.table]), args)


@command("infer", "export", "--save")
def _infer(spark: SparkSession, args: argparse.Namespace) -> None:
    """read any CSV with a header row and infer its schema"""
    df = Export.read(spark, args.export).with_inferred_types()
    df.printSchema()
    _save_or_show(df, args)


@command("backfill", "snapshots", "--output")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate and store every snapshot not completed by a previous run"""
    backfill = Backfill(spark, args.output, args.policy)
    backfill.run(read_snapshots(spark, args.snapshots))
    _show(backfill.history.read().orderBy("snapshot_date"), args)


@command("merge", "table", "snapshots", "--output")
def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge snapshots into the current orders, order versions or quarantine table"""
    MERGED_TABLES[args.table](spark, args.output, args.policy).merge(
        read_snapshots(spark, args.snapshots)
    )


@command("watch", "--store", "--output", "--every")
def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate each new raw file in the store once"""
    job = stream_intake.WatchRawFiles(
        LandingStore(spark, args.store), args.output, args.policy
    )
    job.run(every=args.every)
    _show(job.result(), args)


@command("stream", "job", "inboxes", "--output", "--every")
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a streaming job over incoming Parquet files"""
    job = STREAM_JOBS[args.job](spark, args.output, args.policy)
    job.run_on_inboxes(*args.inboxes, every=args.every)
    _show(job.result(), args)


@command("query", "name", "data_dir", "--save")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a built-in query over a folder of tables"""
    _save_or_show(get_queries_by_name()[args.name](spark, args.data_dir), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    args.policy = OrderPolicy(id_digits=args.id_digits, as_of=args.as_of)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rowproof").setLevel(logging.INFO)
    spark = get_session()
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        args.command(spark, args)
    except (QualityError, AnalysisException) as error:
        print(f"rowproof: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowproof", description=__doc__)
    parser.add_argument(
        "--id-digits",
        type=int,
        default=STANDARD_POLICY.id_digits,
        help="digits in a well-formed order id",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=STANDARD_POLICY.as_of,
        help="the last allowed order date",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="how much Spark itself logs"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _report_batch(
    spark: SparkSession, result: batch.BatchResult, args: argparse.Namespace
) -> None:
    _show(result.validation.metrics(), args)
    _show(result.outputs.summary, args)
    if args.answer_key:
        score = batch.score_batch(
            result, read_answer_key(spark, args.answer_key), args.output
        )
        _show(score.by_rule().orderBy("rule_id"), args)
        _show(score.overall(), args)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        _show(df, args)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=False)
