"""Build, maintain, stream and query a lake of airline on-time data."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onblock.catalog import STREAM_JOBS, discover_queries
from onblock.maintenance import compaction, gold_releases, silver_loads
from onblock.maintenance.gated_loads import (
    QualityGateTables,
    backfill_with_quality_gate,
    load_with_quality_gate,
)
from onblock.maintenance.landing import landing_to_gold
from onblock.maintenance.revisions import open_archive, apply_revisions_to_lake
from onblock.plans import audit, medallion
from onblock.plans.bronze import read_bronze
from onblock.plans.gold import MAJOR_AIRPORT_MIN_FLIGHTS, read_all_gold, read_gold
from onblock.plans.leaderboards import gold_previews, most_delayed_records
from onblock.plans.medallion import Lake, RunOptions
from onblock.plans.silver import (
    query_silver,
    read_silver,
    rebalance_by_year,
    open_versioned_silver,
)
from onblock.quality.csv_checks import check_headers
from onblock.quality.expectations import BOUNDS_SCHEMA, suggest_checks
from onblock.quality.quarantine import apply_load_quality_gate
from onblock.schema import REVISIONS_SCHEMA
from onblock.session import session_scope
from onblock.sources.csv_exports import archive_exports
from onblock.sources.parquet import read_table, overwrite_and_read
from onblock.sources.releases import ReleaseStore
from onblock.sources.scratch import materialize
from onblock.streaming import runner

Action = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 25
MAX_COLUMN_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("onblock").setLevel(logging.INFO)
    with session_scope() as spark:
        spark.sparkContext.setLogLevel(options.spark_log)
        options.action(spark, options)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="onblock", description=__doc__)
    parser.add_argument(
        "--spark-log", default="ERROR", metavar="LEVEL", help="default: ERROR"
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")

    def add_command(name: str, action: Action) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_lake_command(name: str, action: Action) -> ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument("lake", help="folder that holds the layers")
        return subparser

    run = add_lake_command("run", _run)
    run.add_argument("--raw", help="CSV file or folder of exports (default: LAKE/raw)")
    for stage in ("bronze", "silver", "gold"):
        run.add_argument(
            f"--{stage}", action="store_true", help=f"select the {stage} stage"
        )
    run.add_argument(
        "--full-refresh", action="store_true", help="drop years that Bronze lacks"
    )
    run.add_argument(
        "--rebalance", action="store_true", help="shuffle Silver into fewer files"
    )
    run.add_argument(
        "--verify", action="store_true", help="read Bronze and Silver back"
    )
    run.add_argument(
        "--preview", action="store_true", help="print leaderboards of what was built"
    )
    run.add_argument(
        "--min-flights",
        type=float,
        default=MAJOR_AIRPORT_MIN_FLIGHTS,
        help="to rank an airport",
    )

    add_command("headers", _headers).add_argument("raw", help="folder of CSV files")
    add_lake_command("gate", _gate)
    add_lake_command("audit", _audit)
    add_lake_command("learn", _learn)
    load = add_lake_command("load", _load)
    load.add_argument(
        "--gate", action="store_true", help="judge this and all later loads first"
    )
    load.add_argument(
        "--bounds", help="also reject loads that break the bounds in this folder"
    )
    load.add_argument(
        "--rebalance", action="store_true", help="pack late rows into fewer files"
    )
    add_lake_command("backfill", _backfill).add_argument("years", type=int, nargs="+")
    add_lake_command("compact", _compact)
    add_lake_command("publish", _publish)
    add_lake_command("sync", _sync).add_argument(
        "--raw", help="landing folder (default: LAKE/raw)"
    )
    revise = add_lake_command("revise", _revise)
    revise.add_argument("revisions", help="Parquet file or folder of corrections")
    revise.add_argument("--archive", help="Bronze records for a new lake to start from")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("landing", help="folder in which the input files arrive")
    stream.add_argument("target", help="folder for the job's tables and its checkpoint")
    stream.add_argument(
        "--every", help="keep running, with a batch every '1 minute', say"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=2**40, help="most input per batch"
    )
    stream.add_argument(
        "--tables", help="folder of input tables, for jobs that look things up"
    )

    sql = add_lake_command("sql", _sql)
    sql.add_argument("question", help="a SELECT statement")
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "tables", help="folder with monthly_delays.parquet and the other tables"
    )
    for command_parser in (sql, query):
        command_parser.add_argument(
            "--output", help="store the whole result in this new Parquet folder"
        )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _run(spark: SparkSession, options: Namespace) -> None:
    """Build Bronze, Silver and Gold, or only the selected stages."""
    lake = Lake.under(options.lake, options.raw)
    reports = medallion.run(
        lake,
        bronze=options.bronze,
        silver=options.silver,
        gold=options.gold,
        options=RunOptions(
            full_refresh=options.full_refresh,
            verify=options.verify,
            min_flights=options.min_flights,
            before_silver_write=rebalance_by_year if options.rebalance else None,
        ),
        spark=spark,
    )
    preview_stages = {report.stage for report in reports} if options.preview else set()
    previews = {}
    if "silver" in preview_stages:
        previews["Most delayed records"] = most_delayed_records(
            read_silver(spark, lake.silver)
        )
    if "gold" in preview_stages:
        previews.update(gold_previews(read_all_gold(spark, lake.gold)))
    for title, df in previews.items():
        print(title)
        _write_or_show(df)


def _headers(spark: SparkSession, options: Namespace) -> None:
    """Validate CSV headers and fail on any mismatch."""
    _require_checks_pass(
        check_headers(archive_exports(spark, options.raw)), "header_status"
    )


def _gate(spark: SparkSession, options: Namespace) -> None:
    """Rebuild Silver from loads that pass the quality gate; write rejects to LAKE/quarantine."""
    lake = Lake.under(options.lake)
    gate_results = apply_load_quality_gate(
        read_bronze(spark, lake.bronze),
        silver_folder=lake.silver,
        quarantine_folder=f"{options.lake}/quarantine",
        verdict_folder=f"{options.lake}/verdicts",
    )
    _write_or_show(gate_results.orderBy("accepted", F.desc("ingested_at")))


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Reconcile yearly totals across Bronze, Silver and Gold, and fail on any mismatch."""
    lake = Lake.under(options.lake)
    reconciliation = audit.reconcile_layers(
        read_bronze(spark, lake.bronze),
        read_silver(spark, lake.silver),
        read_gold(spark, lake.gold, "yearly_trends"),
    )
    _require_checks_pass(reconciliation, "status")


def _learn(spark: SparkSession, options: Namespace) -> None:
    """Profile Bronze loads and write the recommended data quality bounds to LAKE/bounds."""
    suggested = suggest_checks(read_bronze(spark, Lake.under(options.lake).bronze))
    _write_or_show(
        overwrite_and_read(suggested.filter("recommended"), f"{options.lake}/bounds")
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load Silver with the rows appended to Bronze since the last load."""
    bronze = read_bronze(spark, Lake.under(options.lake).bronze)
    gate_tables = QualityGateTables.under(spark, options.lake)
    if options.gate or options.bounds or gate_tables.is_in_use():
        bounds = (
            read_table(spark, options.bounds, BOUNDS_SCHEMA) if options.bounds else None
        )
        snapshot = load_with_quality_gate(
            gate_tables, bronze, bounds=bounds, rebalance=options.rebalance
        )
        _write_or_show(gate_tables.verdicts.read().orderBy(F.desc("ingested_at")))
    else:
        snapshot = silver_loads.load_new_rows(
            gate_tables.silver, bronze, options.rebalance
        )
    print(f"Silver is at version {snapshot.version}")


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the given years of an already loaded Silver table; loads can run concurrently."""
    bronze = read_bronze(spark, Lake.under(options.lake).bronze)
    gate_tables = QualityGateTables.under(spark, options.lake)
    if gate_tables.is_in_use():
        report = backfill_with_quality_gate(gate_tables, bronze, options.years)
    else:
        report = silver_loads.backfill(gate_tables.silver, bronze, options.years)
    print(f"Silver is at version {report.snapshot.version}")


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Process new and redelivered exports through all layers and publish the next Gold release."""
    report = landing_to_gold(
        spark, Lake.under(options.lake, options.raw).raw, options.lake
    )
    print(f"{report.files_loaded} exports loaded; Gold is in {report.release.folder}")


def _revise(spark: SparkSession, options: Namespace) -> None:
    """Apply corrections to all layers and publish the next Gold release."""
    archive = open_archive(spark, Lake.under(options.lake).bronze)
    if options.archive and not archive.own_snapshot().version:
        archive.append(read_bronze(spark, options.archive))
    release = apply_revisions_to_lake(
        read_table(spark, options.revisions, REVISIONS_SCHEMA), options.lake
    )
    print(f"Gold is in {release.folder}")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files left in Silver by incremental loads."""
    for report in compaction.compact(
        open_versioned_silver(spark, Lake.under(options.lake).silver)
    ):
        print(
            f"{report.partition}: {report.files_before} files, now {report.files_after}"
        )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the four Gold tables together as the next release in LAKE/releases."""
    silver = read_silver(spark, Lake.under(options.lake).silver)
    release_store = ReleaseStore(spark, f"{options.lake}/releases")
    release = gold_releases.publish_gold(release_store, silver)
    print(f"Release {release.number} is in {release.folder}")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    job_spec = STREAM_JOBS[options.job]
    if job_spec.lookups and not options.tables:
        raise SystemExit(f"the job {options.job} needs --tables")
    input_stream = job_spec.watch(
        spark, options.landing, maxBytesPerTrigger=options.batch_bytes
    )
    lookups = {
        name: read(spark, options.tables) for name, read in job_spec.lookups.items()
    }
    writer = job_spec.job(input_stream, options.target, **lookups)
    checkpoint = f"{options.target}/_checkpoint"
    if options.every:
        runner.start(spark, writer, checkpoint, options.every).awaitTermination()
    else:
        runner.run_available_now(spark, writer, checkpoint)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against Silver, exposed as the silver_flights view."""
    silver = read_silver(spark, Lake.under(options.lake).silver)
    _write_or_show(query_silver(silver, options.question), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(
        discover_queries()[options.name](spark, options.tables), options.output
    )


def _require_checks_pass(check_results: DataFrame, status_column: str) -> None:
    failures = materialize(check_results.filter(F.col(status_column) != "ok"))
    if count := failures.count():
        _write_or_show(failures)
        raise SystemExit(f"{count} not ok")
    print("all ok")


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)
