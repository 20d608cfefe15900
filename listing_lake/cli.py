"""Run the data lake jobs. Paths may be any Hadoop-compatible URI.

Given only a directory of tables, this prints the neighborhood summary.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from listing_lake.catalog import QUERIES
from listing_lake.operators.nearest import Landmarks
from listing_lake.plans.layers.compact import TARGET_BYTES, compact
from listing_lake.plans.layers.curate import Curation, curate
from listing_lake.plans.layers.erasure import erase_accounts
from listing_lake.plans.layers.extract import extract
from listing_lake.plans.layers.fetch import REQUESTED_FIELDS, fetch
from listing_lake.plans.layers.monthly import run_snapshots
from listing_lake.plans.layers.nested import profile_fields, store_nested
from listing_lake.plans.layers.process import backfill, process
from listing_lake.plans.quality.storage import build_snapshot_inventory
from listing_lake.plans.valuation.backtest import backtest, build_error_report
from listing_lake.schemas import SNAPSHOT_COLUMN, ExtraField, validate_new_column_names
from listing_lake.session import build_session
from listing_lake.sources.lake import Lake, get_processed_layer
from listing_lake.sources.listing import list_objects, index_roots_by_name
from listing_lake.sources.scratch import scratch_scope
from listing_lake.sources.service import (
    HttpTransport,
    PaginationConfig,
    summarize_crawl_outcomes,
)
from listing_lake.streaming.layers import stream_raw_layer

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    parser, commands = _build_parser()
    if argv and argv[0] not in commands and not argv[0].startswith("-"):
        argv.insert(0, "query")
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("listing_lake").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        options.run(spark, options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query against a directory of tables."""
    result = QUERIES[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the stored searches against a live endpoint and write the responses to the lake."""
    transport = HttpTransport(
        options.endpoint,
        headers=dict(options.header),
        parameters=dict(options.parameter),
        fields=REQUESTED_FIELDS,
        pause_s=options.pause,
    )
    attempts = fetch(
        spark.read.parquet(options.searches),
        options.lake,
        transport,
        options.dates,
        paging=PaginationConfig(options.max_offset, options.max_tries),
        connections=options.connections,
        again=options.again,
        range_size=options.range_size,
        requests_per_s=options.rate,
    )
    summarize_crawl_outcomes(attempts).groupBy("outcome").count().show()


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract listings from search responses into the raw layer."""
    result = extract(spark.read.parquet(options.responses), options.lake, options.dates)
    result.unusable.groupBy("reason").count().show()


def _process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Flatten raw JSON lines into the processed layer."""
    paths = (options.source, options.destination)
    kwargs = {"infer": options.infer, "incremental": options.incremental}
    errors = process(
        spark, *paths, options.dates, options.quarantine, options.extra, **kwargs
    )
    errors.groupBy("reason").count().show()


def _nest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write all fields of raw JSON lines as nested Parquet, with a schema inferred from all lines."""
    paths = (options.source, options.destination, options.quarantine)
    result = store_nested(spark, *paths, incremental=options.incremental)
    result.records.printSchema()
    result.faults.groupBy("reason").count().show()
    if options.profile:
        profile_fields(result.records).write.parquet(options.profile)


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an object inventory for the storage audits and report which snapshots are complete."""
    roots = index_roots_by_name(options.roots)
    objects = list_objects(spark, roots, options.objects)
    report = build_snapshot_inventory(objects, roots, options.dates or ())
    report.orderBy("finished", "root", SNAPSHOT_COLUMN, "layer").show(options.rows)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the processed snapshots whose raw lines have values for the extra fields."""
    paths = (options.source, options.destination)
    print(
        "Rebuilt:",
        *backfill(spark, *paths, options.extra, options.dates, options.quarantine),
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files in each directory of a Parquet layer."""
    report = compact(spark, options.layer, options.dates, options.target_bytes)
    report.groupBy("rewritten").sum("files_before", "files_after").show()


def _backtest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Estimate each processed listing's value from earlier snapshots and report error and bias."""
    listings = get_processed_layer(spark, options.source).read_finished(options.dates)
    valuations = backtest(listings, _coast(spark, options))
    build_error_report(valuations).write.partitionBy(SNAPSHOT_COLUMN).parquet(
        options.report
    )


def _curate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add features to processed rows and publish them, partitioned by neighborhood by default."""
    settings = _build_curation_settings(options)
    paths = (options.source, options.destination)
    coast = _coast(spark, options)
    curate(
        spark, *paths, coast, options.dates, settings, incremental=options.incremental
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract, process and curate snapshots end to end."""
    if options.responses:
        responses = spark.read.parquet(options.responses)
    else:
        responses = Lake(spark, options.lake).responses.read_finished(options.dates)
    run_snapshots(
        responses,
        options.lake,
        _coast(spark, options),
        options.dates,
        resume=options.resume,
        extra_fields=options.extra,
        curation=_build_curation_settings(options),
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load raw files that arrived since the last run into the processed and curated layers."""
    stream_raw_layer(
        spark,
        options.lake,
        _coast(spark, options),
        options.extra,
        _build_curation_settings(options),
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase advertisers' records from every layer and list the directories still to be deleted."""
    coast = _coast(spark, options)
    result = erase_accounts(
        spark, options.lake, options.accounts, coast, _build_curation_settings(options)
    )
    print(
        f"Erased {sum(result.lines.values())} raw lines from {len(result.lines)} snapshots."
    )
    if result.to_destroy:
        print("Replaced files remain. The erasure is not complete until you delete:")
        print(*result.to_destroy, sep="\n")


def _coast(spark: SparkSession, options: argparse.Namespace) -> Landmarks:
    return Landmarks(spark.read.parquet(options.coast))


def _build_curation_settings(options: argparse.Namespace) -> Curation | None:
    """Build curation settings from the options, or return None to keep each snapshot's settings."""
    phrases: dict[str, list[str]] = {}
    for name, phrase in options.phrase:
        phrases.setdefault(name, []).append(phrase)
    validate_new_column_names((name for name, _ in options.amenity), ())
    flags = {"amenity_flags": dict(options.amenity), "phrase_flags": phrases}
    overrides = {name: value for name, value in flags.items() if value}
    overrides |= {
        n: getattr(options, n)
        for n in ("partition_by", "unknown_distance")
        if n in options
    }
    return None if options.keep_settings and not overrides else Curation(**overrides)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_extra_field(text: str) -> ExtraField:
    name, field_spec = _parse_key_value(text)
    return ExtraField(name, *field_spec.split(":", 1))


def _parse_optional_metres(text: str) -> float | None:
    return None if text == "null" else float(text)


def _build_parser() -> tuple[argparse.ArgumentParser, Sequence[str]]:
    parser = argparse.ArgumentParser("listing-lake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")

    def add_command(
        name: str,
        handler: Command,
        *paths: str,
        dates: bool = True,
        coast: bool = False,
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path in paths:
            command.add_argument(path)
        if dates:
            command.add_argument(
                "--dates", nargs="+", type=date.fromisoformat, help="default: all"
            )
        if coast:
            command.add_argument(
                "--coast", required=True, help="Parquet of point_id, lat and lon"
            )
        return command

    query_parser = add_command("query", _query, "tables", dates=False)
    query_parser.add_argument(
        "name",
        nargs="?",
        default="neighborhood_summary",
        choices=QUERIES,
        metavar="name",
    )
    query_parser.add_argument(
        "--output", help="a new folder to write Parquet to, instead of printing"
    )
    query_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )

    fetch_parser = add_command("fetch", _fetch, "searches", "lake", "endpoint")
    repeatable = {"action": "append", "default": [], "type": _parse_key_value}
    for option in ("--header", "--parameter"):
        fetch_parser.add_argument(option, **repeatable, metavar="NAME=VALUE")
    fetch_parser.add_argument(
        "--pause", type=float, default=2.0, help="seconds before each request"
    )
    fetch_parser.add_argument("--connections", type=int, default=4)
    fetch_parser.add_argument(
        "--max-offset", type=int, default=PaginationConfig.max_offset
    )
    fetch_parser.add_argument(
        "--max-tries", type=int, default=PaginationConfig.max_tries
    )
    fetch_parser.add_argument(
        "--again", action="store_true", help="replace responses already landed"
    )
    fetch_parser.add_argument(
        "--range-size", type=int, help="records per part of a deep search"
    )
    fetch_parser.add_argument(
        "--rate", type=float, help="requests a second, over all connections"
    )

    add_command("extract", _extract, "responses", "lake")
    process_parser = add_command("process", _process, "source", "destination")
    backfill_parser = add_command("backfill", _backfill, "source", "destination")
    curate_parser = add_command("curate", _curate, "source", "destination", coast=True)
    run_parser = add_command("run", _run, "lake", coast=True)
    run_parser.add_argument(
        "--responses", help="default: those that `fetch` landed in the lake"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip stages that are up to date"
    )
    follow_parser = add_command("follow", _follow, "lake", dates=False, coast=True)
    erase_parser = add_command("erase", _erase, "lake", dates=False, coast=True)
    erase_parser.add_argument(
        "accounts", nargs="+", help="the advertisers' account ids"
    )

    nest_parser = add_command("nest", _nest, "source", "destination", dates=False)
    nest_parser.add_argument(
        "--profile", help="a new folder for each field's type and counts"
    )
    process_parser.add_argument(
        "--infer",
        action=argparse.BooleanOptionalAction,
        help="read by an inferred schema; default: as each snapshot was read before",
    )
    for command in (process_parser, curate_parser, nest_parser):
        command.add_argument(
            "--incremental", action="store_true", help="read only new files"
        )
    for command in (process_parser, backfill_parser, nest_parser):
        command.add_argument("--quarantine", help="default: DESTINATION/_quarantine")
    for command in (process_parser, backfill_parser, run_parser, follow_parser):
        extra_kwargs = repeatable | {
            "type": _parse_extra_field,
            "required": command is backfill_parser,
        }
        command.add_argument("--extra", **extra_kwargs, metavar="NAME=PATH[:TYPE]")
    for command in (curate_parser, run_parser, follow_parser, erase_parser):
        command.add_argument(
            "--amenity", **repeatable, metavar="NAME=CODE", help="default: elevator"
        )
        command.add_argument(
            "--phrase", **repeatable, metavar="NAME=TEXT", help="default: oceanView"
        )
        no_default = {"default": argparse.SUPPRESS}
        command.add_argument(
            "--partition-by", **no_default, help=f"default: {Curation.partition_by}"
        )
        command.add_argument(
            "--unknown-distance",
            **no_default,
            type=_parse_optional_metres,
            help="metres or null; default: 0",
        )
    for command in (curate_parser, run_parser):
        command.add_argument(
            "--keep-settings",
            action="store_true",
            help="if none are given, keep each snapshot's",
        )
    for command in (follow_parser, erase_parser):
        command.set_defaults(keep_settings=True)

    compact_parser = add_command("compact", _compact, "layer")
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_BYTES)
    add_command("backtest", _backtest, "source", "report", coast=True)
    inventory_parser = add_command("inventory", _inventory, "objects")
    inventory_parser.add_argument("roots", nargs="+")
    inventory_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )
    return parser, list(subparsers.choices)
