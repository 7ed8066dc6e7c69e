"""Rebuild version-control history from a registry of released software versions."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from stemline.functions.commit_text import DEFAULT_EMAIL_DOMAIN
from stemline.learning.creation_day import predict_creation_day
from stemline.learning.predecessor import predict_predecessor
from stemline.learning.target import predict_target
from stemline.lineage.registry import (
    DATE_ORDERS,
    DEFAULT_TARGET_PATTERN,
    select_versions,
)
from stemline.plans import migrate, prepare, replay
from stemline.plans.contents import read_import_stream, publish_archive_inventory
from stemline.plans.deliveries import convert_deliveries
from stemline.plans.refresh import refresh_histories
from stemline.plans.update import apply_updates
from stemline.queries.catalog import QUERIES
from stemline.runtime.scratch import materialize
from stemline.runtime.session import build_session
from stemline.sinks.store import Store
from stemline.sources.exports import read_csv_exports, read_lines, union_exports
from stemline.sources.folders import list_folder
from stemline.sources.tables import SCHEMAS
from stemline.sources.workbooks import read_delivered_files, read_workbook_lines
from stemline.streaming.archives import ingest_archives, version_archive_pairs
from stemline.streaming.batches import catch_up, read_feed
from stemline.streaming.predecessors import predecessor_arrivals, store_known_references
from stemline.streaming.registry import activity_upserts, registry_upserts

_MODELS = {
    "target": predict_target,
    "day": predict_creation_day,
    "predecessor": predict_predecessor,
}


def _load_lines(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.workbooks:
        return read_workbook_lines(spark, *args.workbooks)
    if args.csv:
        return union_exports(read_csv_exports(spark, args.csv))
    return read_lines(spark, args.parquet) if args.parquet else None


def _table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _load_archive_files(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.archive_folder:
        listing = list_folder(spark, args.archive_folder)
        with Store(spark, args.output).release() as release:
            release.replace("folder_problems", listing.problems)
        return listing.files
    return (
        _table(spark, "archive_files", args.archive_table)
        if args.archive_table
        else None
    )


def _build_replay_options(args: Namespace) -> replay.ReplayOptions:
    option_values = {
        field.name: getattr(args, field.name) for field in fields(replay.ReplayOptions)
    }
    return replay.ReplayOptions(**option_values)


def _run_prepare(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.output)
    lines = _load_lines(spark, args)
    if args.per_target:
        prepare.prepare_per_target(lines, store, args.date_order)
    else:
        prepare.prepare(
            lines, store, args.target_pattern, args.date_order, args.expect_updates
        )


def _run_convert(spark: SparkSession, args: Namespace) -> None:
    convert_deliveries(
        read_delivered_files(spark, args.folder), Store(spark, args.output)
    )


def _run_deliveries(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.output)
    converted_store = Store(spark, args.folder)
    if not converted_store.has("workbooks"):
        _run_convert(spark, args)
        converted_store = store
    sheet_rows = materialize(prepare.load_converted_workbooks(converted_store))
    prepare.prepare_deliveries(sheet_rows, store, args.target_pattern, args.date_order)
    if args.replay:
        replay.replay_registries(store, args.email_domain)


def _run_inventory(spark: SparkSession, args: Namespace) -> None:
    publish_archive_inventory(args.folder, Store(spark, args.output))


def _export(spark: SparkSession, args: Namespace) -> None:
    chunks = read_import_stream(Store(spark, args.history), args.name)
    if not sum(map(sys.stdout.buffer.write, chunks)):
        raise SystemExit(f"{args.history} has no stream of the run {args.name!r}")


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    refresh_histories(Store(spark, args.output), _load_archive_files(spark, args))


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.output)
    files = _load_archive_files(spark, args)
    options = _build_replay_options(args)
    if args.requests:
        requests = _table(spark, "replay_requests", args.requests)
        replay.replay_requests(args.chains, files, requests, store, options)
    elif args.selector is not None:
        replay.replay_family(args.chains, files, args.selector, store, options)
    else:
        replay.replay_all_families(args.chains, files, store, options)


def _run_migrate(spark: SparkSession, args: Namespace) -> None:
    inputs = (_load_lines(spark, args), _load_archive_files(spark, args))
    settings = (args.target_pattern, args.date_order, _build_replay_options(args))
    migrate.migrate(Store(spark, args.output), *inputs, *settings)


def _run_resume(spark: SparkSession, args: Namespace) -> None:
    settings = (args.waves, args.target_pattern, args.date_order, args.email_domain)
    migrate.migrate_in_waves(
        Store(spark, args.output), _load_lines(spark, args), *settings
    )


def _run_update(spark: SparkSession, args: Namespace) -> None:
    apply_updates(
        Store(spark, args.output), _table(spark, "export_updates", args.updates)
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.output)

    def read_stream(table: str) -> DataFrame:
        return read_feed(spark, f"{args.feeds}/{table}", table, args.files_per_batch)

    def require_lines() -> DataFrame:
        if (lines := _load_lines(spark, args)) is None:
            raise SystemExit(
                f"the stream {args.job!r} needs --parquet, --csv or --workbooks"
            )
        return lines

    match args.job:
        case "registry":
            writer = registry_upserts(read_stream("export_updates"), store)
        case "activity":
            writer = activity_upserts(
                read_stream("export_updates"), store, args.target_pattern
            )
        case "predecessors":
            if not store.has("known_references"):
                store_known_references(require_lines(), store)
            writer = predecessor_arrivals(read_stream("export_updates"), store)
        case "archives":
            versions = select_versions(require_lines(), args.target_pattern)
            writer = ingest_archives(read_stream("archive_files"), versions, store)
        case "pairs":
            streams = (read_stream("export_updates"), read_stream("archive_files"))
            writer = version_archive_pairs(*streams, store, args.target_pattern)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        catch_up(writer)


def _run_predict(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.output)
    predictions = _MODELS[args.what](_load_lines(spark, args), store)
    with store.release() as release:
        release.replace(f"{args.what}_predictions", predictions)
    store.read(f"{args.what}_evaluation").show()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _add_export_options(parser: ArgumentParser, required: bool = True) -> None:
    export_group = parser.add_mutually_exclusive_group(required=required)
    export_group.add_argument(
        "--parquet", metavar="DIR", help="holds <source>_export.parquet"
    )
    export_group.add_argument("--csv", metavar="DIR", help="holds <source>_export.csv")
    export_group.add_argument(
        "--workbooks", nargs=3, metavar=("CODE", "CT_CODE", "STUDY")
    )


def _add_selection_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target-pattern", default=DEFAULT_TARGET_PATTERN, metavar="REGEX"
    )
    parser.add_argument("--date-order", default="text", choices=DATE_ORDERS)


def _add_archive_options(parser: ArgumentParser, required: bool = True) -> None:
    archive_group = parser.add_mutually_exclusive_group(required=required)
    archive_group.add_argument(
        "--archive-folder", metavar="DIR", help="ZIP files, at any depth"
    )
    archive_group.add_argument(
        "--archive-table", metavar="PATH", help="Parquet with path and content"
    )


def _add_replay_options(parser: ArgumentParser) -> None:
    parser.add_argument("--start-archive", help="in force until a version has its own")
    parser.add_argument("--email-domain", default=DEFAULT_EMAIL_DOMAIN)
    parser.add_argument(
        "--registry", help="the target or delivery, if the chains have several"
    )
    for flag, help_text in (
        ("--attach-orphans", "go on past chains without a fork point"),
        ("--apply-ignore-rules", "leave out what .gitignore files exclude"),
        ("--git-streams", "also write streams for git fast-import"),
    ):
        parser.add_argument(flag, action="store_true", help=help_text)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stemline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, description: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        if name != "export":
            command_parser.add_argument(
                "--output", required=name != "query", metavar="DIR"
            )
        command_parser.set_defaults(run=handler, output=None)
        return command_parser

    subparser = add_command(
        "prepare", _run_prepare, "build the registry and its version chains"
    )
    _add_export_options(subparser)
    _add_selection_options(subparser)
    subparser.add_argument(
        "--per-target", action="store_true", help="every target on its own"
    )
    subparser.add_argument(
        "--expect-updates", action="store_true", help="make the first update cheap"
    )

    subparser = add_command(
        "convert", _run_convert, "turn delivered workbooks into CSV"
    )
    subparser.add_argument("folder", help="holds <delivery number>/<source>.xls")

    subparser = add_command(
        "deliveries", _run_deliveries, "build the chains of many delivered registries"
    )
    subparser.add_argument(
        "folder", help="holds <delivery number>/<source>.xls, or what convert wrote"
    )
    _add_selection_options(subparser)
    subparser.add_argument(
        "--replay", action="store_true", help="also build their histories"
    )
    subparser.add_argument("--email-domain", default=DEFAULT_EMAIL_DOMAIN)

    subparser = add_command(
        "replay",
        _run_replay,
        "replay stored chains as commits; by default all families",
    )
    subparser.add_argument("--chains", required=True, metavar="DIR")
    _add_archive_options(subparser)
    _add_replay_options(subparser)
    selector_group = subparser.add_mutually_exclusive_group()
    selector_group.add_argument(
        "--selector", help="one history of the base references that contain this"
    )
    selector_group.add_argument(
        "--requests", metavar="PATH", help="Parquet with one selector per row"
    )

    subparser = add_command(
        "migrate", _run_migrate, "prepare if exports are given, replay if archives are"
    )
    _add_export_options(subparser, required=False)
    _add_selection_options(subparser)
    _add_archive_options(subparser, required=False)
    _add_replay_options(subparser)

    subparser = add_command(
        "export",
        _export,
        "print the stream of one run, for piping into git fast-import",
    )
    subparser.add_argument(
        "history", help="the output folder of a replay with --git-streams"
    )
    subparser.add_argument(
        "name", help="the run: a base reference, a selector or a request id"
    )

    subparser = add_command(
        "stock",
        _run_inventory,
        "list the archives in a folder with their checksums and status",
    )
    subparser.add_argument("folder")

    subparser = add_command(
        "resume", _run_resume, "start or continue a migration that runs in waves"
    )
    _add_export_options(subparser)
    _add_selection_options(subparser)
    subparser.add_argument("--waves", type=int, default=migrate.DEFAULT_WAVES)
    subparser.add_argument("--email-domain", default=DEFAULT_EMAIL_DOMAIN)

    subparser = add_command(
        "update", _run_update, "apply later exports to a prepared folder"
    )
    subparser.add_argument("updates", help="Parquet file or folder of export updates")

    subparser = add_command(
        "refresh", _run_refresh, "bring the histories of an updated folder up to date"
    )
    _add_archive_options(subparser)

    subparser = add_command(
        "stream", _run_stream, "keep tables current from Parquet files as they arrive"
    )
    subparser.add_argument(
        "job", choices=["registry", "activity", "predecessors", "archives", "pairs"]
    )
    subparser.add_argument(
        "feeds", help="holds the folders export_updates and archive_files"
    )
    _add_export_options(subparser, required=False)
    subparser.add_argument(
        "--target-pattern", default=DEFAULT_TARGET_PATTERN, metavar="REGEX"
    )
    subparser.add_argument("--files-per-batch", type=int, metavar="N")
    subparser.add_argument(
        "--every", help="keep running, as in '5 minutes'; by default catch up and stop"
    )

    subparser = add_command(
        "predict",
        _run_predict,
        "train a model, score all lines and show the test figures",
    )
    subparser.add_argument("what", choices=_MODELS)
    _add_export_options(subparser)

    subparser = add_command(
        "query", _run_query, "show a ready-made query, or write it as Parquet"
    )
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    subparser.add_argument(
        "--data", required=True, metavar="DIR", help="holds the input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    args.run(spark, args)
    if args.output:
        store = Store(spark, args.output)
        for table in store.tables:
            print(table, *store.locations(table), sep="\t")
