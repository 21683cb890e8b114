"""Turn ad-server reports into snapshots of total and out-of-footprint delivery."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.ingest import token_lines
from adtally.ingest.downloads import read_downloads
from adtally.ingest.headers import HEADER_LINE
from adtally.ingest.market_list import Exclusions, read_market_table
from adtally.ingest.questions import Question, query_folder
from adtally.jobs.conform import conform_downloads
from adtally.jobs.current_facts import CurrentFactStore
from adtally.jobs.folder_tables import FolderTables
from adtally.jobs.load import LineStore, load_downloads, load_prepared
from adtally.jobs.prepare import DEFAULT_OUTPUT, prepare_downloads, prepare_headers
from adtally.jobs.redownloads import LatestDownloadStore
from adtally.jobs.resumable_load import ResumableLoad, load_new_files
from adtally.jobs.snapshot_report import (
    read_quarantine,
    run_monthly_report,
    run_snapshot_report,
)
from adtally.jobs.stored_snapshot import SnapshotStore
from adtally.jobs.warehouse import build_warehouse
from adtally.operators.sampling import SAMPLE_SIZE
from adtally.plans import inputs
from adtally.plans.catalog import parse_parameters, discover_plans
from adtally.reports.estimates import active_placements_between
from adtally.reports.footprint import digital_footprint
from adtally.schema import (
    ORDER_ACTIVITY,
    QUALIFICATION_ACTIVITY,
    FieldNames,
    report_fields,
)
from adtally.session import build_session
from adtally.sources.lines import (
    LineSet,
    read_file_modification_times,
    read_lines,
    read_text,
)
from adtally.sources.metadata import read_header
from adtally.sources.sinks import (
    write_partitioned_by_flag,
    write_split_in_one_pass,
    write_tsv,
)
from adtally.sources.tables import read_parquet, read_table
from adtally.storage.folders import exists, require_inputs, require_outputs_absent
from adtally.storage.stored_table import StoredTable
from adtally.streaming.closed_days import start_closed_days
from adtally.streaming.ingest import start_ingest, read_download_stream
from adtally.streaming.leak_alerts import start_leak_alerts
from adtally.streaming.placement_runs import start_placement_runs
from adtally.streaming.restated_totals import start_restated_totals
from adtally.streaming.runner import read_ad_row_stream
from adtally.streaming.snapshot import start_snapshot

Command = Callable[[SparkSession, Namespace], None]

PREVIEW_ROW_LIMIT = 50
DEFAULT_BATCH_BYTES = 100 << 30

_ROW_STREAMS = {
    "closed-days": start_closed_days,
    "restated-totals": start_restated_totals,
    "placement-runs": start_placement_runs,
}
_FOOTPRINT_STREAMS = {"snapshot": start_snapshot, "leak-alerts": start_leak_alerts}

_INPUT_PATH_HELP = {
    "data": "folder of prepared report files, plain or gzip",
    "metadata": "folder with fields.csv and markets.csv",
    "downloads": "downloaded reports: a file, a folder or a glob pattern",
    "markets": "the market list: a .parquet table, or a metadata folder",
    "rows": "Parquet file or folder of ad rows",
    "warehouse": "folder of <table>.parquet files; with --metadata, text files or a loaded table",
    "archive": "a folder of downloads, or a warehouse that holds them",
    "titles": "file that holds only a title row",
    "list": "text file with one value per line",
    "sketches": "folder that the report approx_active_placements wrote",
    "landing": "folder in which new files appear",
}
_PATH_HELP = {
    **_INPUT_PATH_HELP,
    "table": "folder in which the job keeps its tables",
    "output": "folder to write to; nothing in it is overwritten",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A missing input, a taken output or an unknown field gives status 1."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    given = vars(args)
    try:
        require_inputs(
            spark, *(given[name] for name in _INPUT_PATH_HELP if given.get(name))
        )
        args.command(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"adtally: {error}", file=sys.stderr)
        return 1
    return 0


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write the snapshot of prepared files as tab-separated text."""
    folders = (args.data, args.metadata, args.output)
    left_out = Exclusions(args.exclude_market, args.exclude_state)
    run_snapshot_report(
        spark, *folders, _fields(args), per_month=args.per_month, exclusions=left_out
    )
    _print_quarantine_counts(read_quarantine(spark, args.output))


def monthly(spark: SparkSession, args: Namespace) -> None:
    """Write the snapshot of raw downloads, with each month's own sums."""
    markets = _read_markets(spark, args.markets)
    run_monthly_report(spark, args.downloads, markets, args.output, _fields(args))
    _print_quarantine_counts(read_quarantine(spark, args.output))


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Strip preamble and footer from downloads, sample them and compress them."""
    prepare_downloads(
        spark, args.sources, args.output, args.sample_output, args.sample_size
    )


def headers(spark: SparkSession, args: Namespace) -> None:
    """Turn title rows into import-safe names: write header files, or else preview them."""
    found = read_lines(spark, args.downloads)
    names = prepare_headers(found, args.output, args.title_line)
    if short := found.files.where(f"line_count < {args.title_line}").count():
        print(f"files without a line {args.title_line}: {short}; see --title-line")
    if args.output is None:
        names.orderBy("file_id").show(args.preview, truncate=False)


def conform(spark: SparkSession, args: Namespace) -> None:
    """Rewrite downloads of differing layouts into that of one title row, for the snapshot job."""
    conform_downloads(spark, args.downloads, args.titles, args.output, _fields(args))
    _print_quarantine_counts(read_quarantine(spark, args.output))


def warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the warehouse that the standard reports read, from raw downloads."""
    _print_quarantine_counts(
        build_warehouse(
            spark, args.downloads, args.metadata, args.output, fields=_fields(args)
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Filter, group, count and add up prepared files by the names of their fields."""
    question = Question(args.month, args.where, args.group_by, args.count, args.total)
    _write_or_preview(
        spark, args, lambda: query_folder(spark, args.data, args.metadata, question)
    )


def split(spark: SparkSession, args: Namespace) -> None:
    """Write prepared lines as one data set per value of a field, or as listed and unlisted ones."""
    require_outputs_absent(spark, args.output)
    lines = read_lines(spark, args.data).lines
    header = read_header(spark, args.metadata)
    if args.list is None:
        valued = token_lines.with_field(lines, header, args.field)
        write_split_in_one_pass(valued, "field_value", args.output)
    else:
        listed = read_text(spark, args.list)
        flagged = token_lines.flag_listed(lines, header, args.field, listed, "listed")
        write_partitioned_by_flag(flagged, "listed", args.output)


def active_placements(spark: SparkSession, args: Namespace) -> None:
    """Estimate the placements active in a period from stored sketches alone."""
    sketches = spark.read.parquet(args.sketches)
    _write_or_preview(
        spark, args, lambda: active_placements_between(sketches, *args.period)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load raw downloads into a typed table stored by month."""
    _print_counts(load_downloads(spark, args.downloads, args.table, _fields(args)))


def convert(spark: SparkSession, args: Namespace) -> None:
    """Load prepared files into a typed table stored by month."""
    _print_counts(
        load_prepared(spark, args.data, args.metadata, args.table, _fields(args))
    )


def load_new(spark: SparkSession, args: Namespace) -> None:
    """Load those downloads that earlier runs have not finished."""
    job = ResumableLoad(spark, args.table, _fields(args))
    if stored := _read_warehouse_downloads(spark, args.archive):
        job.run(*stored)
    else:
        load_new_files(spark, args.archive, job)
    _print_counts(job.store)


def merge_days(spark: SparkSession, args: Namespace) -> None:
    """Merge downloads so that each account's day comes from the newest."""
    job = LatestDownloadStore(spark, args.table, _fields(args))
    if stored := _read_warehouse_downloads(spark, args.archive):
        job.merge(*stored)
    else:
        job.merge(
            read_file_modification_times(spark, args.archive),
            read_downloads(spark, args.archive),
        )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge late, repeated and restated rows into a table of current facts."""
    CurrentFactStore(spark, args.table).merge(read_parquet(spark, args.rows, "ad_rows"))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add new rows to a stored snapshot, rewriting only the months that they touch."""
    rows = read_parquet(spark, args.rows, "ad_rows")
    footprint = digital_footprint(_read_markets(spark, args.markets))
    SnapshotStore(spark, args.table).add_rows(rows, footprint, args.batch)


def stream_downloads(spark: SparkSession, args: Namespace) -> None:
    """Load raw downloads as they land in a folder, each exactly once."""
    arriving = read_download_stream(
        spark, args.landing, maxBytesPerTrigger=args.batch_bytes
    )
    start_ingest(arriving, args.table, args.interval, _fields(args)).awaitTermination()


def stream_rows(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as Parquet files of ad rows land in a folder."""
    rows = read_ad_row_stream(spark, args.landing, maxBytesPerTrigger=args.batch_bytes)
    if args.job in _ROW_STREAMS:
        query = _ROW_STREAMS[args.job](rows, args.table, args.interval)
    elif args.markets is None:
        raise ValueError(f"the job {args.job} needs --markets")
    else:
        footprint = digital_footprint(_read_markets(spark, args.markets))
        query = _FOOTPRINT_STREAMS[args.job](rows, footprint, args.table, args.interval)
    query.awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Gather a stored table's appends into few files, and print the paths no longer in use."""
    table = StoredTable(spark, args.stored_table)
    table.compact()
    for path in table.unused_paths():
        print(path)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report over a warehouse or plain folders: write it, or else preview it."""
    plan = discover_plans()[args.name]
    parameters = parse_parameters(plan, dict(args.set))
    tables = (
        FolderTables(args.warehouse, args.metadata) if args.metadata else args.warehouse
    )
    _write_or_preview(spark, args, lambda: plan(spark, tables, **parameters))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="adtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *places: str, parses_reports: bool = False
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for place in places:
            options.add_argument(place, help=_PATH_HELP[place])
        if parses_reports:
            activities = options.add_argument_group(
                "how the conversion columns' clean names start"
            )
            activities.add_argument(
                "--qualification-activity", default=QUALIFICATION_ACTIVITY
            )
            activities.add_argument("--order-activity", default=ORDER_ACTIVITY)
        return options

    options = add(snapshot, "data", "metadata", "output", parses_reports=True)
    options.add_argument(
        "--per-month", action="store_true", help="sum months, not lifetimes"
    )
    for part in ("market", "state"):
        _add_repeatable_option(
            options,
            f"--exclude-{part}",
            "TEXT",
            f"leave out areas whose {part} holds it",
        )

    add(monthly, "downloads", "markets", "output", parses_reports=True)

    options = add(prepare)
    options.add_argument(
        "sources", nargs="+", metavar="downloads", help=_PATH_HELP["downloads"]
    )
    options.add_argument(
        "--output", default=DEFAULT_OUTPUT, help="default: %(default)s"
    )
    options.add_argument(
        "--sample-output", help="default: the output's name with _sample added"
    )
    options.add_argument(
        "--sample-size", type=int, default=SAMPLE_SIZE, help="lines per file"
    )

    options = add(headers, "downloads")
    options.add_argument(
        "--title-line", type=int, default=HEADER_LINE, help="default: %(default)s"
    )
    _add_output_options(options)

    add(conform, "downloads", "titles", "output", parses_reports=True)
    add(warehouse, "downloads", "metadata", "output", parses_reports=True)

    options = add(query, "data", "metadata")
    options.add_argument("--month", help="as YYYY-MM")
    _add_repeatable_option(
        options, "--where", "FIELD=TEXT", "keep the lines with this value", _parameter
    )
    _add_repeatable_option(options, "--group-by", "FIELD", "give a row for each value")
    _add_repeatable_option(options, "--count", "FIELD", "count its distinct values")
    _add_repeatable_option(options, "--total", "FIELD", "add up its integers")
    _add_output_options(options, "parquet", "tsv")

    options = add(split, "data", "metadata", "output")
    options.add_argument("field", help="a name in fields.csv")
    options.add_argument("--list", help=_PATH_HELP["list"])

    options = add(active_placements, "sketches")
    options.add_argument(
        "period", nargs=2, metavar="day", help="the first and the last day"
    )
    _add_output_options(options, "parquet", "tsv")

    add(load, "downloads", "table", parses_reports=True)
    add(convert, "data", "metadata", "table", parses_reports=True)
    add(load_new, "archive", "table", parses_reports=True)
    add(merge_days, "archive", "table", parses_reports=True)
    add(upsert, "rows", "table")

    options = add(refresh, "rows", "markets", "table")
    options.add_argument(
        "batch", type=int, help="the rows' own number; a repeat is skipped"
    )

    _add_batch_options(add(stream_downloads, "landing", "table", parses_reports=True))

    options = add(stream_rows, "landing", "table")
    options.add_argument(
        "--job", required=True, choices=[*_FOOTPRINT_STREAMS, *_ROW_STREAMS]
    )
    options.add_argument("--markets", help=_PATH_HELP["markets"])
    _add_batch_options(options)

    add(compact).add_argument(
        "stored_table", help="folder that holds data/ and commits/"
    )

    options = add(report, "warehouse")
    options.add_argument(
        "name", choices=discover_plans(), metavar="name", help="%(choices)s"
    )
    options.add_argument("--metadata", help=_PATH_HELP["metadata"])
    _add_repeatable_option(
        options,
        "--set",
        "KEY=VALUE",
        "a parameter; a list is given as JSON",
        _parameter,
    )
    _add_output_options(options, "parquet", "tsv")
    return parser


def _add_repeatable_option(
    options: ArgumentParser, flag: str, value: str, purpose: str, parse: Callable = str
) -> None:
    options.add_argument(
        flag, type=parse, action="append", default=[], metavar=value, help=purpose
    )


def _add_output_options(options: ArgumentParser, *formats: str) -> None:
    options.add_argument("--output", help=_PATH_HELP["output"])
    options.add_argument(
        "--preview", type=int, default=PREVIEW_ROW_LIMIT, help="rows to show instead"
    )
    if formats:
        options.add_argument("--format", choices=formats, default=formats[0])


def _add_batch_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, the job catches up and stops",
    )
    options.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="a backlog is worked off in batches of about this size",
    )


def _parameter(text: str) -> tuple[str, str]:
    key, has_value, value = text.partition("=")
    if not has_value:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _read_warehouse_downloads(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, LineSet] | None:
    """The files and lines of a warehouse's downloads; ``None`` for any other folder."""
    if not exists(spark, f"{folder}/report_lines.parquet"):
        return None
    return read_table(spark, folder, "report_files"), inputs.downloads(spark, folder)


def _fields(args: Namespace) -> FieldNames:
    return report_fields(args.qualification_activity, args.order_activity)


def _read_markets(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "markets")
    return read_market_table(spark, path)


def _print_counts(store: LineStore) -> None:
    print(f"lines loaded: {store.facts().count()}")
    _print_quarantine_counts(store.quarantine())


def _print_quarantine_counts(quarantine: DataFrame) -> None:
    for fault, count in sorted(quarantine.groupBy("fault").count().collect()):
        print(f"lines quarantined for their {fault}: {count}")


def _write_or_preview(
    spark: SparkSession, args: Namespace, compute: Callable[[], DataFrame]
) -> None:
    """Write a result, once its place is known to be free, or else preview it."""
    if args.output is None:
        compute().show(args.preview, truncate=False)
        return
    require_outputs_absent(spark, args.output)
    if args.format == "tsv":
        write_tsv(compute(), args.output)
    else:
        compute().write.parquet(args.output)
