"""Command-line interface: one subcommand per job, ``stream`` for streaming jobs and ``query`` for named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.numbers import NumberFormat
from foliolake.operators.cleaning import filter_date_range
from foliolake.operators.refining import RefineConfig, get_dependent_snapshots
from foliolake.plans.constituents import upsert_holding_states, merge_attribute_versions
from foliolake.plans.daily_load import daily_load
from foliolake.plans.ingest import ingest
from foliolake.plans.raw_upkeep import compact, validate
from foliolake.plans.refine import (
    backfill,
    publish_day,
    publish_latest_only,
    publish_snapshots,
)
from foliolake.plans.repair import (
    apply_redeliveries,
    reconcile,
    resume_unfinished,
    verify,
)
from foliolake.plans.requests import refine_requested, store_requests
from foliolake.plans.rollback import roll_back, get_row_changes
from foliolake.plans.serve import run_sql
from foliolake.plans.takeover import (
    import_history,
    publish_to_roots,
    refine_roots,
    take_over,
)
from foliolake.plans.versions import build_metric_versions
from foliolake.registry import get_all_queries
from foliolake.schemas import INPUT_SCHEMAS, LOOKBACK_DAYS
from foliolake.session import build_session, scoped_settings
from foliolake.sources.clustered_table import TARGET_FILE_BYTES
from foliolake.sources.folders import Folder
from foliolake.sources.foreign import ForeignSource, IndexFolders
from foliolake.sources.history import SnapshotHistory
from foliolake.sources.lake import DEFAULT_TABLE, Lake
from foliolake.sources.parquet_table import ParquetTable
from foliolake.sources.roots import DEFAULT_PREFIX, IndexRoots
from foliolake.sources.scratch import temporary_results
from foliolake.sources.snapshots import FilteredSnapshotSource, SnapshotSource
from foliolake.sources.tables import NUMBER_FORMAT_SETTING, file_stream_reader
from foliolake.streaming.arrivals import (
    match_arrivals_to_runs,
    register_arrivals,
    watch_arrivals,
)
from foliolake.streaming.layers import (
    apply_late_snapshots,
    ingest_as_pages_land,
    refine_on_arrival,
)
from foliolake.streaming.metrics import track_latest_metrics, watch_latest_metrics
from foliolake.streaming.notices import (
    deduplicate_requests,
    fold_bursts,
    monitor_traffic,
)

log = logging.getLogger(__name__)

# Maps each input option to the table whose schema it is read with.
INPUTS = {
    "pages": "portfolio_pages",
    "snapshots": "raw_snapshots",
    "redeliveries": "snapshot_redeliveries",
    "notifications": "object_notifications",
    "runs": "refine_runs",
    "objects": "lake_objects",
}

# Streaming jobs that take input DataFrames and a lake, each with the names of its input options.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], list[str]]] = {
    "ingest": (ingest_as_pages_land, ["pages"]),
    "late-snapshots": (apply_late_snapshots, ["redeliveries"]),
    "file-register": (register_arrivals, ["snapshots"]),
    "latest-metrics": (track_latest_metrics, ["snapshots"]),
    "requests": (deduplicate_requests, ["notifications"]),
    "bursts": (fold_bursts, ["notifications"]),
    "traffic": (monitor_traffic, ["notifications"]),
    "run-matches": (match_arrivals_to_runs, ["objects", "runs"]),
}

# Streaming jobs that consume the lake's change log, or another source whose snapshots are overwritten.
WATCHERS: dict[str, Callable[..., StreamingQuery]] = {
    "refine": refine_on_arrival,
    "watch-files": watch_arrivals,
    "watch-metrics": watch_latest_metrics,
}

# Parsers for named-query option values, keyed by the option's type annotation.
_OPTION_READERS = {
    "date": date.fromisoformat,
    "int": int,
    "float": float,
    "str": str,
    "str | None": str,
}

_NUMBER_FORMATS = [fmt.value for fmt in NumberFormat]

Job = Callable[[Lake, Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a non-zero status if the arguments are invalid or the job fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foliolake").setLevel(logging.INFO)
    spark = build_session(
        getattr(args, "job_name", None) or f"foliolake {args.command}"
    )
    with temporary_results():
        if "lake" not in args:
            args.job(spark, args)
            return
        with _open_lake(spark, args) as lake:
            args.job(lake, args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="foliolake", description="A lake of daily stock-index portfolios."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_raw_jobs(commands)
    _add_refining_jobs(commands)
    _add_version_jobs(commands)
    _add_stream_jobs(
        commands.add_parser("stream", help="run a stream").add_subparsers(
            required=True, metavar="STREAM"
        )
    )

    sql_cmd = _add_job(
        commands,
        "sql",
        "run a read-only query on the refined table, which it calls `refined`",
        _sql,
    )
    sql_cmd.add_argument("text")
    sql_cmd.add_argument(
        "--param",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="binds :NAME",
    )
    _add_output_options(sql_cmd)

    query_cmd = commands.add_parser(
        "query", help="run a named query on a folder of input tables"
    )
    query_cmd.set_defaults(job=_query)
    query_cmd.add_argument(
        "name",
        choices=list(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each table as NAME.parquet, or is a lake",
    )
    query_cmd.add_argument(
        "--param",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="sets one of its options",
    )
    query_cmd.add_argument(
        "--numbers",
        choices=_NUMBER_FORMATS,
        help="how a report or a model reads numbers in text",
    )
    _add_output_options(query_cmd)

    roots_cmd = commands.add_parser(
        "refine-roots",
        help="refine the notified days under each index's own storage root",
    )
    roots_cmd.set_defaults(job=_refine_roots)
    roots_cmd.add_argument(
        "--notifications",
        required=True,
        metavar="PATH",
        help="Parquet rows of object_notifications",
    )
    _add_root_options(roots_cmd, "day")
    _add_rule_options(roots_cmd)
    _add_output_options(roots_cmd)
    return parser


def _add_raw_jobs(commands) -> None:
    _add_job(
        commands, "ingest", "store landed pages as raw snapshots", _ingest, "pages"
    )
    _add_job(
        commands,
        "import",
        "store existing raw rows in the raw layer",
        _import,
        "snapshots",
    )
    import_history_cmd = _add_job(
        commands,
        "import-history",
        "store another tool's day folders as typed history",
        _import_history,
    )
    import_history_cmd.add_argument(
        "--source",
        action="append",
        required=True,
        type=_parse_foreign_source,
        metavar="FORMAT[:BUCKET]=PATH",
        help="the bucket is for files that name none; may be repeated",
    )
    take_over_cmd = _add_job(
        commands,
        "take-over",
        "import the raw folder of each index's root, and publish it",
        _take_over,
    )
    _add_root_options(take_over_cmd, "ticker")
    publish_roots_cmd = _add_job(
        commands,
        "publish-roots",
        "copy each index's newest refined day to its root",
        _publish_roots,
    )
    _add_root_options(publish_roots_cmd, "ticker")
    changes_cmd = _add_job(
        commands,
        "changes",
        "list the snapshots that each commit to the raw layer changed",
        _changes,
    )
    changes_cmd.add_argument("--after", type=int, default=0, metavar="COMMIT")
    files_cmd = _add_job(
        commands,
        "files",
        "list the raw layer's files with their buckets and sizes",
        _files,
    )
    for cmd in (changes_cmd, files_cmd):
        _add_output_options(cmd)
    _add_job(
        commands,
        "recover",
        "complete the commits that a dead writer left unfinished",
        _recover,
    )
    _add_job(
        commands,
        "compact",
        "keep only each day's newest snapshot in the raw layer",
        _compact,
    )
    _add_job(
        commands,
        "validate",
        "split the raw layer into clean and quarantined rows",
        _validate,
    )
    _add_job(
        commands,
        "store-requests",
        "store the requests that notifications make",
        _store_requests,
        "notifications",
    )
    constituents_cmd = _add_job(
        commands,
        "constituents",
        "merge raw days into the constituent tables",
        _merge_constituents,
    )
    _add_range_options(constituents_cmd)


def _add_refining_jobs(commands) -> None:
    refine_day_cmd = _add_job(
        commands,
        "refine-day",
        "refine and publish one day",
        _refine_day,
        layout="ticker",
    )
    refine_day_cmd.add_argument("--job-name", required=True)
    refine_day_cmd.add_argument(
        "--date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    refine_day_cmd.add_argument(
        "--replace-table",
        action="store_true",
        help="drop everything that was published before",
    )

    backfill_cmd = _add_job(
        commands,
        "backfill",
        "rebuild a range of refined days, by default all",
        _backfill,
    )
    _add_range_options(backfill_cmd)
    latest_cmd = _add_job(
        commands,
        "publish-latest",
        "publish only each index's newest day",
        _latest,
        layout="ticker",
    )
    requested_cmd = _add_job(
        commands,
        "refine-requested",
        "refine the notified days",
        _refine_requested,
        "notifications",
    )
    resume_cmd = _add_job(
        commands,
        "resume",
        "refine the days whose runs never succeeded",
        _resume,
        "runs",
    )
    verify_cmd = _add_job(
        commands,
        "verify",
        "compare the published days with the raw rows; fail if any differ",
        _verify,
    )
    verify_cmd.add_argument(
        "--repair",
        action="store_true",
        help="republish the days that differ instead of failing",
    )
    _add_range_options(verify_cmd)
    reconcile_cmd = _add_job(
        commands,
        "reconcile",
        "pair published rows with due ones; republish the faulty days",
        _reconcile,
    )
    _add_output_options(reconcile_cmd)
    versions_cmd = _add_job(
        commands,
        "versions",
        "keep the metrics as they were once known",
        _versions,
        "redeliveries",
    )
    for cmd in (
        refine_day_cmd,
        backfill_cmd,
        latest_cmd,
        requested_cmd,
        resume_cmd,
        verify_cmd,
        reconcile_cmd,
        versions_cmd,
    ):
        _add_source_option(cmd)

    daily_load_cmd = _add_job(
        commands,
        "daily-load",
        "ingest pages, then publish their days",
        _daily_load,
        "pages",
    )
    _add_root_options(daily_load_cmd, "ticker", required=False)
    for cmd in (requested_cmd, daily_load_cmd):
        cmd.add_argument(
            "--cascade",
            action="store_true",
            help="also republish the days that look back on these",
        )
    _add_job(
        commands,
        "redeliver",
        "apply corrected snapshots to both layers",
        _redeliver,
        "redeliveries",
    )


def _add_version_jobs(commands) -> None:
    commits_cmd = _add_job(
        commands, "commits", "list the versions of a layer, one per commit", _commits
    )
    as_of_cmd = _add_job(
        commands, "as-of", "read a layer as it was at an earlier version", _as_of
    )
    diff_cmd = _add_job(
        commands, "diff", "list the raw rows that came or went since a version", _diff
    )
    roll_back_cmd = _add_job(
        commands,
        "roll-back",
        "undo the raw changes since a version, and republish",
        _roll_back,
    )
    for cmd in (commits_cmd, as_of_cmd):
        cmd.add_argument(
            "--layer",
            choices=["raw", "imported", "refined"],
            default="raw",
            help="(%(default)s)",
        )
    for cmd in (as_of_cmd, diff_cmd, roll_back_cmd):
        cmd.add_argument(
            "--version",
            required=True,
            type=_parse_version_or_timestamp,
            help="a commit number, or an ISO time (UTC)",
        )
    for cmd in (diff_cmd, roll_back_cmd):
        cmd.add_argument(
            "--bucket",
            action="append",
            default=[],
            help="work on this index only; may be repeated",
        )
    for cmd in (commits_cmd, as_of_cmd, diff_cmd):
        _add_output_options(cmd)


def _add_stream_jobs(commands) -> None:
    stream_cmds = []
    for name, start_stream in WATCHERS.items():
        cmd = _add_job(commands, name, start_stream.__doc__.splitlines()[0], _watch)
        cmd.set_defaults(start=start_stream)
        _add_source_option(cmd)
        stream_cmds.append(cmd)
    for name, (start_stream, inputs) in STREAMS.items():
        cmd = _add_job(
            commands, name, start_stream.__doc__.splitlines()[0], _stream, *inputs
        )
        cmd.set_defaults(start=start_stream, inputs=inputs)
        stream_cmds.append(cmd)
    for cmd in stream_cmds:
        cmd.add_argument(
            "--interval", help='keep running, with a batch every "5 minutes" or so'
        )
        cmd.add_argument("--files-per-batch", type=int)


def _add_job(
    commands, name: str, help_text: str, job: Job, *inputs: str, layout: str = "day"
) -> ArgumentParser:
    parser = commands.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(job=job)
    for option in inputs:
        parser.add_argument(
            f"--{option}",
            required=True,
            metavar="PATH",
            help=f"rows of {INPUTS[option]}",
        )
    if inputs:
        parser.add_argument(
            "--input-format", choices=["parquet", "json", "orc"], default="parquet"
        )
    lake_group = parser.add_argument_group("lake")
    lake_group.add_argument(
        "--lake", required=True, metavar="URI", help="the target location"
    )
    lake_group.add_argument(
        "--table",
        default=DEFAULT_TABLE,
        help="the refined table's catalog name (%(default)s)",
    )
    lake_group.add_argument(
        "--layout",
        choices=["day", "ticker"],
        default=layout,
        help="of a new refined table (%(default)s)",
    )
    lake_group.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="per file, uncompressed (%(default)s)",
    )
    _add_rule_options(lake_group)
    return parser


def _add_rule_options(parser) -> None:
    parser.add_argument(
        "--numbers", choices=_NUMBER_FORMATS, default=NumberFormat.BRAZILIAN.value
    )
    parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS, metavar="N")


def _add_root_options(
    parser: ArgumentParser, layout: str, required: bool = True
) -> None:
    roots_group = parser.add_argument_group("the indexes' own storage roots")
    roots_group.add_argument(
        "--root",
        action="append",
        required=required,
        type=_parse_key_value,
        metavar="BUCKET=URI",
    )
    roots_group.add_argument(
        "--root-tables",
        default=DEFAULT_PREFIX,
        metavar="PREFIX",
        help="of their catalog names",
    )
    roots_group.add_argument(
        "--root-layout",
        choices=["day", "ticker"],
        default=layout,
        help="of a new table (%(default)s)",
    )


def _add_source_option(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--bucket", action="append", help="work on this index only; may be repeated"
    )
    source_group.add_argument(
        "--index-folder",
        action="append",
        type=_parse_key_value,
        metavar="BUCKET=PATH",
        help="read an index's own dt=YYYY-MM-DD folders instead of the lake's history; may be repeated",
    )


def _add_range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from", dest="first", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    parser.add_argument(
        "--to", dest="last", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result as Parquet to this new folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="else print this many rows (%(default)s)",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_version_or_timestamp(text: str) -> int | datetime:
    return int(text) if text.isdecimal() else datetime.fromisoformat(text)


def _parse_foreign_source(text: str) -> ForeignSource:
    source_spec, location = _parse_key_value(text)
    number_format, _, bucket = source_spec.partition(":")
    return ForeignSource(location, NumberFormat(number_format), bucket or None)


def _build_rules(args: Namespace) -> RefineConfig:
    return RefineConfig(NumberFormat(args.numbers), args.lookback_days)


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    layout = {"by_ticker": args.layout == "ticker", "file_bytes": args.file_mb << 20}
    return Lake(
        spark, args.lake, table_name=args.table, rules=_build_rules(args), **layout
    )


def _build_index_roots(spark: SparkSession, args: Namespace) -> IndexRoots:
    return IndexRoots(
        spark, dict(args.root), args.root_tables, args.root_layout == "ticker"
    )


def _read_input(lake: Lake, args: Namespace, option: str) -> DataFrame:
    return lake.spark.read.schema(INPUT_SCHEMAS[INPUTS[option]]).load(
        getattr(args, option), args.input_format
    )


def _require_history(lake: Lake) -> SnapshotHistory:
    """Return the snapshot history, or exit if it does not exist.

    Treating a mistyped path as an empty lake would delete the data in refined partitions.
    """
    if not lake.history.exists():
        raise SystemExit(
            f"There is no raw layer at {lake.raw.path}, and nothing was imported"
        )
    return lake.history


def _get_raw_source(lake: Lake, args: Namespace) -> SnapshotSource:
    """Return the raw source: the given index folders, or the lake's history, optionally filtered by bucket."""
    if getattr(args, "index_folder", None):
        return IndexFolders(
            lake.spark, dict(args.index_folder), lake.rules.number_format
        )
    return (
        FilteredSnapshotSource(_require_history(lake), args.bucket)
        if getattr(args, "bucket", None)
        else _require_history(lake)
    )


def _resolve_version(table: ParquetTable, args: Namespace) -> int:
    return (
        args.version
        if isinstance(args.version, int)
        else table.log.version_at(args.version)
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    query = get_all_queries()[args.name]
    parsers = {
        name: _OPTION_READERS[param.annotation]
        for name, param in inspect.signature(query).parameters.items()
        if param.default is not param.empty and param.annotation in _OPTION_READERS
    }
    if unknown := sorted(set(dict(args.param)) - set(parsers)):
        raise SystemExit(
            f"{args.name} has no option {', '.join(unknown)}; it has: {', '.join(parsers) or 'none'}"
        )
    if args.numbers and query.__module__.split(".")[1] not in ("analytics", "models"):
        raise SystemExit(
            f"--numbers is for the analytics and the models, and {args.name} is neither"
        )
    with scoped_settings(
        spark, {NUMBER_FORMAT_SETTING: args.numbers} if args.numbers else {}
    ):
        _write_or_show(
            query(
                spark,
                args.data,
                **{name: parsers[name](value) for name, value in args.param},
            ),
            args,
        )


def _ingest(lake: Lake, args: Namespace) -> None:
    ingest(_read_input(lake, args, "pages"), lake)


def _import(lake: Lake, args: Namespace) -> None:
    report = lake.raw.load(_read_input(lake, args, "snapshots"))
    log.info(
        "%s. Rows without a valid date are kept in %s", report, lake.raw.undated.path
    )


def _import_history(lake: Lake, args: Namespace) -> None:
    import_history(args.source, lake)


def _take_over(lake: Lake, args: Namespace) -> None:
    roots = _build_index_roots(lake.spark, args)
    take_over(roots, lake)
    backfill(FilteredSnapshotSource(_require_history(lake), roots.buckets), lake)
    _publish_roots(lake, args)


def _publish_roots(
    lake: Lake, args: Namespace, snapshots: DataFrame | None = None
) -> None:
    roots = _build_index_roots(lake.spark, args)
    for bucket in publish_to_roots(lake, roots, snapshots):
        log.info("Published %s as %s", bucket, roots.table_name(bucket))


def _changes(lake: Lake, args: Namespace) -> None:
    _write_or_show(lake.raw.change_log(args.after), args)


def _files(lake: Lake, args: Namespace) -> None:
    _write_or_show(lake.raw.manifest(), args)


def _commits(lake: Lake, args: Namespace) -> None:
    _write_or_show(getattr(lake, args.layer).versions(), args)


def _as_of(lake: Lake, args: Namespace) -> None:
    layer = getattr(lake, args.layer)
    _write_or_show(layer.read_version(_resolve_version(layer, args)), args)


def _diff(lake: Lake, args: Namespace) -> None:
    layer = _require_history(lake).loaded
    _write_or_show(
        get_row_changes(layer, _resolve_version(layer, args), buckets=args.bucket), args
    )


def _roll_back(lake: Lake, args: Namespace) -> None:
    version = _resolve_version(_require_history(lake).loaded, args)
    if version == 0 and args.version != 0:
        raise SystemExit(
            f"Nothing was loaded by {args.version}. To withdraw every load, give --version 0"
        )
    roll_back(lake, version, args.bucket)


def _recover(lake: Lake, args: Namespace) -> None:
    log.info(
        "Completed the unfinished commits of: %s",
        ", ".join(lake.recover()) or "no table",
    )


def _refine_roots(spark: SparkSession, args: Namespace) -> None:
    notifications_df = spark.read.schema(INPUT_SCHEMAS["object_notifications"]).parquet(
        args.notifications
    )
    _write_or_show(
        refine_roots(
            notifications_df, _build_index_roots(spark, args), _build_rules(args)
        ).filter("outcome != 'refined'"),
        args,
    )


def _reconcile(lake: Lake, args: Namespace) -> None:
    _write_or_show(
        reconcile(_get_raw_source(lake, args), lake).filter(
            "n_missing + n_surplus > 0"
        ),
        args,
    )


def _versions(lake: Lake, args: Namespace) -> None:
    build_metric_versions(
        _get_raw_source(lake, args).read(),
        _read_input(lake, args, "redeliveries"),
        lake,
    )


def _compact(lake: Lake, args: Namespace) -> None:
    daily_stats_df = compact(_require_history(lake).loaded.read(), lake)
    daily_stats_df.groupBy().sum(
        "rows_before", "rows_superseded", "rows_repeated", "rows_after"
    ).show()


def _validate(lake: Lake, args: Namespace) -> None:
    validate(_require_history(lake).read_as_text(), lake)


def _store_requests(lake: Lake, args: Namespace) -> None:
    store_requests(_read_input(lake, args, "notifications"), lake)


def _merge_constituents(lake: Lake, args: Namespace) -> None:
    raw_df = filter_date_range(
        _get_raw_source(lake, args).read(), args.first, args.last
    )
    upsert_holding_states(raw_df, lake)
    merge_attribute_versions(raw_df, lake)


def _refine_day(lake: Lake, args: Namespace) -> None:
    publish_day(
        _get_raw_source(lake, args), lake, args.date, args.job_name, args.replace_table
    )


def _backfill(lake: Lake, args: Namespace) -> None:
    backfill(_get_raw_source(lake, args), lake, args.first, args.last)


def _latest(lake: Lake, args: Namespace) -> None:
    publish_latest_only(_get_raw_source(lake, args), lake)


def _refine_requested(lake: Lake, args: Namespace) -> None:
    refine_requested(
        _read_input(lake, args, "notifications"),
        _get_raw_source(lake, args),
        lake,
        args.cascade,
    )


def _resume(lake: Lake, args: Namespace) -> None:
    resume_unfinished(
        _read_input(lake, args, "runs"), _get_raw_source(lake, args), lake
    )


def _verify(lake: Lake, args: Namespace) -> None:
    raw_source = _get_raw_source(lake, args)
    mismatched_df = verify(raw_source, lake, args.first, args.last)
    if mismatched_df.isEmpty():
        return
    mismatched_df.show(truncate=False)
    if not args.repair:
        raise SystemExit(
            f"{mismatched_df.count()} published days differ from the raw rows"
        )
    publish_snapshots(raw_source, lake, mismatched_df)


def _daily_load(lake: Lake, args: Namespace) -> None:
    snapshots_df = daily_load(
        _read_input(lake, args, "pages"), lake, args.cascade
    ).snapshots
    if args.root:
        _publish_roots(
            lake,
            args,
            (
                get_dependent_snapshots(snapshots_df, args.lookback_days)
                if args.cascade
                else snapshots_df
            ),
        )


def _redeliver(lake: Lake, args: Namespace) -> None:
    apply_redeliveries(_read_input(lake, args, "redeliveries"), lake)


def _sql(lake: Lake, args: Namespace) -> None:
    _write_or_show(run_sql(lake, args.text, dict(args.param)), args)


def _watch(lake: Lake, args: Namespace) -> None:
    args.start(
        _get_raw_source(lake, args), lake, args.interval, args.files_per_batch
    ).awaitTermination()


def _stream(lake: Lake, args: Namespace) -> None:
    def read_input_stream(option: str) -> DataFrame:
        if Folder(lake.spark, getattr(args, option)).uri == lake.raw.path:
            raise SystemExit(
                "The raw layer sends rewritten rows again; follow it with watch-files or watch-metrics"
            )
        reader = file_stream_reader(
            lake.spark, INPUT_SCHEMAS[INPUTS[option]], args.files_per_batch
        )
        return reader.load(getattr(args, option), args.input_format)

    args.start(
        *map(read_input_stream, args.inputs), lake, args.interval
    ).awaitTermination()
