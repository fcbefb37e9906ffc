"""Run the medallion pipeline, table maintenance, streaming jobs and packaged jobs."""

from __future__ import annotations

import inspect
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from farelake.jobs import discover_jobs, discover_streaming_jobs
from farelake.medallion import maintenance
from farelake.medallion.hops import run_medallion_pipeline, start_bronze
from farelake.medallion.inspection import reconcile_by_day
from farelake.medallion.intake import STAGES, preview_stages
from farelake.medallion.layers import Layers, set_up_layers
from farelake.medallion.progress import ProgressLog, probe_input
from farelake.quality.quarantine import start_screened_bronze
from farelake.schemas import ARCHIVE, ZONES
from farelake.session import build_session
from farelake.sources.feeds import read_message_stream
from farelake.storage.appends import UnreadRows
from farelake.storage.workspace import Workspace, drop_scratch_workspaces
from farelake.streaming.runner import EARLIEST, LATEST, CheckpointMismatch, reset_stream

LOG_EVERY_SECONDS = 30

VIEWS: dict[str, Callable[[Layers], DataFrame]] = {
    "bronze": lambda layers: layers.bronze.read(),
    "silver": lambda layers: layers.silver.read(),
    "gold": lambda layers: layers.gold.read(),
    "quarantine": lambda layers: layers.quarantine.read(),
    "progress": lambda layers: ProgressLog(layers.workspace)
    .report()
    .sort(desc("started_at")),
    "reconciliation": lambda layers: reconcile_by_day(
        layers.bronze.read(), layers.silver.read()
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {_get_docstring_summary(job)}")
    else:
        args.run(build_session(args.master, dict(args.conf)), args)


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the bronze, silver and gold tables if they do not exist."""
    for table in _init_layers(spark, args).tables().values():
        print(f"{table.name}: {table.folder.uri}")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Stream a feed through bronze and silver to gold."""
    layers = _init_layers(spark, args)
    messages = _open_feed(spark, args)
    if args.rejoin:
        maintenance.reset_bronze_to_latest(layers, messages)
    progress_log = ProgressLog(layers.workspace)
    with progress_log.recording(layers):
        pipeline = run_medallion_pipeline(
            messages,
            layers.workspace,
            every=args.every,
            start=args.start,
            batch_bytes=args.batch_bytes,
            bronze_hop=start_screened_bronze if args.quarantine else start_bronze,
            probe=probe_input,
        )
        last_compacted_at = time.monotonic()
        try:
            while pipeline.keeps_running(LOG_EVERY_SECONDS):
                progress_log.flush()
                if (
                    0
                    < args.compact_minutes * 60
                    <= time.monotonic() - last_compacted_at
                ):
                    # If a new consumer has unread rows, defer compaction to the next interval.
                    with suppress(UnreadRows):
                        _compact(spark, args)
                    last_compacted_at = time.monotonic()
        finally:
            pipeline.stop()


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Print sample rows from a feed at each stage, without touching any table or checkpoint."""
    for stage, df in preview_stages(
        _open_feed(spark, args), args.stage or STAGES, args.rows
    ).items():
        print(stage)
        df.show(args.rows, truncate=args.width)


def _live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the feed or on silver, and print its result once it has caught up."""
    layers = _init_layers(spark, args)
    job = discover_streaming_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    if "zones" in job_params and not args.zones:
        raise SystemExit(f"{args.name} needs --zones")
    input_readers = {
        "messages": lambda: _open_feed(spark, args),
        "silver": layers.silver.stream,
        "history": layers.silver.read,
        "zones": lambda: spark.read.schema(ZONES).parquet(args.zones),
    }
    job_inputs = {
        name: reader() for name, reader in input_readers.items() if name in job_params
    }
    start_job = partial(job, **job_inputs, workspace=layers.workspace, every=args.every)
    try:
        result = start_job()
    except CheckpointMismatch as exc:
        if not args.rebuild:
            raise SystemExit(f"{exc}; --rebuild computes the result anew") from None
        reset_stream(exc.tables)
        result = start_job()
    result.finish().show(args.rows, truncate=False)


def _show(spark: SparkSession, args: Namespace) -> None:
    """Print a layer, the quarantine, recent batches or the daily bronze/silver reconciliation."""
    VIEWS[args.table](_init_layers(spark, args)).show(args.rows, truncate=False)


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Truncate all three layers, keeping their table definitions and checkpoints."""
    _init_layers(spark, args).purge()


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Delete all rows and checkpoints, so that the next run reprocesses the feed."""
    maintenance.reset(_init_layers(spark, args))


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete bronze or silver rows ingested before a UTC date. Safe while the pipeline runs."""
    _init_layers(spark, args).tables()[args.table].expire(args.before, args.force)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that every stream has consumed. Safe while the pipeline runs."""
    layers = _init_layers(spark, args)
    maintenance.compact(layers)
    ProgressLog(layers.workspace).table.compact()


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the given vendors' history from all three layers. Stop the pipeline first."""
    maintenance.erase_vendors(_init_layers(spark, args), args.vendor)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite all layers from the feed; streaming resumes from there. Stop the pipeline first."""
    maintenance.backfill(_init_layers(spark, args), _open_feed(spark, args))


def _widen(spark: SparkSession, args: Namespace) -> None:
    """Widen the bronze schema to all 21 trip fields for future runs. Stop the pipeline first."""
    maintenance.widen_bronze(_init_layers(spark, args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Insert archived trips that are missing from silver. Gold picks them up in its next batch."""
    archive = spark.read.schema(ARCHIVE).parquet(args.archive)
    maintenance.merge_archive(_init_layers(spark, args), archive)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate re-sent trips in silver and rebuild gold. Stop the pipeline first."""
    maintenance.deduplicate_and_restate(_init_layers(spark, args))


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver or gold from its upstream layer if its checkpoint is lost."""
    layers = _init_layers(spark, args)
    status_labels = {True: "rebuilt", False: "caught up"}
    print(f"silver: {status_labels[maintenance.recover_silver(layers, args.force)]}")
    print(f"gold: {status_labels[maintenance.recover_gold(layers)]}")


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run a packaged job on a folder of input tables."""
    job = discover_jobs().get(args.name)
    if job is None:
        raise SystemExit(f"there is no job {args.name!r}; `farelake jobs` lists them")
    job_kwargs = {
        name: _parse_job_parameter(job, name, text) for name, text in args.param
    }
    if args.root:
        if "workspace" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{args.name} keeps no tables; use --output to save its result"
            )
        job_kwargs["workspace"] = Workspace(spark, args.root)
    try:
        result_df = job(spark, args.data, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.rows, truncate=False)
    finally:
        drop_scratch_workspaces(spark)


def _open_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_message_stream(
        spark, args.format, dict(args.option), dict(args.column) or None
    )


def _init_layers(spark: SparkSession, args: Namespace) -> Layers:
    return set_up_layers(
        Workspace(spark, args.root, args.checkpoints, suffix=args.suffix)
    )


def _parse_job_parameter(job: Callable, name: str, text: str) -> object:
    """Parse `text` as the type of the parameter's default value. Datetimes default to UTC."""
    parameter = inspect.signature(job).parameters.get(name)
    match parameter and parameter.default:
        case datetime():
            timestamp = datetime.fromisoformat(text)
            return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        case date():
            return date.fromisoformat(text)
        case int():
            return int(text)
        case str():
            return text
        case tuple():
            return tuple(text.split(","))
    raise SystemExit(f"{job.__name__} has no parameter {name!r} that can be set here")


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    kv_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser = ArgumentParser(prog="farelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **kv_kwargs)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        return command

    def add_layer_command(name: str, handler: Callable) -> ArgumentParser:
        command = add_command(name, handler)
        command.add_argument("--root", required=True, help="folder of the tables")
        command.add_argument(
            "--checkpoints", help="folder of the checkpoints; by default in root"
        )
        command.add_argument(
            "--suffix", default="", help="added to the name of each namespace"
        )
        return command

    def add_feed_arguments(command: ArgumentParser) -> ArgumentParser:
        command.add_argument(
            "--format", default="parquet", help="streaming source, such as kafka"
        )
        command.add_argument(
            "--option", help="a source option, such as path=/feed", **kv_kwargs
        )
        command.add_argument(
            "--column", help="the source's name for one, as in body=data", **kv_kwargs
        )
        return command

    def add_streaming_command(name: str, handler: Callable) -> ArgumentParser:
        command = add_feed_arguments(add_layer_command(name, handler))
        command.add_argument(
            "--every", help="keep running, with a batch every '1 minute', say"
        )
        return command

    preview = add_feed_arguments(add_command("preview", _preview))
    preview.add_argument(
        "--stage", choices=STAGES, action="append", help="by default all five"
    )
    preview.add_argument("--rows", type=int, default=20)
    preview.add_argument(
        "--width", type=int, default=100, help="where to cut long values"
    )
    add_layer_command("setup", _setup)
    add_feed_arguments(add_layer_command("backfill", _backfill))
    run = add_streaming_command("run", _run)
    run.add_argument(
        "--compact-minutes", type=float, default=60, help="how often; 0 for never"
    )
    run.add_argument("--start", choices=(EARLIEST, LATEST), default=EARLIEST)
    run.add_argument(
        "--batch-bytes", type=int, help="the most that silver and gold read at once"
    )
    run.add_argument(
        "--quarantine", action="store_true", help="keep bad messages out of bronze"
    )
    run.add_argument(
        "--rejoin", action="store_true", help="skip all that bronze has yet to read"
    )
    live = add_streaming_command("live", _live)
    live.add_argument("name", choices=discover_streaming_jobs())
    live.add_argument(
        "--zones", help="Parquet file or folder of zones, for borough_totals"
    )
    live.add_argument(
        "--rebuild", action="store_true", help="start afresh if it cannot resume"
    )
    live.add_argument("--rows", type=int, default=20)
    show = add_layer_command("show", _show)
    show.add_argument("table", choices=VIEWS)
    show.add_argument("--rows", type=int, default=20)

    add_layer_command("purge", _purge)
    add_layer_command("reset", _reset)
    expire = add_layer_command("expire", _expire)
    expire.add_argument("table", choices=("bronze", "silver"))
    expire.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    expire.add_argument(
        "--force", action="store_true", help="lose rows that are still unread"
    )
    add_layer_command("compact", _compact)
    add_layer_command("erase", _erase).add_argument("vendor", nargs="+")
    add_layer_command("widen", _widen)
    add_layer_command("merge", _merge).add_argument(
        "archive", help="Parquet file or folder of trips"
    )
    add_layer_command("restate", _restate)
    recover = add_layer_command("recover", _recover)
    recover.add_argument(
        "--force", action="store_true", help="lose any rows that bronze lacks"
    )

    subparsers.add_parser("jobs", help="List the packaged jobs.")
    job = add_command("job", _job)
    job.add_argument("name")
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument(
        "--param",
        help="a parameter of the job, such as stop_at=2025-01-31",
        **kv_kwargs,
    )
    job.add_argument(
        "--root", help="keep the job's tables here, so that another run resumes"
    )
    job.add_argument("--output", help="write the result to this new Parquet folder")
    job.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )
    return parser
