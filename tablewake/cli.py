"""The command line: ``python -m tablewake <command>``. Every command is safe to run again after a failure."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewake.errors import MirrorError
from tablewake.functions.columns import SEQ, create_local_df
from tablewake.functions.stamps import TIMESTAMP_TYPES, format_cursor, parse_cursor
from tablewake.jobs import (
    cards,
    catalog,
    changelog,
    drift,
    loads,
    planning,
    projects,
    replicas,
    statements,
    syncs,
    text_zone,
)
from tablewake.operators.catalog import REGISTRY_SCHEMA
from tablewake.operators.changelog import CAPTURE_TABLE_FORMAT, DEFAULT_FORMAT
from tablewake.operators.definitions import check_definitions
from tablewake.operators.quality import summarize_landing_batches
from tablewake.plans.consume import (
    ApplyOptions,
    ApplyStatus,
    apply_landing,
    apply_tables,
)
from tablewake.plans.detectors import AuditStamps
from tablewake.plans.onboarding import choose_keys, include_captured
from tablewake.plans.project import sync_project
from tablewake.plans.status import project_status
from tablewake.plans.sync import adopt_cursor, request_restart, saved_cursor, set_cursor
from tablewake.plans.table_list import (
    Keys,
    TableOutcome,
    register_tables,
    snapshot_tables,
    sync_tables,
)
from tablewake.plans.text_zone import apply_zone
from tablewake.plans.upkeep import repair_drift
from tablewake.session import build_session
from tablewake.sinks.control import ControlTable
from tablewake.sinks.store import Store
from tablewake.sources.batches import read_landing_csv, read_landing_parquet
from tablewake.sources.database import JdbcSource, Source, SparkSource, scan_table
from tablewake.sources.files import Location, escape_glob
from tablewake.sources.landing import LandingTable, Receipt
from tablewake.sources.ranges import ByKey
from tablewake.sources.system_views import read_catalog
from tablewake.sources.text_zone import read_zone_files
from tablewake.streaming.landing import stream_apply, stream_apply_tables

JOB_MODULES = (
    loads,
    syncs,
    projects,
    replicas,
    text_zone,
    drift,
    changelog,
    cards,
    statements,
    catalog,
    planning,
)
_MAX_SHOW_ROWS = 2**31 - 1
_PREVIEW_ROWS = 50


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: job
        for module in JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.jdbc:
        return JdbcSource(**json.loads(Path(args.jdbc).read_text()))
    if not args.parquet:
        return SparkSource()
    folder = Location(spark, args.parquet)
    paths = {
        name: escape_glob((folder / name).path)
        for name in folder.names()
        if name.endswith(".parquet")
    }
    return SparkSource(
        {
            name.removesuffix(".parquet"): spark.read.parquet(path)
            for name, path in paths.items()
        }
    )


def _resolve_tables_and_keys(
    spark: SparkSession, source: Source, args: argparse.Namespace
) -> tuple[list[str], Keys]:
    stated = [table.partition(":") for table in args.tables]
    names = [name for name, _, _ in stated]
    if all(colon for _, colon, _ in stated):
        return names, {
            name: list(filter(None, keys.split(","))) for name, _, keys in stated
        }
    if any(colon for _, colon, _ in stated):
        raise MirrorError("give keys either for all tables or for none")
    return names, read_catalog(spark, source, args.connection).of_schema(
        args.connection, args.schema
    )


def _build_apply_options(args: argparse.Namespace) -> ApplyOptions:
    return ApplyOptions(
        StructType.fromDDL(args.columns) if args.columns else None,
        stop_on_invalid=args.strict,
    )


def _format_receipt(receipt: Receipt | None) -> str:
    if receipt is None:
        return "nothing published"
    return f"batch {receipt.seq}, {receipt.rows} rows, cursor {receipt.notes.get('cursor')}"


def _format_progress(reached: ApplyStatus) -> str:
    held_back = f"; batch {reached.missing_seq} is missing, waiting: {', '.join(map(str, reached.waiting))}"
    return f"applied up to batch {reached.applied_seq}{held_back if reached.waiting else ''}"


def _output_report(lines: DataFrame, args: argparse.Namespace) -> None:
    """A report has a line per batch, table or definition. All of them are printed, or written to ``--output``."""
    if args.output:
        lines.write.parquet(args.output)
    else:
        lines.show(_MAX_SHOW_ROWS, truncate=False)


def _print_outcomes(outcomes: Sequence[TableOutcome]) -> None:
    for table in outcomes:
        print(f"{table.name}: {_format_receipt(table.receipt)}")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load tables in full into a landing zone, and optionally register them in a control table."""
    source = _build_source(spark, args)
    audit = AuditStamps(args.created, args.modified)
    names, keys = _resolve_tables_and_keys(spark, source, args)
    loaded = snapshot_tables(spark, source, names, args.root, keys, audit, args.reload)
    if args.register:
        control, project = args.register
        register_tables(
            ControlTable(spark, control),
            source,
            loaded,
            project,
            args.connection,
            audit,
        )
    _print_outcomes(loaded)


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the rows of each table that were created or modified since its last sync."""
    source = _build_source(spark, args)
    names, keys = _resolve_tables_and_keys(spark, source, args)
    _print_outcomes(
        sync_tables(
            spark,
            source,
            names,
            args.root,
            keys,
            AuditStamps(args.created, args.modified),
        )
    )


def project(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all definitions of a project from a control table. Exits with 1 if any is rejected."""
    control = ControlTable(spark, args.control)
    form = CAPTURE_TABLE_FORMAT if args.jdbc else DEFAULT_FORMAT
    runs = sync_project(
        spark, control, args.name, _build_source(spark, args), args.root, form=form
    )
    for run in runs:
        print(
            f"{run.spec.name}: {run.outcome}, {run.error or _format_receipt(run.receipt)}"
        )
    return int(any(run.outcome == "rejected" for run in runs))


def overview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which definitions are off, unreadable or awaiting a load, and how far the others lag behind."""
    lines = project_status(
        spark,
        ControlTable(spark, args.control),
        _build_source(spark, args),
        args.project,
    )
    _output_report(lines.orderBy("def_id"), args)


def import_control(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the definitions of an existing control database, with their state, into a control table."""
    control = ControlTable.create(
        scan_table(spark, _build_source(spark, args), args.table), args.control
    )
    checked = check_definitions(control.read()).select(
        "def_id", "query_name", "problems"
    )
    print("definitions with problems:")
    _output_report(checked.filter("size(problems) > 0").orderBy("def_id"), args)


def _load_registry(spark: SparkSession, path: str | None) -> DataFrame:
    """The column registry of a store or of a plain Parquet folder."""
    if path is None:
        return create_local_df(spark, [], REGISTRY_SCHEMA)
    store = Store(spark, path)
    return (
        store.read("registry")
        if store.version().number
        else spark.read.parquet(escape_glob(path))
    )


def set_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store key choices in the column registry, given as Parquet with connection_name, object_name and key_columns."""
    choices = spark.read.parquet(escape_glob(args.choices))
    stored = choose_keys(
        _load_registry(spark, args.start_from or args.registry), choices, args.registry
    )
    stored.groupBy("outcome").count().show()


def include(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a log-based definition for every table of a database that is under change capture."""
    found = read_catalog(spark, _build_source(spark, args), args.connection)
    chosen = _load_registry(spark, args.registry)
    include_captured(ControlTable(spark, args.control), found, chosen).groupBy(
        "outcome"
    ).count().show()


def definition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restart, pause, resume or remove one definition of a control table."""
    control = ControlTable(spark, args.control)
    if args.action == "restart":
        control.restart(args.def_id)
    elif args.action == "remove":
        control.remove(args.def_id)
    else:
        control.update(args.def_id, active=args.action == "resume")


def apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a landing table's new batches to a replica."""
    print(
        _format_progress(
            apply_landing(
                spark, args.landing, args.replica, options=_build_apply_options(args)
            )
        )
    )


def apply_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the new batches of every table of a landing zone, each to a replica of its own."""
    for name, reached in apply_tables(spark, args.root, args.replicas).items():
        print(f"{name}: {_format_progress(reached)}")


def apply_text_zone(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the new batches of many small delimited tables under a folder together, to one set of replicas."""
    _output_report(
        apply_zone(read_zone_files(spark, args.root), args.replica)
        .progress()
        .orderBy("folder"),
        args,
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep applying a landing table's batches to a replica as they land, until stopped."""
    options = _build_apply_options(args)
    trigger = {"processingTime": args.every}
    stream_apply(
        spark, args.landing, args.replica, args.checkpoint, options, trigger=trigger
    ).awaitTermination()


def follow_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep applying the batches of every table of a landing zone, new tables included, until stopped."""
    trigger = {"processingTime": args.every}
    stream_apply_tables(
        spark, args.root, args.replicas, args.checkpoint, trigger=trigger
    ).awaitTermination()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare a replica with its source table, and publish and apply the differences."""
    keys = LandingTable(spark, args.landing).required_manifest.keys
    rows = scan_table(spark, _build_source(spark, args), args.table, ByKey(keys))
    print(f"{repair_drift(rows, args.landing, args.replica).count()} rows repaired")


def restart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clear a landing table's cursor, so that its next sync loads it in full."""
    request_restart(spark, args.landing)


def take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set a landing table's cursor, so that syncs continue where another tool left off."""
    if args.cursor is None:
        adopt_cursor(spark, args.landing)
    else:
        set_cursor(spark, args.landing, format_cursor(parse_cursor(args.cursor)))


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a landing table's keys and cursor, and the contents of its batches."""
    manifest = LandingTable(spark, args.landing).required_manifest
    print(f"keys {list(manifest.keys)}, cursor {saved_cursor(spark, args.landing)}")
    if manifest.dialect:
        valid, rejected = read_landing_csv(spark, args.landing, args.after, args.upto)
        rows = valid.unionByName(rejected.select(SEQ), allowMissingColumns=True)
    else:
        rows = read_landing_parquet(spark, args.landing, args.after, args.upto)
    stamps = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TIMESTAMP_TYPES)
    ]
    _output_report(
        summarize_landing_batches(rows, manifest.keys, stamps).orderBy(SEQ), args
    )


def retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files of a landing table or replica that are kept but no longer used."""
    for path in (
        *LandingTable(spark, args.path).retired_paths(),
        *Store(spark, args.path).retired_paths(),
    ):
        print(path)


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a folder of the card issuer's tables."""
    result = discover_jobs()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_PREVIEW_ROWS)


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "source", "by default, the tables of the session's catalog"
    )
    choice = group.add_mutually_exclusive_group()
    choice.add_argument(
        "--jdbc",
        metavar="FILE",
        help="a JSON file with the url, options and schema of a database",
    )
    choice.add_argument(
        "--parquet", metavar="FOLDER", help="a folder of <table>.parquet"
    )


def _add_table_list_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "tables",
        nargs="+",
        metavar="table[:key,...]",
        help="without keys, the sys views are asked",
    )
    parser.add_argument(
        "--connection",
        default="source",
        help="the name by which definitions know the source",
    )
    parser.add_argument(
        "--schema", default="dbo", help="the schema in which to look up primary keys"
    )
    parser.add_argument(
        "--created", default=AuditStamps.created, help="the creation stamp column"
    )
    parser.add_argument(
        "--modified", default=AuditStamps.modified, help="the modification stamp column"
    )
    _add_source_args(parser)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablewake", description="Table mirroring and change data capture on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *positionals: str, **settings
    ) -> argparse.ArgumentParser:
        title = run.__name__.replace("_", "-")
        summary = _get_doc_summary(run)
        added = commands.add_parser(
            title, help=summary, description=summary, **settings
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        return added

    loading = command(load, "root")
    _add_table_list_args(loading)
    loading.add_argument(
        "--reload", action="store_true", help="also load tables that were loaded before"
    )
    loading.add_argument(
        "--register",
        nargs=2,
        metavar=("CONTROL", "PROJECT"),
        help="add a definition per table",
    )
    _add_table_list_args(command(sync, "root"))
    _add_source_args(command(project, "control", "name", "root"))
    overviewing = command(overview, "control")
    importing = command(import_control, "table", "control")
    overviewing.add_argument("--project", help="by default, all projects")
    _add_source_args(overviewing)
    _add_source_args(importing)
    choosing = command(set_keys, "choices", "registry")
    choosing.add_argument(
        "--start-from",
        metavar="FOLDER",
        help="a Parquet registry to use in place of the stored one",
    )
    including = command(include, "control", "connection")
    including.add_argument(
        "--registry", metavar="FOLDER", help="a registry of the keys that users chose"
    )
    _add_source_args(including)
    editing = command(definition, "control")
    editing.add_argument("def_id", type=int)
    editing.add_argument("action", choices=["restart", "pause", "resume", "remove"])
    following = command(follow, "landing", "replica", "checkpoint")
    for watching in (following, command(follow_all, "root", "replicas", "checkpoint")):
        watching.add_argument(
            "--every", default="1 minute", help="how often to look for new batches"
        )
    for applying in (command(apply, "landing", "replica"), following):
        applying.add_argument(
            "--columns", help="the columns to expect, such as 'id bigint, name string'"
        )
        applying.add_argument(
            "--strict",
            action="store_true",
            help="stop at the first batch with an invalid row",
        )
    zone = command(apply_text_zone, "root", "replica")
    command(apply_all, "root", "replicas")
    _add_source_args(command(repair, "table", "landing", "replica"))
    command(restart, "landing")
    command(take_over, "landing").add_argument(
        "cursor", nargs="?", help="by default, the one in the table's folder"
    )
    describing = command(status, "landing")
    describing.add_argument(
        "--after", type=int, default=0, help="leave out the batches up to this number"
    )
    describing.add_argument(
        "--upto", type=int, help="leave out the batches above this number"
    )
    command(retired, "path")

    jobs = discover_jobs()
    listing = "jobs:\n" + "\n".join(
        f"  {name}\n      {_get_doc_summary(run)}" for name, run in jobs.items()
    )
    running = command(
        job, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    running.add_argument("name", choices=list(jobs), metavar="name")
    running.add_argument("data_dir")
    for reporting in (overviewing, importing, zone, describing, running):
        reporting.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        return args.run(build_session(), args) or 0
    except MirrorError as error:
        parser.exit(1, f"tablewake: {error}\n")
