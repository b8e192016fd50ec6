"""Command-line interface for named queries, batch jobs on a store, and streaming jobs."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from docketry import codes
from docketry.dashboards.views import register_views
from docketry.jobs import (
    integrity,
    loads,
    replay,
    retention,
    run_log,
    state,
    type_mapping,
)
from docketry.jobs.labelling import ROLLBACK_VERSION, VERSIONS
from docketry.jobs.parallel_run import ParallelRun
from docketry.jobs.source_changes import synchronise
from docketry.operators.constraints import ConstraintError
from docketry.period import INITIAL_WATERMARK, Period, utc_midnight
from docketry.session import build_session
from docketry.sources import schemas
from docketry.sources.csv_export import export_csv
from docketry.sources.store import Snapshot, Store
from docketry.sources.tables import SourceError, Sources, open_sources, table_path
from docketry.streaming import diligences, docket, labels, regressions
from docketry.streaming.runner import read_stream

_QUERY_PACKAGES = (
    "plans",
    "audits",
    "comparison",
    "jobs",
    "dashboards",
    "monitoring",
    "streaming",
    "models",
)

# Maps each query option to the parameters it sets. A query must accept one to support the option.
_QUERY_OPTIONS = {
    "as_of": {"period", "as_of", "now", "load_dates"},
    "watermark": {"period"},
    **{
        name: {name}
        for name in ("load_dates", "version", "store", "legacy_store", "output")
    },
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"docketry.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """CLI command handlers. Each method's docstring is used as the command's help text."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.now = utc_midnight(options.as_of) if options.as_of else datetime.now(UTC)
        self.as_of = options.as_of or date.today()
        self.period = Period(self.as_of, options.watermark or INITIAL_WATERMARK)
        self.version = options.version or state.CURRENT_VERSION

    def query(self) -> DataFrame:
        """Run a named query."""
        function = discover_queries()[self.options.name]
        available_args = {
            "period": self.period,
            "as_of": self.as_of,
            "now": self.now,
            "load_dates": self.options.load_dates or [self.as_of],
            "version": self.options.version,
            "store": self.options.store,
            "legacy_store": self.options.legacy_store,
            "output": self.options.output,
        }
        params = inspect.signature(function).parameters
        kwargs = {
            name: value
            for name, value in available_args.items()
            if name in params and value
        }
        return function(self.spark, self.options.source, **kwargs)

    def load(self) -> None:
        """Label the hearings after the watermark, store them and log the run."""
        legacy = self.options.legacy_store and Store.existing(
            self.spark, self.options.legacy_store
        )
        loads.load(self._sources(), self._store(), self._run(), legacy)

    def repair(self) -> None:
        """Reclassify hearings starting a given number of days before the watermark."""
        loads.repair(self._sources(), self._store(), self._run(), self.options.days)

    def sync(self) -> DataFrame:
        """Apply source corrections: insert, relabel and remove hearings regardless of age."""
        return (
            synchronise(self._sources(), self._store(), self._run())
            .groupBy("acao")
            .count()
        )

    def rollback(self) -> None:
        """Backfill the legacy rule version, or a given version, alongside the current one."""
        run_config = self._run(
            self.options.version or ROLLBACK_VERSION, codes.ROLLBACK_ORIGIN
        )
        loads.backfill_version(self._sources(), self._store(), run_config)

    def rebuild(self) -> DataFrame:
        """Truncate the store's tables, reload the full history and validate it."""
        return loads.rebuild(self._sources(), self._store(), self._run())

    def publish_legacy(self) -> None:
        """Publish the legacy labels after the watermark."""
        loads.publish_legacy(
            self._sources(), self._store(), self.as_of, self.options.agenda
        )

    def publish_agenda(self) -> None:
        """Refresh the scheduled hearings in the published table."""
        loads.publish_agenda(self._sources(), self._store(), self.as_of)

    def missed(self) -> DataFrame:
        """List the hearings that were skipped when the store's watermark advanced."""
        snapshot = self._tables()
        watermark = loads.get_published_watermark(snapshot) or INITIAL_WATERMARK
        ready_hearings = replay.ready_hearings(self._sources(), self.period)
        return integrity.find_skipped_hearings(ready_hearings, snapshot, watermark)

    def stream(self) -> None:
        """Incrementally update a store table as files arrive in the source folders."""
        store = self._store()
        interval = self.options.every

        def open_stream(table: str) -> DataFrame:
            path = table_path(self.options.landing or self.options.source, table)
            return read_stream(self.spark, table, path, self.options.files_per_batch)

        match self.options.name:
            case "fact":
                hearings = open_stream(schemas.HEARINGS)
                query = labels.start_fact_load(
                    hearings, self._sources(), store, self._run(), interval
                )
            case "legacy-labels":
                movements = open_stream(schemas.MOVEMENTS)
                query = labels.start_legacy_labels(
                    movements, self._sources(), store, self.period, interval
                )
            case "case-state":
                query = docket.start_case_state(
                    open_stream(schemas.MOVEMENTS), store, interval
                )
            case "court-activity":
                movements = open_stream(schemas.MOVEMENTS)
                query = docket.start_court_activity(
                    movements, self._sources(), store, interval
                )
            case "diligences":
                streams = open_stream(schemas.HEARINGS), open_stream(schemas.DISPATCHES)
                query = diligences.start_diligence_join(
                    *streams, self._sources(), store, self.period, interval
                )
            case _:
                query = regressions.start_regression_monitor(
                    open_stream(schemas.RUN_LOG), store, interval
                )
        query.awaitTermination()

    def validate(self) -> DataFrame:
        """Compare a version's facts with the legacy store's published results."""
        legacy = Store.existing(self.spark, self.options.legacy_store).snapshot()
        return integrity.validate(legacy, self._tables(), self.version)

    def audit(self) -> DataFrame:
        """Reconcile the store with the legacy store per hearing and save the result."""
        paths = self.options.legacy_store, self.options.store
        stores = (Store.existing(self.spark, path) for path in paths)
        audit_store = Store(self.spark, self.options.audit_store)
        return ParallelRun(*stores, audit_store).audit(self.as_of, self.version)

    def check(self) -> DataFrame:
        """Count the stored rows that violate each constraint."""
        return integrity.count_constraint_violations(self._tables())

    def grade(self) -> None:
        """Grade the store's own runs on rate, rate drop and duration."""
        run_log.refresh_run_metrics(self._store(), self._store().read(state.RUN_LOG))

    def map_types(self) -> None:
        """Upsert the hearing type mapping from the rules and the catalogue."""
        mapping = type_mapping.build_full_type_mapping(self._sources(), self.as_of)
        type_mapping.upsert_mapping(self._store(), mapping)

    def prune(self) -> DataFrame:
        """Delete old facts, and first-pass facts of versions other than the given one."""
        return retention.prune_facts(self._store(), self.now, self.version)

    def expire(self) -> None:
        """Archive old successful runs and delete their metrics."""
        retention.expire_runs(self._store(), self.now)

    def compact(self) -> None:
        """Compact small files in the run log and metrics tables."""
        with self._store().transaction() as transaction:
            for table in (state.RUN_LOG, state.INTEGRITY_METRICS, state.RUN_METRICS):
                transaction.compact(table)

    def expired_files(self) -> None:
        """List unreferenced data files that are past the grace period and can be deleted."""
        cutoff = datetime.now(UTC) - timedelta(days=self.options.grace_days)
        for file in self._tables().expired_files(cutoff):
            print(file)

    def sql(self) -> DataFrame:
        """Run a SQL query over the store's tables and views."""
        register_views(self._tables())
        return self.spark.sql(self.options.statement)

    def _sources(self) -> Sources:
        return open_sources(self.spark, self.options.source)

    def _store(self) -> Store:
        return Store(self.spark, self.options.store)

    def _tables(self) -> Snapshot:
        return Store.existing(self.spark, self.options.store).snapshot()

    def _run(
        self, version: str | None = None, origin: str | None = None
    ) -> run_log.Run:
        options = self.options
        return run_log.Run(
            self.as_of,
            version or self.version,
            origin or options.origin or codes.REGULAR_ORIGIN,
            options.user,
            options.installation,
            options.default_rule_percent,
        )


# Commands that need both the source tables and a store, followed by those that need only a store.
_SOURCE_COMMANDS = (
    "load",
    "repair",
    "sync",
    "rollback",
    "rebuild",
    "publish_legacy",
    "publish_agenda",
    "map_types",
    "missed",
    "stream",
)
_STORE_COMMANDS = (
    "validate",
    "audit",
    "check",
    "grade",
    "prune",
    "expire",
    "compact",
    "expired_files",
    "sql",
)
_LOGGED_COMMANDS = ("load", "repair", "sync", "rollback", "rebuild", "stream")
_STREAMS = (
    "fact",
    "legacy-labels",
    "case-state",
    "court-activity",
    "diligences",
    "regressions",
)


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--as-of", type=date.fromisoformat, help="the run's date; default today"
    )
    shared.add_argument(
        "--watermark", type=date.fromisoformat, help="skip hearings up to it"
    )
    shared.add_argument("--version", choices=VERSIONS, help="the rule version")
    shared.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to a new folder"
    )
    shared.add_argument("--csv", metavar="FOLDER", help="export the result to a folder")

    parser = argparse.ArgumentParser(prog="docketry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    parsers = {}
    for name in ("query", *_SOURCE_COMMANDS, *_STORE_COMMANDS):
        help_text = getattr(Commands, name).__doc__
        command = subparsers.add_parser(
            name.replace("_", "-"), parents=[shared], help=help_text
        )
        command.add_argument(
            "--store", required=name != "query", help="folder of the state tables"
        )
        if name not in _STORE_COMMANDS:
            command.add_argument(
                "--source", required=True, help="location of the source tables"
            )
        parsers[name] = command

    for name in _LOGGED_COMMANDS:
        parsers[name].add_argument("--origin", choices=codes.RUN_ORIGINS)
        parsers[name].add_argument(
            "--user", help="who to log the run under; default the session's"
        )
        parsers[name].add_argument(
            "--installation", default="local", help="the run log's 'fonte'"
        )
        parsers[name].add_argument(
            "--default-rule-percent",
            type=float,
            default=run_log.Run.default_rule_percent,
            help="warn if the default rule gives more of the labels",
        )
    for name, required in {
        "query": False,
        "load": False,
        "validate": True,
        "audit": True,
    }.items():
        parsers[name].add_argument(
            "--legacy-store", required=required, help="of the legacy load"
        )
    parsers["audit"].add_argument(
        "--audit-store", required=True, help="where audits are kept"
    )
    parsers["query"].add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    parsers["query"].add_argument(
        "--output", help="where a query that writes tables keeps them"
    )
    parsers["query"].add_argument("--load-dates", type=date.fromisoformat, nargs="+")
    parsers["publish_legacy"].add_argument(
        "--agenda", action="store_true", help="refresh it too"
    )
    parsers["repair"].add_argument("--days", type=int, default=loads.REPAIR_DAYS)
    parsers["stream"].add_argument("name", choices=_STREAMS)
    parsers["stream"].add_argument(
        "--landing", help="where files arrive; default the source"
    )
    parsers["stream"].add_argument("--every", help="keep running, e.g. '1 minute'")
    parsers["stream"].add_argument("--files-per-batch", type=int)
    parsers["expired_files"].add_argument("--grace-days", type=float, default=7)
    parsers["sql"].add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "query" and (unused := _find_unused_options(options)):
        parser.error(f"the query {options.name} does not take {', '.join(unused)}")
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    try:
        result = getattr(
            Commands(build_session(), options), options.command.replace("-", "_")
        )()
    except (SourceError, ConstraintError, FileExistsError, FileNotFoundError) as error:
        print(f"docketry: {error}", file=sys.stderr)
        return 1
    if result is not None:
        _output_result(result, options)
    return 0


def _find_unused_options(options: argparse.Namespace) -> list[str]:
    params = inspect.signature(discover_queries()[options.name]).parameters
    provided = (name for name in _QUERY_OPTIONS if getattr(options, name))
    unused = (name for name in provided if _QUERY_OPTIONS[name].isdisjoint(params))
    return [f"--{name.replace('_', '-')}" for name in unused]


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.parquet:
        result.write.parquet(options.parquet)
    elif options.csv:
        export_csv(result, options.csv)
    else:
        result.show(50, truncate=False)
