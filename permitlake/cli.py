"""Run a batch, incremental or streaming job, or a ready-made query."""

import argparse
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from permitlake.config import DEFAULT_POLICY, Policy, RunContext
from permitlake.feeds import CLASSES, FEEDS, REGISTRY
from permitlake.incremental.classes import ClassUpsert
from permitlake.incremental.people import (
    ComplianceRefresh,
    LicenceHistory,
    StableSubjectKeys,
)
from permitlake.incremental.star import StarLoad
from permitlake.jobs.export_names import SPANISH_NAMES, STANDARD_NAMES
from permitlake.jobs.full_run import STAGES, FullRun
from permitlake.jobs.ingest import reload_feed
from permitlake.jobs.layers import rebuild_from_bronze
from permitlake.queries.catalog import QUERIES
from permitlake.session import build_session
from permitlake.sources.deliveries import SPANISH_LAYOUT, STANDARD_LAYOUT
from permitlake.sources.tables import read_feed
from permitlake.storage.warehouse import Warehouse
from permitlake.streaming.alerts import (
    ConflictingResults,
    InstructorOverload,
    LicenceWithoutExams,
)
from permitlake.streaming.ingest import BronzeIngest, FeedMonitor, FileIngest
from permitlake.streaming.status import ComplianceState, RegistryState

LAYOUTS = {"standard": STANDARD_LAYOUT, "spanish": SPANISH_LAYOUT}
EXPORT_NAMES = {"standard": STANDARD_NAMES, "spanish": SPANISH_NAMES}
FEEDS_BY_NAME = {spec.name: spec for spec in FEEDS}
LOAD_JOBS = {
    "classes": (ClassUpsert, [CLASSES]),
    "subject-keys": (StableSubjectKeys, FEEDS),
    "licence-history": (LicenceHistory, [REGISTRY]),
    "compliance": (ComplianceRefresh, FEEDS),
    "star": (StarLoad, FEEDS),
}
STREAM_JOBS = {
    "files": FileIngest,
    "bronze-classes": BronzeIngest,
    "feed-monitor": FeedMonitor,
    "registry": RegistryState,
    "compliance": ComplianceState,
    "conflicting-results": ConflictingResults,
    "licence-without-exams": LicenceWithoutExams,
    "instructor-overload": InstructorOverload,
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _load_policy(path: str) -> Policy:
    return Policy.from_json(Path(path).read_text(encoding="utf-8"))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    run_key = args.run_key or uuid.uuid4().hex
    export_names = EXPORT_NAMES[args.export_names]
    job = FullRun.named(
        spark, args.output, run_key, args.run_time, args.policy, export_names
    )
    if args.files:
        job.from_files(
            args.files, LAYOUTS[args.layout], args.through, args.allow_missing_feeds
        )
    else:
        job.from_feeds(args.feeds, args.through)
    if args.through == STAGES[-1]:
        print(job.summary().toJSON().first())


def _create_run_context(args: argparse.Namespace) -> RunContext:
    return RunContext(args.run_time or datetime.now(UTC))


def _run_reload(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.output)
    spec = FEEDS_BY_NAME[args.feed]
    reload_feed(
        warehouse, spec, args.files, _create_run_context(args), LAYOUTS[args.layout]
    )


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    rebuild_from_bronze(
        Warehouse(spark, args.output),
        _create_run_context(args),
        args.policy or DEFAULT_POLICY,
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, specs = LOAD_JOBS[args.job]
    raw_dfs = [read_feed(spark, args.feeds, spec) for spec in specs]
    job_class(spark, args.output, args.policy or DEFAULT_POLICY).load(
        *raw_dfs, until=args.until
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAM_JOBS[args.job](
        spark, args.landing, args.output, args.policy or DEFAULT_POLICY
    )
    job.start(args.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", required=True, help="root folder of everything that is written"
    )
    common.add_argument(
        "--policy", type=_load_policy, help="JSON file of policy settings"
    )
    as_of_parser = argparse.ArgumentParser(add_help=False, parents=[common])
    as_of_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="ISO time to report as of; by default now",
    )

    parser = argparse.ArgumentParser(prog="permitlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run",
        parents=[as_of_parser],
        help="run every stage, from the sources to the exports",
    )
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of delivered CSV files")
    source.add_argument("--feeds", help="data folder with the three row feeds")
    run.add_argument(
        "--layout",
        choices=LAYOUTS,
        default="standard",
        help="how files and columns are named",
    )
    run.add_argument(
        "--export-names",
        choices=EXPORT_NAMES,
        default="standard",
        help="how the exports are named",
    )
    run.add_argument(
        "--allow-missing-feeds",
        action="store_true",
        help="go on if a feed has no usable file",
    )
    run.add_argument(
        "--run-key", help="name of the run; give the name of a stopped run to resume it"
    )
    run.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    run.set_defaults(action=_run)

    reload = commands.add_parser(
        "reload",
        parents=[as_of_parser],
        help="replace one feed's bronze table and quarantine",
    )
    reload.add_argument("feed", choices=FEEDS_BY_NAME)
    reload.add_argument(
        "--files", required=True, help="a CSV file of that feed, or a folder of them"
    )
    reload.add_argument(
        "--layout", choices=LAYOUTS, default="standard", help="how columns are named"
    )
    reload.set_defaults(action=_run_reload)

    rebuild = commands.add_parser(
        "rebuild",
        parents=[as_of_parser],
        help="rebuild silver and the star from bronze",
    )
    rebuild.set_defaults(action=_run_rebuild)

    load = commands.add_parser(
        "load", parents=[common], help="merge newly loaded rows into a stored table"
    )
    load.add_argument("job", choices=LOAD_JOBS)
    load.add_argument("--feeds", required=True, help="data folder with the row feeds")
    load.add_argument(
        "--until",
        type=_parse_timestamp,
        help="leave rows loaded at or after this ISO time for later",
    )
    load.set_defaults(action=_run_load)

    stream = commands.add_parser("stream", parents=[common], help="run a streaming job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder to watch, with a subfolder per feed"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it the job stops once caught up"
    )
    stream.set_defaults(action=_run_stream)

    query = commands.add_parser(
        "query",
        help="run a ready-made query",
        epilog="\n".join(
            f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data", required=True, help="data folder with the input tables"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, its first rows are shown",
    )
    query.set_defaults(action=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("permitlake").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
