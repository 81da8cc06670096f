"""Command-line interface. Run with ``python -m codecensus <command>`` or ``spark-submit``."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from codecensus import schemas
from codecensus.functions.urls import Identity
from codecensus.plans.cloning import run_clone_report, run_fetch
from codecensus.plans.publish import DEFAULT_BATCHES, run_manifest_report, run_publish
from codecensus.plans.refresh import run_refresh
from codecensus.plans.report import run_checkout_report, run_report
from codecensus.plans.results import run_merge_results, run_upsert
from codecensus.plans.resume import run_resume
from codecensus.queries.catalog import all_queries
from codecensus.session import build_session
from codecensus.sources.git import FetchOptions
from codecensus.sources.tables import read_parquet
from codecensus.sources.topic import DEFAULT_TOPIC, Endpoint
from codecensus.streaming.report import (
    run_publish_and_consume,
    start_clone_report,
    start_repo_report,
)

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(f"codecensus {args.command}"), args)


def clone_report(spark: SparkSession, args: Namespace) -> None:
    """Clone the repositories listed in CSV files and report on them."""
    run_clone_report(
        spark,
        args.lists,
        args.output,
        fetch=_build_fetch_options(args),
        identity=args.identity,
        fraction=args.sample,
        trailing_commas=args.trailing_commas,
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Report on submitted URLs whose files are already in a table."""
    run_report(
        spark,
        args.messages,
        args.files,
        args.output,
        args.identity,
        args.trailing_commas,
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Report only on the repositories that no earlier run has finished."""
    run_resume(spark, args.messages, args.files, args.output, args.processed)


def report_folders(spark: SparkSession, args: Namespace) -> None:
    """Report on repositories checked out on a shared mount."""
    run_checkout_report(
        read_parquet(spark, args.checkouts, schemas.CHECKOUTS), args.output
    )


def report_lists(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV lists of URLs, consume the messages and report, in one run."""
    run_manifest_report(spark, args.lists, args.files, args.output, args.batches)


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Clone the submitted repositories into a new table of files."""
    run_fetch(
        spark, args.messages, args.output, _build_fetch_options(args), args.identity
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one message per URL in the CSV lists to a topic or a folder."""
    run_publish(
        spark,
        args.lists,
        _build_endpoint(args),
        args.rejected,
        args.batches,
        args.topic,
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Read the URL topic, clone each new repository and append its record."""
    start_clone_report(
        spark,
        _build_endpoint(args),
        args.output,
        args.checkpoint,
        topic=args.topic,
        fetch=_build_fetch_options(args),
        identity=args.identity,
        trailing_commas=args.trailing_commas,
        until_drained=args.until_drained,
    ).awaitTermination()


def publish_and_consume(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV lists, then clone and report until the topic is drained; resumable."""
    run_publish_and_consume(
        spark,
        args.lists,
        _build_endpoint(args),
        args.output,
        args.checkpoint,
        _build_fetch_options(args),
    )


def report_stream(spark: SparkSession, args: Namespace) -> None:
    """Report on a stream of messages whose repositories are already in a table."""
    start_repo_report(
        spark,
        _build_endpoint(args),
        args.files,
        args.output,
        args.checkpoint,
        trailing_commas=args.trailing_commas,
        until_drained=args.until_drained,
    ).awaitTermination()


def merge_results(spark: SparkSession, args: Namespace) -> None:
    """Merge the results files of independent workers into one table."""
    run_merge_results(spark, args.results, args.output)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the records of a new report into a results table."""
    run_upsert(spark, args.messages, args.files, args.results, args.output)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge file changes into a store and reanalyse the affected repositories."""
    run_refresh(spark, args.files, args.changes, args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    result = all_queries()[args.name].run(spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _required_path_flag(description: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": description}


_FLAGS = {
    "messages": _required_path_flag(
        "Parquet table of (arrival, repository_url, sent_at)"
    ),
    "files": _required_path_flag("Parquet table of (repo_key, path, content)"),
    "checkouts": _required_path_flag("Parquet table of (repository_url, folder)"),
    "changes": _required_path_flag("Parquet table of file changes"),
    "lists": _required_path_flag(
        "CSV file with a header and URLs in its first column, or a folder of them"
    ),
    "results": _required_path_flag("folder with one results file per worker"),
    "data": _required_path_flag("folder of <table>.parquet"),
    "output": _required_path_flag("folder to write to"),
    "rejected": _required_path_flag("folder for the lines that were not published"),
    "checkpoint": _required_path_flag(
        "folder for the stream's position and the keys it has seen"
    ),
    "processed": {
        "metavar": "PATH",
        "help": "Parquet table of keys that other workers finished",
    },
    "save": {
        "metavar": "PATH",
        "help": "write all rows there as Parquet instead of showing some",
    },
    "identity": {
        "choices": [identity.value for identity in Identity],
        "default": Identity.NAME,
        "help": "tell repositories apart by last URL segment (default) or by whole URL",
    },
    "trailing-commas": {
        "action": "store_true",
        "help": "end each JSON line with a comma",
    },
    "sample": {
        "type": float,
        "default": 1.0,
        "help": "share of the repositories, for a trial",
    },
    "batches": {
        "type": int,
        "default": DEFAULT_BATCHES,
        "help": "default: %(default)s",
    },
    "format": {
        "required": True,
        "help": "Spark format of the stream, such as kafka or parquet",
    },
    "option": {
        "type": _key_and_value,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "option of that format, such as path or kafka.bootstrap.servers; repeatable",
    },
    "topic": {"default": DEFAULT_TOPIC, "help": "default: %(default)s"},
    "until-drained": {
        "action": "store_true",
        "help": "stop once all waiting input is done",
    },
    "branch": {"default": FetchOptions.branch, "help": "default: %(default)s"},
    "protocols": {
        "nargs": "+",
        "default": FetchOptions.protocols,
        "help": "URL schemes to clone",
    },
    "stall-timeout": {
        "type": float,
        "default": FetchOptions.stall_seconds,
        "help": "seconds without progress after which a clone is stopped (default: %(default)s)",
    },
    "portion": {
        "type": int,
        "help": "repositories to clone before their records are appended",
    },
    "work-dir": {"metavar": "PATH", "help": "mounted folder for clones in progress"},
}

_ENDPOINT_FLAGS = ("format", "option")
_CLONE_FLAGS = ("branch", "protocols", "stall-timeout", "work-dir")
_BATCHED_CLONE_FLAGS = (*_CLONE_FLAGS, "portion")
_STREAMING_FLAGS = (
    *_ENDPOINT_FLAGS,
    "output",
    "checkpoint",
    "trailing-commas",
    "until-drained",
)
_COMMANDS: dict[Command, tuple[str, ...]] = {
    clone_report: (
        "lists",
        "output",
        "identity",
        "sample",
        "trailing-commas",
        *_BATCHED_CLONE_FLAGS,
    ),
    report: ("messages", "files", "output", "identity", "trailing-commas"),
    resume: ("messages", "files", "output", "processed"),
    report_folders: ("checkouts", "output"),
    report_lists: ("lists", "files", "output", "batches"),
    report_stream: ("files", *_STREAMING_FLAGS),
    fetch: ("messages", "output", "identity", *_CLONE_FLAGS),
    publish: ("lists", "rejected", *_ENDPOINT_FLAGS, "topic", "batches"),
    consume: (*_STREAMING_FLAGS, "topic", "identity", *_BATCHED_CLONE_FLAGS),
    publish_and_consume: (
        "lists",
        *_ENDPOINT_FLAGS,
        "output",
        "checkpoint",
        *_BATCHED_CLONE_FLAGS,
    ),
    merge_results: ("results", "output"),
    upsert: ("messages", "files", "results", "output"),
    refresh: ("files", "changes", "output"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="codecensus", description="Code metrics for Python repositories."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, flags in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        _configure_command(
            subparsers.add_parser(name, help=command.__doc__), command, flags
        )

    query_parser = subparsers.add_parser("query", help=query.__doc__)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, entry in all_queries().items():
        _configure_command(
            query_subparsers.add_parser(name, help=entry.purpose),
            query,
            ("data", "save"),
        )
    return parser


def _configure_command(
    parser: ArgumentParser, command: Command, flags: Sequence[str]
) -> None:
    parser.set_defaults(run=command)
    for flag in flags:
        parser.add_argument(f"--{flag}", **_FLAGS[flag])


def _build_endpoint(args: Namespace) -> Endpoint:
    return Endpoint(args.format, dict(args.option or ()))


def _build_fetch_options(args: Namespace) -> FetchOptions:
    return FetchOptions(
        branch=args.branch,
        protocols=tuple(args.protocols),
        stall_seconds=args.stall_timeout,
        repos_per_portion=vars(args).get("portion"),
        work_dir=args.work_dir,
    )
