"""Command-line interface. Run ``python -m vouchline --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from vouchline.plans.catalog import ANALYSES, ANALYSES_BY_TOPIC
from vouchline.plans.nightly import (
    PROFILE_OUTPUT,
    REPORT_OUTPUT,
    get_output_path,
    profile_then_report,
)
from vouchline.plans.profiling.dataset import run_profile
from vouchline.plans.report.publishing import run_report
from vouchline.plans.report.validation import ReportOptions
from vouchline.schema import EXPORT_SCHEMAS
from vouchline.session import start_session
from vouchline.sources.exports import ExportFolder
from vouchline.sources.tables import replace_table
from vouchline.streaming import alerts, payments, verdicts
from vouchline.streaming.inbox import Inbox

STREAMING_JOBS = {
    job.__name__: job
    for job in (
        verdicts.stream_referral_verdicts,
        verdicts.stream_verdict_revisions,
        payments.stream_dedup_transactions,
        payments.stream_referral_payment_match,
        payments.stream_column_profile,
        alerts.stream_referrer_alerts,
        alerts.stream_reward_retry_storms,
    )
}

_SOURCE_HELP = "folder with one <table>.csv or <table>.parquet per export"
_OPTION_FLAGS = {
    option.name: option.metadata["help"]
    for option in fields(ReportOptions)
    if option.type is bool
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_listing())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vouchline").setLevel(logging.INFO)
    try:
        args.run(start_session(args.master), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchline", description="Validate and profile a referral programme."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the analyses and streaming jobs")

    nightly = subparsers.add_parser(
        "nightly", help="write the profile and then the report"
    )
    report = subparsers.add_parser("report", help="write the validated report as CSV")
    profile = subparsers.add_parser("profile", help="write the column profile as CSV")
    for subparser, handler in (
        (nightly, _nightly),
        (report, _report),
        (profile, _profile),
    ):
        subparser.add_argument("source", help=_SOURCE_HELP)
        subparser.add_argument("target", help="output folder")
        subparser.set_defaults(run=handler)
    profile.add_argument(
        "--tables",
        nargs="+",
        default=list(EXPORT_SCHEMAS),
        help="tables to profile; the exports by default",
    )
    for subparser in (nightly, report):
        subparser.add_argument(
            "--strict", action="store_true", help="switch on the next four options"
        )
        for name, help_text in _OPTION_FLAGS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=help_text
            )
        subparser.add_argument(
            "--layout",
            action="append",
            default=[],
            nargs=3,
            metavar=("TABLE", "COLUMN", "LAYOUT"),
            help='also read this date or instant column in a layout such as M/d/yyyy or "dd/MM/yyyy HH:mm"',
        )

    analyse = subparsers.add_parser("analyse", help="run one analysis")
    analyse.add_argument(
        "name", choices=ANALYSES, metavar="name", help="as shown by the list command"
    )
    analyse.add_argument("source", help=_SOURCE_HELP)
    analyse.add_argument(
        "--target", help="where a job that stores tables or models keeps them"
    )
    analyse.add_argument(
        "--output",
        help="replace this Parquet table with the result; else show its first rows",
    )
    analyse.set_defaults(run=_analyse)

    stream = subparsers.add_parser("stream", help="run one streaming job")
    stream.add_argument(
        "name",
        choices=STREAMING_JOBS,
        metavar="name",
        help="as shown by the list command",
    )
    stream.add_argument(
        "inbox", help="folder with one subfolder of arriving Parquet files per export"
    )
    stream.add_argument("target", help="folder for the job's tables and checkpoint")
    stream.add_argument("--source", help=f"{_SOURCE_HELP}, for the jobs that validate")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--poll", help='keep running and look for files this often, such as "1 minute"'
    )
    stream.set_defaults(run=_stream)

    for subparser in (nightly, report, profile, analyse, stream):
        subparser.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="whether a quoted CSV field may span lines; if not, a quote left open on its line is an error",
        )
    return parser


def _format_listing() -> str:
    lines = []
    for topic, jobs in (
        ANALYSES_BY_TOPIC | {"Streaming jobs": tuple(STREAMING_JOBS.values())}
    ).items():
        lines += [
            topic,
            *(
                f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
            "",
        ]
    return "\n".join(lines)


def _build_report_options(args: argparse.Namespace) -> ReportOptions:
    datetime_formats = {}
    for table, column, datetime_format in args.layout:
        datetime_formats.setdefault(table, {})[column] = datetime_format
    return ReportOptions(
        **{name: args.strict or getattr(args, name) for name in _OPTION_FLAGS},
        layouts=datetime_formats,
    )


def _source(args: argparse.Namespace) -> ExportFolder:
    return ExportFolder(args.source, args.multiline)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    profile_then_report(
        spark, _source(args), args.target, _build_report_options(args)
    ).drop("header").show()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    run_report(
        spark,
        _source(args),
        get_output_path(args.target, REPORT_OUTPUT),
        _build_report_options(args),
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    run_profile(
        spark, _source(args), get_output_path(args.target, PROFILE_OUTPUT), args.tables
    )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    analysis = ANALYSES[args.name]
    if args.target and "target" not in inspect.signature(analysis).parameters:
        raise ValueError(
            f"{args.name} stores nothing of its own; use --output to keep its result"
        )
    result_df = analysis(
        spark, _source(args), **({"target": args.target} if args.target else {})
    )
    if args.output:
        replace_table(result_df, args.output)
    else:
        result_df.show(truncate=40)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMING_JOBS[args.name]
    needs_source = "source" in inspect.signature(job).parameters
    if needs_source and not args.source:
        raise ValueError(
            f"{args.name} needs --source for the tables that do not stream"
        )
    landing_zone = Inbox(args.inbox, args.files_per_batch, args.poll)
    job(
        spark,
        landing_zone,
        target=args.target,
        **({"source": _source(args)} if needs_source else {}),
    )
