"""Disease-surveillance, census, boundary and mobility jobs on Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from epiloom.errors import DataQualityError, MissingInputError
from epiloom.operators.census import CENSUS_YEAR
from epiloom.plans.build import LAYOUT, build_dashboard, build_outputs, refresh_outputs
from epiloom.plans.catalog import JOBS, STEPS
from epiloom.plans.streams import STREAMS
from epiloom.session import get_cluster_session, get_local_session
from epiloom.sources.extracts import LEVELS, Extract, read_extract
from epiloom.sources.raw_files import FORMATS
from epiloom.sources.sinks import write_table
from epiloom.sources.spain import CODE_ALIASES, build_spanish_province_codes
from epiloom.streaming.files import LandingFolder
from epiloom.streaming.runner import read_feed
from epiloom.workspace import scratch_scope

_RUNNABLE_JOBS = STEPS | JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    if unknown := _find_unknown_inputs(args):
        parser.error(f"unknown name: {', '.join(unknown)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("epiloom").setLevel(logging.INFO)
    spark = get_local_session() if args.local else get_cluster_session()
    try:
        with scratch_scope(spark):
            args.action(spark, args).show(truncate=60)
    except (MissingInputError, DataQualityError) as error:
        print(f"epiloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_outputs(
        spark,
        args.base_dir,
        strict=args.strict,
        wide=args.wide,
        **_get_pipeline_options(spark, args),
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refresh_outputs(spark, args.base_dir, **_get_pipeline_options(spark, args))


def _get_pipeline_options(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    codes = (
        FORMATS["province_codes"].read(spark, args.codes).rows
        if args.codes
        else build_spanish_province_codes(spark)
    )
    return {
        "province_codes": codes,
        "aliases": ({} if args.codes else CODE_ALIASES) | dict(args.alias),
        "layout": dict(args.input),
        "census_year": args.census_year,
        "multi_line": args.multi_line,
    }


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return getattr(
        read_extract(spark, args.out_dir, args.level, args.area_id), args.table
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_dashboard(spark, args.base_dir, dict(args.input))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = _RUNNABLE_JOBS[args.job]
    options = {name: _typed(value) for name, value in args.set}
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = args.out_dir
    return write_table(
        job(spark, args.data_dir, **options), f"{args.out_dir}/results/{args.job}"
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    def read_table_feed(table: str) -> DataFrame:
        return read_feed(spark, table, f"{args.feed_dir}/{table}", args.files_per_batch)

    job, stream = STREAMS[args.job](
        spark, args.data_dir, args.store_dir, read_table_feed
    )
    job.start(stream, args.every).awaitTermination()
    return job.read()


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = LandingFolder(spark, args.store_dir, args.landing_dir)
    job.start(job.watch(args.files_per_batch), args.every).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epiloom", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(
        name: str, action: Callable[..., DataFrame] | None, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", None, "name all jobs, steps and streams")
    build = add_command("build", _run_build, "turn raw/ and external/ into processed/")
    dashboard = add_command(
        "dashboard",
        _run_dashboard,
        "turn processed/ and the boundaries into dashboard/",
    )
    refresh = add_command(
        "refresh",
        _run_refresh,
        "apply revisions and landed files to the results in store/",
    )
    for command in (build, refresh, dashboard):
        command.add_argument("base_dir")
        command.add_argument(
            "--input",
            metavar="NAME=PATH",
            help=f"another place for one of {', '.join(LAYOUT)}",
            **key_value_kwargs,
        )
    for command in (build, refresh):
        command.add_argument(
            "--codes",
            help="CSV file with the columns code and province (default: Spain's codes)",
        )
        command.add_argument(
            "--alias",
            metavar="ALIAS=CODE",
            help="a further code for a province",
            **key_value_kwargs,
        )
        command.add_argument("--census-year", type=int, default=CENSUS_YEAR)
        command.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in quoted fields",
        )
    build.add_argument(
        "--strict",
        action="store_true",
        help="fail on unknown codes, bad dates and repeated trips",
    )
    build.add_argument(
        "--wide",
        action="store_true",
        help="also write the matrix with three columns per origin",
    )

    run = add_command(
        "run", _run_job, "run one job or step on a folder of Parquet tables"
    )
    run.add_argument("job", choices=_RUNNABLE_JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter of the job, such as strict=true",
        **key_value_kwargs,
    )

    extract = add_command(
        "extract",
        _run_extract,
        "show one area of what publish_area_extracts wrote to OUT_DIR",
    )
    extract.add_argument("out_dir")
    extract.add_argument("level", choices=LEVELS)
    extract.add_argument("area_id", type=int)
    extract.add_argument("--table", choices=Extract._fields, default="panel")

    stream = add_command(
        "stream", _run_stream, "follow Parquet files that arrive in FEED_DIR/TABLE"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("data_dir")
    stream.add_argument("feed_dir")
    watch = add_command("watch", _run_watch, "load CSV files as they land")
    watch.add_argument("landing_dir")
    for command in (stream, watch):
        command.add_argument("store_dir")
        command.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        command.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def _find_unknown_inputs(args: argparse.Namespace) -> list[str]:
    if args.command == "run":
        return [
            name
            for name, _ in args.set
            if name not in inspect.signature(_RUNNABLE_JOBS[args.job]).parameters
        ]
    return [name for name, _ in getattr(args, "input", []) if name not in LAYOUT]


def _print_catalog() -> None:
    for title, jobs in (("Jobs", JOBS), ("Steps", STEPS), ("Streams", STREAMS)):
        print(f"{title}:")
        for name, job in jobs.items():
            print(f"  {name:<28} {inspect.getdoc(job).splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _typed(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
