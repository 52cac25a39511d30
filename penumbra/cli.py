"""Command-line interface. The master and all Spark settings come from ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
import pkgutil
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from penumbra import plans
from penumbra.jobs.cluster_files import FileOptions, cluster_files, resume_cluster_files
from penumbra.jobs.cluster_table import cluster_table
from penumbra.jobs.ingest import ingest_files
from penumbra.jobs.score_files import score_files
from penumbra.model import Model
from penumbra.runtime.storage import require_absent
from penumbra.settings import DEFAULT_CLUSTER_COUNT, DEFAULT_SEED, Settings
from penumbra.sources.text import DEFAULT_SEPARATOR, read_centers
from penumbra.streaming import monitors, online
from penumbra.streaming.context import StreamContext, await_all, read_feed
from penumbra.streaming.files import cluster_landing_files, watch_lines

# Each option's type, default and help text.
OPTIONS = {
    "--separator": (str, DEFAULT_SEPARATOR, "Java regular expression between fields"),
    "--centers": (str, None, "text file with one comma-joined center per line"),
    "--k": (int, DEFAULT_CLUSTER_COUNT, "number of centers to draw if none are given"),
    "--seed": (int, DEFAULT_SEED, "seed of that draw"),
    "--fuzziness": (float, Settings.fuzziness, "the exponent m, above 1"),
    "--smoothing": (float, Settings.smoothing, "added to distances in memberships"),
    "--epsilon": (
        float,
        Settings.epsilon,
        "a center moves if its shift exceeds this squared",
    ),
    "--max-iter": (int, Settings.max_iter, "the most passes to run"),
    "--interval": (str, None, "keep watching at this interval, such as '1 minute'"),
    "--max-delay-hours": (
        float,
        6.0,
        "hourly-sizes: set aside points that arrive later",
    ),
    "--max-shift": (float, 5.0, "drift: flag centers that a day pulls farther"),
    "--decay": (
        float,
        0.5,
        "learn: the share of its weight that data keeps from day to day",
    ),
}
SCORING_OPTIONS = ("--centers", "--fuzziness", "--smoothing")
FITTING_OPTIONS = (*SCORING_OPTIONS, "--k", "--seed", "--epsilon", "--max-iter")
FEED_OPTIONS = ("--max-delay-hours", "--max-shift", "--decay", "--epsilon")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("penumbra").setLevel(logging.INFO)
    try:
        print(args.run(SparkSession.builder.getOrCreate(), args))
    except (ValueError, OSError, AnalysisException) as error:
        print(f"penumbra: {error}", file=sys.stderr)
        return 1
    return 0


def find_plans() -> dict[str, Callable]:
    """Find the functions in :mod:`penumbra.plans` that require only ``spark`` and ``data_dir``."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required == ["spark", "data_dir"] and function.__module__ == module.name:
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="penumbra", description="Fuzzy c-means clustering on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *flags: str, jobs: Sequence[str] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(run=handler)
        if jobs:
            subparser.add_argument(
                "job", choices=jobs, metavar="job", help="one of %(choices)s"
            )
        subparser.add_argument("input", help="input file, folder or glob")
        subparser.add_argument("output", help="output folder")
        for flag in flags:
            arg_type, default, help_text = OPTIONS[flag]
            required = flag == "--centers" and "--k" not in flags
            subparser.add_argument(
                flag, type=arg_type, default=default, help=help_text, required=required
            )

    add_command("cluster-files", _cluster_files, "--separator", *FITTING_OPTIONS)
    add_command("resume", _resume)
    add_command("cluster-table", _cluster_table, *FITTING_OPTIONS)
    add_command("score-files", _score_files, "--separator", *SCORING_OPTIONS)
    add_command("ingest-files", _ingest_files, "--separator")
    add_command(
        "watch-files", _watch_files, "--separator", *SCORING_OPTIONS, "--interval"
    )
    feed_jobs = ["score", "hourly-sizes", "drift", "sources", "learn"]
    add_command(
        "watch-feed",
        _watch_feed,
        *SCORING_OPTIONS,
        "--interval",
        *FEED_OPTIONS,
        jobs=feed_jobs,
    )
    add_command("plan", _plan, jobs=list(find_plans()))
    return parser


def _cluster_files(spark: SparkSession, args: Namespace) -> str:
    """Cluster delimited text files, writing every pass."""
    options = FileOptions(
        _settings_from_args(args), args.separator, args.k, args.seed, args.centers
    )
    return _format_fit_summary(
        cluster_files(spark, args.input, args.output, options).model
    )


def _resume(spark: SparkSession, args: Namespace) -> str:
    """Carry on an interrupted cluster-files run."""
    return _format_fit_summary(
        resume_cluster_files(spark, args.input, args.output).model
    )


def _cluster_table(spark: SparkSession, args: Namespace) -> str:
    """Cluster a Parquet table that has point_id and features."""
    points = spark.read.parquet(args.input)
    initial_centers = read_centers(spark, args.centers) if args.centers else None
    model = cluster_table(
        points,
        args.output,
        initial_centers,
        _settings_from_args(args),
        k=args.k,
        seed=args.seed,
    )
    return _format_fit_summary(model)


def _score_files(spark: SparkSession, args: Namespace) -> str:
    """Score text files against saved centers."""
    score_files(
        spark,
        args.input,
        args.centers,
        args.output,
        _settings_from_args(args),
        args.separator,
    )
    return f"scored; the report is in {args.output}/report"


def _ingest_files(spark: SparkSession, args: Namespace) -> str:
    """Incrementally load new text files into a points table."""
    report = ingest_files(
        spark, args.input, args.output, default_separator=args.separator
    )
    return f"{report.count()} files are loaded"


def _watch_files(spark: SparkSession, args: Namespace) -> str:
    """Partition newly landed text files by cluster."""
    context = StreamContext(spark, args.output, args.interval)
    lines = watch_lines(spark, args.input)
    centers = read_centers(spark, args.centers)
    await_all(
        cluster_landing_files(
            context, lines, centers, _settings_from_args(args), args.separator
        )
    )
    return f"{args.output} is up to date"


def _watch_feed(spark: SparkSession, args: Namespace) -> str:
    """Score, monitor or learn from newly landed Parquet files of points."""
    max_delay = timedelta(hours=args.max_delay_hours)
    job = {
        "score": monitors.score_feed,
        "hourly-sizes": partial(monitors.track_hourly_sizes, max_delay=max_delay),
        "drift": partial(monitors.track_drift, max_shift=args.max_shift),
        "sources": monitors.track_sources,
        "learn": partial(online.learn_centers, decay=args.decay),
    }[args.job]
    context = StreamContext(spark, args.output, args.interval)
    feed = read_feed(spark, args.input)
    centers = read_centers(spark, args.centers)
    await_all(job(context, feed, centers, _settings_from_args(args)))
    return f"{args.output} is up to date"


def _plan(spark: SparkSession, args: Namespace) -> str:
    """Run a predefined analysis on a directory of tables."""
    plan = find_plans()[args.job]
    if "out_dir" in inspect.signature(plan).parameters:
        plan = partial(plan, out_dir=f"{args.output}/saved")
    require_absent(spark, args.output)
    plan(spark, args.input).write.parquet(f"{args.output}/result")
    return f"the result is in {args.output}/result"


def _settings_from_args(args: Namespace) -> Settings:
    arg_values = vars(args)
    return Settings(
        **{name: arg_values[name] for name in vars(Settings()) if name in arg_values}
    )


def _format_fit_summary(model: Model) -> str:
    stop_reason = "converged" if model.converged else "reached the pass limit"
    return f"{stop_reason} after {model.passes} moving passes"
