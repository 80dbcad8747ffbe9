"""Command-line interface: ``python -m tillworks JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillworks.errors import DataError
from tillworks.operators.segments import SegmentModel
from tillworks.plans import (
    cross_selling,
    customers,
    fulfilment,
    incremental,
    inspection,
    loading,
    publication,
    review_files,
    sales,
    scoring,
    segment_reporting,
    segmentation,
    upkeep,
    workflow,
)
from tillworks.session import build_session, map_concurrently
from tillworks.sources.csv_files import SINGLE_LINE_TABLES_KEY, write_csv
from tillworks.sources.store import Store
from tillworks.streaming import orders as order_streams
from tillworks.streaming import reviews as review_streams
from tillworks.streaming.feeds import Pace

log = logging.getLogger(__name__)

_JOB_MODULES = (
    inspection,
    fulfilment,
    loading,
    incremental,
    review_files,
    upkeep,
    publication,
    sales,
    customers,
    cross_selling,
    segmentation,
    scoring,
    segment_reporting,
    workflow,
    order_streams,
    review_streams,
)

# Maps each job parameter exposed on the CLI to its flag and argparse keyword arguments.
_OPTIONS = {
    "output": ("--output", {"help": "a new folder for the job's reports"}),
    "target": (
        "--target",
        {"help": "the store of tables that the job creates or updates"},
    ),
    "destination": (
        "--to",
        {"help": "the folder to publish in, by default the store's own"},
    ),
    "retrain": (
        "--retrain",
        {"action": "store_true", "help": "fit a new segmentation model first"},
    ),
    "min_orders": (
        "--min-orders",
        {"type": int, "help": "the fewest orders that a pair of products must share"},
    ),
    "model": ("--model", {"help": "the output folder of an earlier segment_customers"}),
    "pace": (
        "--every",
        {
            "type": lambda text: Pace(interval=text),
            "help": "keep running, e.g. '1 minute'",
        },
    ),
    "as_of": (
        "--as-of",
        {"type": date.fromisoformat, "help": "ignore purchases after this day"},
    ),
    "horizon_days": (
        "--horizon-days",
        {"type": int, "help": "how far ahead to forecast"},
    ),
    "days": ("--days", {"type": int, "help": "how far back to look"}),
    "n": ("--top", {"type": int, "help": "how many rows to keep"}),
    "tolerance": (
        "--tolerance",
        {"type": float, "help": "the error that is acceptable"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on bad data instead of reporting it"},
    ),
    "statuses": (
        "--status",
        {"nargs": "+", "help": "count only the orders with one of these statuses"},
    ),
}

# CLI options for clustering jobs, one per FitSettings field.
_FIT_OPTIONS = {
    "seed": {"type": int, "help": "the seed of the fit that is used"},
    "starts": {"type": int, "help": "the number of starts, of which the best is kept"},
    "cap_quantile": {
        "type": float,
        "help": "the quantile at which frequency is capped",
    },
    "cluster_counts": {
        "type": int,
        "nargs": "+",
        "help": "the cluster counts to compare",
    },
    "other_seeds": {"type": int, "nargs": "+", "help": "the seeds to compare"},
    "silhouette_tolerance": {
        "type": float,
        "help": "the error that is acceptable in silhouettes",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all registered jobs, keyed by name."""
    return {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillworks", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument(
            "source",
            help="a folder of Parquet tables or CSV exports, or a loaded store",
        )
        command.add_argument(
            "--save",
            help="write the result to this new .csv or Parquet folder instead of showing it",
        )
        command.add_argument(
            "--single-line",
            nargs="+",
            help="tables whose CSV exports hold no quoted line breaks",
        )
        for param_name, param in inspect.signature(job).parameters.items():
            if param_name in _OPTIONS:
                flag, kwargs = _OPTIONS[param_name]
                required = param.default is param.empty
                command.add_argument(
                    flag,
                    dest=param_name,
                    default=argparse.SUPPRESS,
                    required=required,
                    **kwargs,
                )
            if param_name == "target":
                command.add_argument(
                    "--publish",
                    action="store_true",
                    help="also copy its tables to plain Parquet",
                )
            if param_name == "settings":
                for field, kwargs in _FIT_OPTIONS.items():
                    command.add_argument(
                        f"--{field.replace('_', '-')}",
                        default=argparse.SUPPRESS,
                        **kwargs,
                    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on a data or path error."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = vars(_build_parser().parse_args(argv))
    job_name = args.pop("job")
    save_path = args.pop("save")
    publish = args.pop("publish", False)
    if fit_options := {
        field: args.pop(field) for field in _FIT_OPTIONS if field in args
    }:
        args["settings"] = segmentation.FitSettings(**fit_options)
    spark = build_session(f"tillworks {job_name}")
    if single_line_tables := args.pop("single_line"):
        spark.conf.set(SINGLE_LINE_TABLES_KEY, ",".join(single_line_tables))
    try:
        if "model" in args:
            args["model"] = SegmentModel.load(spark, args["model"])
        result_df = discover_jobs()[job_name](spark, **args)
    except (DataError, FileExistsError, FileNotFoundError) as error:
        log.error("%s failed: %s", job_name, error)
        return 1

    if publish and "target" in args:
        store = Store(spark, args["target"])
        map_concurrently(spark, store.publish, store.tables())
    if save_path is None:
        result_df.show(100, truncate=40)
    elif save_path.endswith(".csv"):
        write_csv(result_df, save_path)
    else:
        result_df.write.parquet(save_path)
    return 0
