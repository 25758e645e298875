"""Run one job from the command line."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from clubflow import plans
from clubflow.session import build_session
from clubflow.sinks.warehouse import Warehouse
from clubflow.storage import removing_intermediate_results

Job = Callable[..., DataFrame]

_JOB_OPTIONS = ("warehouse", "folder", "inbox", "outbox", "run_time")


def find_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` with positional parameters (spark, data_dir), keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            positional = [
                param.name for param in parameters if param.kind != param.KEYWORD_ONLY
            ]
            if not name.startswith("_") and positional == ["spark", "data_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clubflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="keep tables here, under the Hive metastore",
    )
    run_parser.add_argument(
        "--schema", default="custom", help="the warehouse's schema (default: custom)"
    )
    run_parser.add_argument(
        "--folder", help="the folder that a file job reads or writes"
    )
    run_parser.add_argument(
        "--inbox", metavar="FOLDER", help="where the Parquet files of a stream arrive"
    )
    run_parser.add_argument(
        "--outbox", metavar="FOLDER", help="where a delivery leaves its payloads"
    )
    run_parser.add_argument(
        "--run-time", type=_instant, help="the ISO time to stamp on rows (default: now)"
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="write the result here instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name))
    }
    if unsupported := sorted(set(job_kwargs) - set(job_params)):
        parser.error(f"{args.job} takes no {' or '.join(unsupported)}")
    if "run_time" in job_params:
        job_kwargs.setdefault("run_time", datetime.now(UTC))
    catalog_conf = {"spark.sql.catalogImplementation": "hive"} if args.warehouse else {}
    spark = spark or build_session(settings=catalog_conf)
    if args.warehouse:
        job_kwargs["warehouse"] = Warehouse(spark, args.warehouse, args.schema)
    if args.outbox:
        outbox_cls = get_args(job_params["outbox"].annotation)[0]
        job_kwargs["outbox"] = outbox_cls(spark, args.outbox)
    with removing_intermediate_results():
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
