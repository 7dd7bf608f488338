"""Command-line entry point: `python -m tillhouse JOB INPUT_DIR [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tillhouse.jobs import Job, find_jobs
from tillhouse.plans.refresh import reopened_inventory
from tillhouse.session import create_session, tune_shuffle_partitions
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import Pace

# CLI options forwarded to jobs, keyed by job parameter name.
JOB_OPTIONS = {"warehouse_dir": "--warehouse", "run_id": "--run-id", "pace": "--every"}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Run one job of the retail warehouse.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=jobs, metavar="JOB", help="one of the jobs below")
    add(
        "input_dir",
        metavar="INPUT_DIR",
        help="a folder of sources, or a warehouse to report on",
    )
    add(
        "--warehouse",
        dest="warehouse_dir",
        metavar="DIR",
        help="where the job keeps its tables",
    )
    add(
        "--namespace",
        metavar="NAME",
        help="name the warehouse's schemas NAME_gold and so on",
    )
    add("--run-id", help="names a refresh; give the same name again to resume it")
    add(
        "--every",
        dest="pace",
        type=Pace,
        metavar="INTERVAL",
        help="keep a stream running",
    )
    add(
        "--output",
        metavar="DIR",
        help="write the result to this new folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {"reopen": reopened_inventory, **find_jobs()}
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {name: value for name in JOB_OPTIONS if (value := getattr(args, name))}
    parameters = inspect.signature(job).parameters
    for name in options.keys() - parameters.keys():
        parser.error(f"{args.job} does not take {JOB_OPTIONS[name]}")
    if args.namespace and not args.warehouse_dir:
        parser.error("--namespace needs --warehouse")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = create_session()
    if not HadoopPath(spark, args.input_dir).exists():
        parser.error(f"there is no folder {args.input_dir}")
    # Skip tuning for streams: they shuffle one micro-batch at a time, and the checkpoint
    # pins the partition count from the first run.
    if "pace" not in parameters:
        tune_shuffle_partitions(spark, args.input_dir)
    if args.namespace:
        warehouse = Warehouse(spark, args.warehouse_dir, namespace=args.namespace)
        options["warehouse_dir"] = warehouse.location
    result = job(spark, args.input_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
