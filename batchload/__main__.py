"""Start jobs from the shell or with ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from batchload.batch import to_naive_utc
from batchload.errors import BatchError
from batchload.jobs import dispatch
from batchload.jobs.deliveries import read_inbox
from batchload.operators.requests import parse_batch_text
from batchload.session import get_session
from batchload.sources.delimited import Dialect


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and preview or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("batchload").setLevel(logging.INFO)

    try:
        result_df = args.job(**_build_job_kwargs(parser, args))
    except BatchError as exc:
        parser.exit(2, f"{exc}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def _build_job_kwargs(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, Any]:
    """Map parsed CLI arguments to the job's keyword arguments."""
    spark = get_session()
    run_time = to_naive_utc(args.at)
    provided = {name: value for name, value in vars(args).items() if value is not None}
    provided |= {"spark": spark, "load_time": run_time, "now": run_time}
    signature = inspect.signature(args.job)
    if "batch" in provided:
        if "batch" not in signature.parameters:
            parser.error(f"{args.job.__name__} takes no batch")
        provided["batch"] = parse_batch_text(spark, args.batch)
    if "inbox" in provided and "records" in signature.parameters:
        provided["records"] = read_inbox(spark, args.inbox, Dialect(args.separator))
    kwargs = {name: provided[name] for name in signature.parameters if name in provided}
    try:
        signature.bind(**kwargs)
    except TypeError as exc:
        parser.error(f"{args.job.__name__}: {exc}")
    return kwargs


def _built_in_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    with suppress(ModuleNotFoundError):
        job = getattr(
            importlib.import_module(f"batchload.jobs.{module_name}"),
            function_name,
            None,
        )
        if inspect.isfunction(job):
            return job
    raise argparse.ArgumentTypeError(f"there is no job {name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="batchload", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, help_text: str, required: bool = True
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(name, help=help_text, description=help_text)
        cmd.add_argument(
            "--data", dest="data_dir", required=required, help="the source tables"
        )
        cmd.add_argument(
            "--out", dest="out_dir", required=required, help="what the jobs store"
        )
        cmd.add_argument(
            "--at", type=datetime.fromisoformat, help="the clock; by default now"
        )
        cmd.add_argument(
            "--save", help="a new folder for the result, instead of showing it"
        )
        return cmd

    run = add_command("run", "run a registered job for one batch, or queue it")
    run.add_argument("job_id")
    run.add_argument(
        "--batch", dest="batch_text", help="key=value;... or JSON; default: current"
    )
    run.add_argument("--queue", action="store_true", help="leave it to the worker")
    run.set_defaults(job=dispatch.run_job)

    schedule = add_command(
        "schedule", "queue the current batch of every job that is ready"
    )
    schedule.set_defaults(job=dispatch.schedule_enqueue_ready)
    add_command("work", "run everything in the queue").set_defaults(
        job=dispatch.work_off_queue
    )

    call = add_command("call", "run a job of batchload.jobs by name", required=False)
    call.add_argument("job", type=_built_in_job, help="such as warehouse.load_upsert")
    call.add_argument(
        "--batch", help="key=value;... or JSON, for a job that takes a batch"
    )
    call.add_argument("--inbox", help="the folder of files, for a job over deliveries")
    call.add_argument(
        "--separator", default=",", help="between the fields of those files"
    )
    return parser


if __name__ == "__main__":
    main()
