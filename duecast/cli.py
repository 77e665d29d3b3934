"""Command-line interface: ``python -m duecast JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from duecast.operators.quality import RowCountRange
from duecast.plans.catalog import JOBS
from duecast.plans.refresh import STAGES
from duecast.plans.training import STUDIES
from duecast.session import build_session
from duecast.sources.store import TableStore


def _parse_row_window(text: str) -> RowCountRange:
    return RowCountRange(*(int(bound) for bound in text.removesuffix("..").split("..")))


# argparse settings for optional job parameters. Unlisted parameters are parsed as strings.
_OPTIONS = {
    "output": {"help": "folder for the job's tables; without it they are not kept"},
    "model": {
        "help": "folder of an exported model, to use instead of the deployed one"
    },
    "window": {
        "type": _parse_row_window,
        "help": "expected rows in bronze: MIN..MAX or MIN..",
    },
    "enforce": {"action": "store_true", "help": "fail if the gate is blocked"},
    "studies": {"nargs": "+", "choices": STUDIES, "help": "further analyses to run"},
    "catalog_schema": {"help": "catalog schema to load the source folder into"},
    "stages": {
        "nargs": "*",
        "choices": STAGES,
        "help": "stages to run; none for an audit alone",
    },
    "tolerance": {"type": float, "help": "largest error allowed"},
    "rows": {"type": int, "help": "how many rows to return"},
    "groups": {"type": int, "help": "how many groups to return"},
}


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "duecast", description="Credit-default analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "source", help="folder of the input tables, or catalog:SCHEMA"
        )
        subparser.add_argument(
            "--save", help="new folder for the whole result, instead of a preview"
        )
        options = list(inspect.signature(job).parameters)[2:]
        for option in options:
            settings = _OPTIONS.get(option, {})
            subparser.add_argument(f"--{option}", default=argparse.SUPPRESS, **settings)
        if "output" in options:
            subparser.add_argument(
                "--schema", help="catalog schema for views of the output tables"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job and show or save its result. The process exits with an error if the job fails."""
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    schema = options.pop("schema", None)
    if schema and "output" not in options:
        parser.error("--schema needs --output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duecast").setLevel(logging.INFO)
    result = job(build_session(), options.pop("source"), **options)
    if schema:
        TableStore(result.sparkSession, options["output"]).register_views(schema)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(50, truncate=False)
