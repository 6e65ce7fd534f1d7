"""Command-line entry point: ``python -m loanloom JOB INPUT_DIR [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from loanloom.errors import LoanloomError
from loanloom.jobs import get_all_jobs, job_settings
from loanloom.session import build_session
from loanloom.sources.store import Store

# Job parameters exposed as command-line options.
OPTIONS = {
    "output_dir": {
        "help": "where tables are stored; by default a new shared work folder"
    },
    "training_dir": {"help": "the output folder of a training run"},
    "fraction": {
        "type": float,
        "help": "the share of each table to keep, from its start",
    },
    "table": {"help": "the table to work on"},
    "key": {"help": "the column to group by"},
    "column": {"help": "the text column to work on"},
    "stem": {"help": "what stands before the value in an indicator's name"},
    "vocabulary_dir": {"help": "the output folder of category_vocabulary"},
    "schema": {
        "help": "the streamed table's columns as DDL, to start before its first file"
    },
    "suffixes": {
        "nargs": 2,
        "metavar": ("LEFT", "RIGHT"),
        "help": "for names on both sides",
    },
    "rank_error": {"type": float, "help": "how far a quantile's rank may be off"},
    "share": {"type": float, "help": "the share of a table from which a key is heavy"},
    "files_per_batch": {"type": int, "help": "the most files in one micro-batch"},
    "poll_seconds": {
        "type": float,
        "help": "keep running and look for new files this often",
    },
}


def show(spark, input_dir: str, table: str):
    """Prints the first rows of a table in a job's output folder."""
    return Store(spark, input_dir).read(table)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Runs one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job_fn in {**get_all_jobs(), "show": show}.items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=job_fn)
        subparser.add_argument("input_dir", help="the folder that holds the input")
        for option, parameter in inspect.signature(job_fn).parameters.items():
            if option in OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    required=parameter.default is parameter.empty,
                    **OPTIONS[option],
                )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a session setting",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save-result", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job_fn, master, n_rows, result_dir = map(
        options.pop, ("run", "master", "rows", "save_result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    spark = build_session(
        master, dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    try:
        result_df = job_fn(spark, **options)
    except LoanloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    with job_settings(spark):
        if result_dir:
            result_df.write.parquet(result_dir)
            result_df = spark.read.parquet(result_dir)
        result_df.show(n_rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
