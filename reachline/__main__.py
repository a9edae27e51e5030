"""Command-line entry point: ``python -m reachline JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reachline.catalog import PACKAGES, jobs
from reachline.session import create_local_session


def _build_parser(packages: Sequence[str]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="reachline", description="Delivery-radius analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the raw tables")
        subparser.add_argument("--cores", help="run on this machine with so many cores")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            if param.default is False:
                subparser.add_argument(flag, action="store_true")
                continue
            is_list = isinstance(param.default, tuple)
            sample_value = param.default[0] if is_list else param.default
            subparser.add_argument(
                flag,
                type=str if sample_value is None else type(sample_value),
                nargs="*" if is_list else None,
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(_build_parser(packages).parse_args(argv))
    job_name, cores, output_path = (
        options.pop(name) for name in ("job", "cores", "save")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("reachline").setLevel(logging.INFO)
    spark = create_local_session(cores) if cores else SparkSession.builder.getOrCreate()
    result = jobs(packages)[job_name](spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
