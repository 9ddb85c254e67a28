"""Command-line interface: ``python -m tillworks.llm JOB --input DATA [--output FOLDER]``."""

import argparse
import inspect

from tillworks.llm import jobs
from tillworks.session import build_session
from tillworks.sources.tables import write_table


def main() -> None:
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    }
    parser = argparse.ArgumentParser(
        prog="tillworks.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--input", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output",
            help="new folder for the result; without one, a few rows are shown",
        )
    options = parser.parse_args()
    job = jobs_by_name[options.job]
    writes_files = options.output and "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": f"{options.output}/files"} if writes_files else {}
    result_df = job(build_session(), options.input, **job_kwargs)
    (
        write_table(result_df, options.output, options.job)
        if options.output
        else result_df
    ).show()


if __name__ == "__main__":
    main()
