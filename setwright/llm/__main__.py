"""Run a corpus job and write its result as Parquet: ``python -m setwright.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
from collections.abc import Sequence

from setwright.deployment import create_session_builder
from setwright.jobs import find_module_jobs, takes_output_dir
from setwright.llm import jobs
from setwright.storage.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="setwright.llm", description="Prepare training data on Spark."
    )
    parser.add_argument("job", choices=find_module_jobs(jobs))
    parser.add_argument("data_dir", help="the folder of the Parquet tables")
    parser.add_argument("output_dir", help="the result goes to 'answer' in this folder")
    arguments = parser.parse_args(argv)
    spark = create_session_builder(arguments.job).getOrCreate()
    job = find_module_jobs(jobs)[arguments.job]
    options = {"output_dir": arguments.output_dir} if takes_output_dir(job) else {}
    Workspace(spark, arguments.job, arguments.output_dir).write(
        "answer", job(spark, arguments.data_dir, **options)
    )


if __name__ == "__main__":
    main()
