"""Run a corpus operator on a data directory: ``python -m cardiolake.llm JOB DATA_DIR OUTPUT``."""

import argparse

from cardiolake.catalog import get_area_queries
from cardiolake.session import build_session

jobs = get_area_queries("llm")
parser = argparse.ArgumentParser(
    prog="python -m cardiolake.llm",
    epilog="\n".join(f"{name:<25}{job.__doc__}" for name, job in jobs.items()),
    formatter_class=argparse.RawDescriptionHelpFormatter,
)
parser.add_argument("job", choices=jobs, metavar="job", help="one of the jobs below")
parser.add_argument("data_dir", help="the folder with the corpus tables")
parser.add_argument("output", help="a new Parquet folder for the result")
arguments = parser.parse_args()
jobs[arguments.job](build_session(), arguments.data_dir).write.parquet(arguments.output)
