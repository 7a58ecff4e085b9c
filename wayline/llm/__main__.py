"""Command-line entry point for corpus jobs: `python -m wayline.llm <job> <data_dir> [options]`."""

import sys

from wayline.cli import get_module_jobs, main
from wayline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
