"""Command-line entry point for the corpus jobs: ``python -m tallyhouse.llm JOB DATA_DIR [options]``."""

import sys

from tallyhouse.cli import main
from tallyhouse.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS, program="tallyhouse.llm"))
