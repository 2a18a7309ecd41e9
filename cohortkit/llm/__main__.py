"""CLI entry point for the corpus jobs: ``python -m cohortkit.llm JOB``."""

import sys

from cohortkit.cli import main
from cohortkit.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(jobs, name) for name in jobs.__all__}))
