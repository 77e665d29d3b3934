"""Command-line interface for the text jobs: ``python -m duecast.llm JOB SOURCE [options]``."""

from duecast.cli import main
from duecast.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
