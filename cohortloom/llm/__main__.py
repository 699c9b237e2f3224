"""Command-line entry point for the corpus jobs: `python -m cohortloom.llm <job> [options]`."""

from cohortloom.cli import find_jobs_in_module, main
from cohortloom.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs_in_module(jobs))
