"""CLI entry point for the corpus jobs: ``python -m tablecraft.llm list``."""

from tablecraft.catalog import discover_jobs
from tablecraft.cli import main
from tablecraft.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
