"""Entry point for ``python -m shopstrata.llm``, the CLI for the LLM data preparation jobs."""

import sys

from shopstrata.catalog import discover_jobs
from shopstrata.cli import main
from shopstrata.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
