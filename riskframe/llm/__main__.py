"""Command-line entry point for corpus jobs: ``python -m riskframe.llm JOB DATA_DIR``."""

from riskframe.cli import main
from riskframe.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
