"""CLI entry point for the corpus jobs: `python -m escale.llm <job> <corpus folder> [options]`."""

import sys

from escale.cli import main
from escale.llm import jobs

if __name__ == "__main__":
    sys.exit(main(known={name: getattr(jobs, name) for name in jobs.__all__}))
