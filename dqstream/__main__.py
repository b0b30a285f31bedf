"""CLI entry point for ``python -m dqstream`` and ``spark-submit``."""

import sys

from dqstream.cli import main

if __name__ == "__main__":
    sys.exit(main())
