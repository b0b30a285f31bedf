"""Command-line interface: ``dqstream COMMAND ...``."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from dqstream.cli import batch, stream
from dqstream.errors import DataQualityError
from dqstream.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = ArgumentParser(
        prog="dqstream", description="Data-quality checks for transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    stream.add_commands(subparsers)
    batch.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dqstream").setLevel(logging.INFO)
    try:
        options.run(build_session(f"dqstream {options.command}"), options)
    except DataQualityError as error:
        print(f"dqstream: {error}", file=sys.stderr)
        return 1
    return 0
