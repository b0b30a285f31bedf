"""Shared helpers and options for CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from dqstream.operators.rules import TRANSACTION_RULES, RuleSet
from dqstream.settings import read_settings


def add_command(
    subparsers, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its first docstring line as help."""
    summary = handler.__doc__.splitlines()[0]
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(run=handler)
    return parser


def add_rules_option(parser: ArgumentParser) -> None:
    """Add the ``--rules`` option used by ``load_rules``."""
    parser.add_argument(
        "--rules",
        metavar="FILE",
        help="check by this rule file's limits and lists instead",
    )


def load_rules(spark: SparkSession, options: Namespace) -> RuleSet:
    """Load rules from the ``--rules`` file, or return the built-in rules if none is given."""
    return (
        read_settings(spark, options.rules).rules()
        if options.rules
        else TRANSACTION_RULES
    )
