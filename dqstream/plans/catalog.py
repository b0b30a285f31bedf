"""Catalog for looking up predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_GROUPS = (
    "streams",
    "checks",
    "reports",
    "profiles",
    "models",
    "upkeep",
    "estimates",
    "traffic",
)


def get_group_queries(group: str) -> dict[str, Query]:
    """Return the public functions defined in a group's ``queries`` module, keyed by name."""
    module = import_module(f"dqstream.plans.{group}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all groups, keyed by name."""
    return {
        name: query
        for group in QUERY_GROUPS
        for name, query in get_group_queries(group).items()
    }


def format_catalog() -> str:
    """Format a listing of query names and docstrings, organized by group."""
    lines = []
    for group in QUERY_GROUPS:
        lines.append(f"\n{group}:")
        lines += (
            f"  {name}\n      {query.__doc__}"
            for name, query in get_group_queries(group).items()
        )
    return "\n".join(lines).lstrip()
