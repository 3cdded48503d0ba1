"""Registry of plans by name, with reference SQL for each plan that has an exact result.

``sql/<name>.sql`` is a DuckDB query over the source tables, written for clarity rather than scale.
It may reference other files in that directory as tables. Tests compare each plan with its query.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    customers,
    estimates,
    loads,
    locations,
    menu,
    models,
    quality,
    sales,
    snapshots,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    loads,
    snapshots,
    sales,
    locations,
    customers,
    menu,
    quality,
    streams,
    estimates,
    models,
)


def get_all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def has_sql(name: str) -> bool:
    """Return whether the plan has reference SQL. Estimates and models have no exact result."""
    return name in _load_sql_statements()


def build_plan_sql(name: str) -> str:
    """Build the plan's SQL as one statement, with its ``-- uses:`` dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        query_name = pending.pop()
        directives = re.findall(
            r"^-- uses: (.*)$", _load_sql_statements()[query_name], re.MULTILINE
        )
        dependencies[query_name] = [
            dep for directive in directives for dep in directive.split(", ")
        ]
        pending += dependencies[query_name]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
