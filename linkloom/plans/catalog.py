"""Discover the named queries and load their equivalent SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "feeds",
    "hits",
    "facts",
    "links",
    "social",
    "topics",
    "streams",
    "models",
)
_VIEWS_DIR = Path(__file__).with_name("views")
_USES_PREFIX = "-- uses: "


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the `queries` modules, keyed by name."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(query: Query, name: str | None = None) -> str | None:
    """Load the DuckDB statement stored next to a query, or return None if there is none.

    The file is looked up by `name`, which defaults to the query's name. The statement reads views of the stored tables.
    A header line such as `-- uses: stored_edges AS edges, ranks` includes files from `views/` as CTEs.
    """
    path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, _, body = sql.removeprefix(_USES_PREFIX).partition("\n")
    ctes = []
    for dependency in header.split(", "):
        view_name, _, alias = dependency.partition(" AS ")
        ctes.append(
            f"{alias or view_name} AS MATERIALIZED (\n{(_VIEWS_DIR / f'{view_name}.sql').read_text(encoding='utf-8')})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"
