"""Discovery of named queries and the equivalent DuckDB SQL used to cross-check them."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from threshery.plans.crop import queries as crop_queries
from threshery.plans.menu import queries as menu_queries
from threshery.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_SQL_FILE = "shared_subqueries.sql"


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a directory of input tables."""
    return {
        name: function
        for module in (crop_queries, menu_queries, streaming_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL, or ``None`` if it has no single correct result.

    The SQL reads from views named after the input tables. It is stored in the ``sql`` directory
    next to the query's module and may reference that directory's shared subqueries.
    """
    sql_dir = resources.files(inspect.getmodule(query).__package__) / "sql"
    sql_file = sql_dir / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (sql_dir / _SHARED_SQL_FILE).read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
