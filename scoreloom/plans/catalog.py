"""Registry of the predefined queries, with reference SQL for those that have exact results.

The reference SQL is written for DuckDB, independently of the Spark code, and is not optimised for
speed. It specifies the expected output, and the tests compare each query against it.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans import (
    blends,
    features,
    ingest,
    labels,
    losses,
    networks,
    scores,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        labels,
        features,
        training,
        networks,
        scores,
        losses,
        blends,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def sql_definitions() -> dict[str, str]:
    """Return the full reference SQL per query that has it, over views named after the tables."""
    sql_dir = files("scoreloom.plans") / "sql"
    shared_views = (sql_dir / "shared_views.sql").read_text(encoding="utf-8")
    return {
        name: f"{shared_views}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
        for name in QUERIES
        if (sql_file := sql_dir / f"{name}.sql").is_file()
    }
