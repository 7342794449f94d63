"""Named queries. Each takes a SparkSession and a directory of `<name>.parquet` tables, and returns a DataFrame.

Queries that run a full job write to a scratch directory and return that output; call the job directly to keep it.
Where a result can be expressed in plain SQL, the reference SQL is defined next to the query as `<NAME>_SQL`. It is
a naive pairwise implementation, which the tests run on DuckDB to validate the query.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from afterclick.plans import (
    accuracy,
    attribution,
    audience,
    blocks,
    delays,
    exchange,
    fidelity,
    generator_steps,
    linkage,
    linkage_steps,
    live,
    maintenance,
    preparation,
    synthetic,
    tuning,
    weights,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    blocks,
    delays,
    linkage,
    attribution,
    accuracy,
    tuning,
    weights,
    synthetic,
    fidelity,
    exchange,
    audience,
    maintenance,
    live,
    linkage_steps,
    generator_steps,
)


def get_named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
