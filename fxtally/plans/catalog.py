"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fxtally.jobs.warehouse import Warehouse
from fxtally.plans import (
    incremental,
    loading,
    modelling,
    operations,
    quality,
    rates,
    reports,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        loading,
        quality,
        rates,
        modelling,
        reports,
        incremental,
        operations,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def warehouse_report(
    spark: SparkSession, path: str, name: str, **parameters
) -> DataFrame:
    """Run a plan against the warehouse at ``path``, which may have been loaded by another session.

    Cleaning is not rerun. Raises ``FileNotFoundError`` if a table the plan requires is missing.
    """
    return PLANS[name](spark, Warehouse(spark, path), **parameters)
