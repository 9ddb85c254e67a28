"""Registry of jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.learning import anomalies, forecast, recommendations, rejection, segments
from tillworks.plans import (
    assurance,
    baskets,
    catalog,
    corrections,
    customers,
    estimates,
    finance,
    intake,
    ledger,
    pricing,
    publishing,
    settlement,
    stock,
)
from tillworks.streaming import catalog as catalog_streams
from tillworks.streaming import demand_monitors, deployed, topic_monitors
from tillworks.streaming import settlement as settlement_streams

JOB_MODULES = (
    *(
        settlement,
        settlement_streams,
        catalog_streams,
        deployed,
        corrections,
        publishing,
    ),
    *(intake, catalog, pricing, stock, ledger, assurance, customers, finance, baskets),
    *(topic_monitors, demand_monitors, estimates),
    *(rejection, forecast, segments, recommendations, anomalies),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `JOB_MODULES` that require only ``spark`` and ``data_dir``, by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
