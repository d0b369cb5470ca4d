"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feverline.plans import (
    analysis,
    forecasts,
    models,
    outbreaks,
    preparation,
    profiles,
    rankings,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        preparation,
        profiles,
        analysis,
        rankings,
        outbreaks,
        models,
        forecasts,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
