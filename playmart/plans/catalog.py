"""Job discovery for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playmart.plans import (
    analytics,
    audits,
    builds,
    dimensions,
    estimates,
    facts,
    ingestion,
    streams,
    upkeep,
)

_MODULES = (
    ingestion,
    dimensions,
    facts,
    builds,
    upkeep,
    analytics,
    audits,
    streams,
    estimates,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions whose first two parameters are `spark` and `source_dir`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }
