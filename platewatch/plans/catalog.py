"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from platewatch.plans import (
    analytics,
    audits,
    examples,
    identity,
    learning,
    loading,
    mapping,
    searches,
    site,
    steps,
    streams,
    updates,
)

_JOB_MODULES = (
    loading,
    site,
    searches,
    mapping,
    audits,
    analytics,
    identity,
    learning,
    updates,
    streams,
    steps,
    examples,
)


def jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return public functions defined in ``modules`` that take ``(spark, source, ...)``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
