"""Catalog of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leaselens.plans import (
    admin,
    exports,
    firewalls,
    groups,
    history,
    identity,
    leases,
    models,
    registry,
    streams,
    traffic,
)

_PLAN_MODULES = (
    registry,
    leases,
    identity,
    groups,
    admin,
    firewalls,
    exports,
    history,
    traffic,
    streams,
    models,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
