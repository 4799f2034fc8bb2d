"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "ingestion",
    "history",
    "quality",
    "research",
    "strategies",
    "portfolios",
    "analytics",
    "learning",
    "live",
)


def jobs(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in the given areas, keyed by name. Defaults to all areas."""
    modules = [
        import_module(f"factorloom.plans.{area}.jobs") for area in areas or AREAS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
