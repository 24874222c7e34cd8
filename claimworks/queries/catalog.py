"""Named query discovery."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimworks.queries import analyses, billing, checks, jobs, models, reports, streams


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping of query names to functions, ordered by module."""
    return {
        name: function
        for module in (reports, checks, billing, analyses, models, jobs, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
