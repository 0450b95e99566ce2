"""Plan discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from eventweir import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                func.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(func).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                plans_by_name[name] = func
    return plans_by_name
