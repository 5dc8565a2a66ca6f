"""Discovery of the reports that can be run by name against a directory of input tables.

A function ``<name>_query(spark, data_dir)`` in one of the air traffic packages is registered as the report
``<name>``, and the first line of its docstring is used as the report's description.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "analytics",
    "ingest",
    "models",
    "network",
    "operators",
    "plans",
    "quality",
)
_SUFFIX = "_query"


def discover_reports() -> dict[str, Report]:
    """Return all reports keyed by name, in the order of the packages and modules that define them."""
    reports = {}
    for package in (importlib.import_module(f"skymart.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            reports |= {
                name.removesuffix(_SUFFIX): members[name]
                for name in members
                if name.endswith(_SUFFIX)
            }
    return reports
