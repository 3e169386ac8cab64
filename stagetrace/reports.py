"""The list of reports: jobs that need nothing but a session and a data folder."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("stagetrace.plans", "stagetrace.learning", "stagetrace.streaming")
_reports: dict[str, Report] = {}


def report(function: Report) -> Report:
    """Offer `function` on the command line under its own name."""
    _reports[function.__name__] = function
    return function


def all_reports() -> dict[str, Report]:
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_reports.items()))
