"""Query registry: discovers every ``run_<name>(spark, data_dir, ...)`` function by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from storefront import models, operators, plans, streaming

Query = Callable[..., DataFrame]

_PREFIX = "run_"

# Reports in these modules stay valid when filtered to a period, except _QUERIES_REQUIRING_HISTORY.
# Apart from _PERIOD_REPORTS, all others depend on a user's first order or visit, or later activity.
_PERIOD_MODULES = (
    "overview funnel engagement revenue cohorts channels catalog baskets sessions sketches "
    "spellings export"
).split()
_QUERIES_REQUIRING_HISTORY = (
    "run_coupon_code_performance",
    "run_cohort_lifetime_value",
)
_PERIOD_REPORTS = ("run_buyer_segments", "run_one_time_buyer_share")


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (operators, plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(_PREFIX):
                    queries[name.removeprefix(_PREFIX)] = member
    return queries


def is_report(query: Query) -> bool:
    """Return whether the query only reads shop tables, and so accepts a `Shop` as ``data_dir``."""
    *_, package, module = query.__module__.split(".")
    return package in ("operators", "models") or module == "export"


def supports_period_filter(query: Query) -> bool:
    if query.__module__.rpartition(".")[2] in _PERIOD_MODULES:
        return is_report(query) and query.__name__ not in _QUERIES_REQUIRING_HISTORY
    return query.__name__ in _PERIOD_REPORTS
