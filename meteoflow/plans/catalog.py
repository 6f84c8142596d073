"""Every job by name, for the command line and for scheduling tools.

A job is a public function of a plan module whose first two parameters are
(spark, folder), whose other parameters are optional, and which returns a
DataFrame.
"""

from __future__ import annotations

import inspect

from meteoflow.plans import dashboard, feeder, loading, quality, refresh, reports, upkeep
from meteoflow.streaming import alerts, current_state, extreme_events, warehouse_load

_MODULES = (reports, dashboard, loading, quality, feeder, upkeep, refresh, warehouse_load, current_state, alerts, extreme_events)


def _is_job(module, fn) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters.values())
    if [p.name for p in params[:2]] != ["spark", "folder"]:
        return False
    if any(p.default is inspect.Parameter.empty for p in params[2:]):
        return False
    return inspect.signature(fn).return_annotation in ("DataFrame", "DataFrame | None") or getattr(
        inspect.signature(fn).return_annotation, "__name__", ""
    ) == "DataFrame"


JOBS = {name: fn for module in _MODULES for name, fn in vars(module).items() if _is_job(module, fn)}
