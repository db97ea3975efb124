"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chaintally.plans import (
    audits,
    estimates,
    governance,
    graphs,
    holders,
    indexing,
    ledger,
    logs,
    lookups,
    serving,
    streams,
    views,
)

_JOB_MODULES = (indexing, logs, views, serving, ledger, streams)
_REPORT_MODULES = (lookups, audits, holders, governance, graphs, estimates)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (*_JOB_MODULES, *_REPORT_MODULES)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
