"""Registry of all plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickledger.plans import (
    audits,
    extraction,
    messages,
    monitoring,
    rehearsals,
    scoring,
    steps,
    streams,
    tuning,
    upkeep,
    uploads,
)

_MODULES = (
    rehearsals,
    extraction,
    messages,
    uploads,
    upkeep,
    monitoring,
    audits,
    tuning,
    streams,
    scoring,
    steps,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
