"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.plans import (
    builds,
    checks,
    cleaning,
    economy,
    listings,
    loading,
    modeling,
    network,
    profit,
    streams,
    summaries,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        builds,
        loading,
        modeling,
        cleaning,
        checks,
        listings,
        summaries,
        economy,
        profit,
        network,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
