"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tablecraft.plans.cars import jobs as cars
from tablecraft.plans.cohorts import jobs as cohorts
from tablecraft.plans.credit import jobs as credit
from tablecraft.plans.listings import jobs as listings
from tablecraft.plans.movies import jobs as movies
from tablecraft.plans.restaurants import jobs as restaurants


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(cohorts, movies, restaurants, credit, listings, cars)
