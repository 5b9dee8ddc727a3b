"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlens.plans import study_run
from wardlens.plans.analysis import queries as analysis
from wardlens.plans.cohort import queries as cohort
from wardlens.plans.concepts import queries as concepts
from wardlens.plans.ingest import queries as ingest
from wardlens.plans.population import queries as population

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (study_run, ingest, concepts, cohort, analysis, population)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
