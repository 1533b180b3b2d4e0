"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from statlas.jobs import (
    corrections,
    csv_deliveries,
    data_quality,
    indicator_tables,
    modelling,
    panel_analyses,
    poverty_analyses,
    rebuild,
    stored_tables,
    streams,
    survey_tables,
)

_MODULES = (
    survey_tables,
    indicator_tables,
    csv_deliveries,
    stored_tables,
    rebuild,
    panel_analyses,
    poverty_analyses,
    data_quality,
    corrections,
    streams,
    modelling,
)

# A job is a public function defined in one of these modules whose first parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
