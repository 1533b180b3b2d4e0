"""Shared job utilities: input tables, output locations and concurrent execution of independent steps."""

from collections.abc import Callable, Container, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from statlas.catalog import CATALOG_SCHEMA, Catalog
from statlas.plans import geography, indicators, panel, poverty, revisions, surveys
from statlas.plans.indicators import ALL_YEARS
from statlas.schema import PANEL_TABLE
from statlas.sources import filesystem
from statlas.sources.tables import read_table
from statlas.sources.warehouse import Warehouse
from statlas.sources.workspace import new_folder

Result = TypeVar("Result")


class Inputs:
    """Provides the input tables in a data directory and the lazy DataFrames that most jobs build on.

    Methods accept the measures and years a job needs, so the scan reads only those series and columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_table(
            read_table(self.spark, self.data_dir, "indicator_catalog", CATALOG_SCHEMA)
        )

    @cached_property
    def raw_indicators(self) -> DataFrame:
        return self.table("raw_indicators")

    @cached_property
    def raw_surveys(self) -> DataFrame:
        return self.table("raw_surveys")

    @cached_property
    def surveys(self) -> DataFrame:
        """The cleaned surveys."""
        return surveys.clean(self.raw_surveys)

    @cached_property
    def national_surveys(self) -> DataFrame:
        """The cleaned national estimates, filtered before cleaning to allow predicate pushdown."""
        return surveys.clean(poverty.filter_national(self.raw_surveys))

    @cached_property
    def surveyed(self) -> DataFrame:
        """The geography columns of each survey row, the only survey data that the indicator jobs need."""
        return geography.places(self.raw_surveys)

    @cached_property
    def geography(self) -> DataFrame:
        """Name and region of each surveyed country."""
        return geography.from_surveys(self.surveyed)

    @cached_property
    def revisions(self) -> DataFrame:
        """The cleaned indicator revision feed."""
        return revisions.clean(self.table("indicator_revisions"))

    def poverty_surveys(self) -> DataFrame:
        return surveys.poverty_surveys(
            self.surveys, surveys.mean_deciles(self.surveys), self.geography
        )

    def extract(
        self, catalog: Catalog | None = None, years: Container[int] = ALL_YEARS
    ) -> DataFrame:
        """Return the cleaned indicator extract, limited to the series in `catalog` if one is given."""
        return indicators.clean(self.raw_indicators, catalog, years)

    def long_in_scope(self, extract_df: DataFrame) -> DataFrame:
        """Unpivot an extract to long format, filtering to surveyed countries first to limit the row count."""
        return indicators.to_long(
            indicators.filter_surveyed_countries(extract_df, self.surveyed)
        )

    def series(self, years: Container[int] = ALL_YEARS) -> DataFrame:
        """Return the catalogued series for all countries, with duplicates averaged."""
        return indicators.to_series(self.extract(self.catalog, years))

    def series_in_scope(self, years: Container[int] = ALL_YEARS) -> DataFrame:
        """Return the catalogued series for the surveyed countries, with duplicates averaged."""
        return indicators.filter_surveyed_countries(self.series(years), self.surveyed)

    def panel(
        self, measures: Iterable[str] | None = None, years: Container[int] = ALL_YEARS
    ) -> DataFrame:
        """Return all panel rows for `years`, with the given measures (all by default)."""
        selected_catalog = (
            self.catalog if measures is None else self.catalog.select(measures)
        )
        return panel.from_extract(
            self.extract(self.catalog, years), selected_catalog, self.geography
        )

    def panel_with(
        self, measures: Iterable[str], years: Container[int] = ALL_YEARS
    ) -> DataFrame:
        """Like `panel`, but return only rows with at least one of `measures`, so no other series are read."""
        selected_catalog = self.catalog.select(measures)
        return panel.from_extract(
            self.extract(selected_catalog, years), selected_catalog, self.geography
        )


class Outputs:
    """A job's output location: `output_dir`, or a new directory in the shared workspace."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.root = str(output_dir or new_folder(spark, "output"))
        self.warehouse = Warehouse(spark, self.path("warehouse"))

    def path(self, *parts: str) -> str:
        return filesystem.join(self.root, *parts)

    def store(self, name: str, df: DataFrame) -> None:
        """Create or replace a table. The panel is partitioned by year because it is queried and revised by year."""
        self.warehouse.replace(
            name, df, partition_by="year" if name == PANEL_TABLE else None
        )


def run_concurrently(
    spark: SparkSession, step: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `step` for each name concurrently, so one table's straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    names = list(names)
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
