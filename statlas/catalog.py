"""Catalog of the indicators used by the jobs, with each one's topic and column in the country-year panel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from statlas.errors import MissingColumnError
from statlas.operators.small_tables import collect_bounded

# Every indicator becomes a column, so the catalog size is bounded by the practical width of a table.
MAX_INDICATORS = 10_000
CATALOG_SCHEMA = "indicator_code string, topic string, panel_column string"


class Indicator(NamedTuple):
    code: str
    topic: str
    label: str

    @property
    def measure(self) -> str:
        """The label as a sanitized column name: `pop_65+_male` becomes `pop_65_plus_male`."""
        return self.label.replace("-", "_").replace("+", "_plus")


class Catalog:
    """A collection of indicators in panel order: sorted by topic, then by code."""

    def __init__(self, indicators: Iterable[tuple[str, str, str]]):
        entries = (Indicator(*entry) for entry in indicators)
        self._indicators = tuple(
            sorted(entries, key=lambda indicator: (indicator.topic, indicator.code))
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Catalog:
        entries_df = df.select("indicator_code", "topic", "panel_column")
        rows = collect_bounded(entries_df, MAX_INDICATORS, "catalogued indicators")
        if incomplete_rows := [row for row in rows if not all(row)]:
            raise ValueError(
                f"the indicator catalog has an incomplete entry: {incomplete_rows[0]}"
            )
        return cls(rows)

    def __iter__(self) -> Iterator[Indicator]:
        return iter(self._indicators)

    @property
    def codes(self) -> list[str]:
        return [indicator.code for indicator in self]

    @property
    def measures(self) -> list[str]:
        return [indicator.measure for indicator in self]

    @property
    def measure_by_code(self) -> dict[str, str]:
        return {indicator.code: indicator.measure for indicator in self}

    @property
    def topic_by_code(self) -> dict[str, str]:
        return {indicator.code: indicator.topic for indicator in self}

    def topic(self, name: str) -> Catalog:
        """Return a catalog filtered to the given topic."""
        return Catalog(indicator for indicator in self if indicator.topic == name)

    def select(self, measures: Iterable[str]) -> Catalog:
        """Return a catalog filtered to the given panel columns."""
        requested_measures = set(measures)
        if unknown_measures := requested_measures.difference(self.measures):
            raise MissingColumnError(
                f"the catalog has no measure {', '.join(sorted(unknown_measures))}"
            )
        return Catalog(
            indicator for indicator in self if indicator.measure in requested_measures
        )


# Series code, topic and panel label of the 34 indicators used when no catalog table is given.
STANDARD_CATALOG = Catalog(
    [
        ("SP.POP.0014.FE.IN", "population", "pop_0-14_female"),
        ("SP.POP.0014.MA.IN", "population", "pop_0-14_male"),
        ("SP.POP.1564.FE.IN", "population", "pop_15-64_female"),
        ("SP.POP.1564.MA.IN", "population", "pop_15-64_male"),
        ("SP.POP.65UP.FE.IN", "population", "pop_65+_female"),
        ("SP.POP.65UP.MA.IN", "population", "pop_65+_male"),
        ("EN.POP.DNST", "demography", "pop_density"),
        ("SP.URB.TOTL", "demography", "urban_pop"),
        ("SP.RUR.TOTL", "demography", "rural_pop"),
        ("SM.POP.NETM", "demography", "net_migration"),
        ("SP.DYN.CDRT.IN", "demography", "death_rate"),
        ("SP.DYN.CBRT.IN", "demography", "birth_rate"),
        ("SP.DYN.LE00.FE.IN", "life_expectancy", "life_expectancy_female"),
        ("SP.DYN.LE00.MA.IN", "life_expectancy", "life_expectancy_male"),
        ("SL.TLF.0714.ZS", "employment", "child_emp"),
        ("SL.UEM.TOTL.NE.ZS", "employment", "unemp"),
        ("SL.EMP.VULN.ZS", "employment", "vulnerable_emp"),
        ("SL.TLF.PART.ZS", "employment", "part_time"),
        ("SL.EMP.MPYR.ZS", "employment", "employers"),
        ("SL.TLF.TOTL.IN", "employment", "labor_force_total"),
        ("SL.TLF.TOTL.FE.ZS", "employment", "labor_force_fem"),
        ("SE.PRM.UNER", "education", "child_out_of_school"),
        ("SE.SEC.PROG.ZS", "education", "progression_to_sec"),
        ("SE.XPD.TOTL.GD.ZS", "education", "expenditure"),
        ("SE.PRE.ENRR", "education", "preprim_enrol"),
        ("SE.PRM.ENRR", "education", "prim_enrol"),
        ("SE.SEC.ENRR", "education", "sec_enrol"),
        ("SE.TER.ENRR", "education", "terti_enrol"),
        ("SH.MED.BEDS.ZS", "health", "hospital_beds"),
        ("SH.MED.PHYS.ZS", "health", "physicians"),
        ("SH.XPD.CHEX.GD.ZS", "health", "expenditure_health"),
        ("NY.GDP.MKTP.CD", "economy", "gdp"),
        ("NY.GDP.DEFL.KD.ZG", "economy", "inflation"),
        ("GC.TAX.TOTL.GD.ZS", "economy", "tax_revenue"),
    ]
)

POPULATION_MEASURES = tuple(STANDARD_CATALOG.topic("population").measures)
