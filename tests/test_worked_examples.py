"""Test jobs against hand-computed results on small synthetic inputs, covering boundary values, ties and nulls."""

from datetime import UTC, datetime
from math import log

import pytest

from statlas.catalog import POPULATION_MEASURES
from statlas.jobs.registry import JOBS
from statlas.plans import analyses
from statlas.schema import DECILES
from tests.comparison import assert_rows
from tests.sample_data import (
    CODES,
    NAN,
    make_line_rows,
    make_surveys,
    make_revision,
    series,
    write_tables,
)

GDP = CODES["gdp"]


def country(code: str | None, **fields) -> dict:
    return {"country_code": code, "country_name": code, **fields}


def make_decile_shares(*values: float | None) -> dict:
    return dict(zip(DECILES, values, strict=True))


def make_year_values(first_year: int, *values: float | None) -> dict:
    return {f"y{year}": value for year, value in enumerate(values, first_year)}


EVEN = make_decile_shares(*[0.1] * 10)
UNEVEN = make_decile_shares(*[0.05] * 5, *[0.15] * 5)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows. Surveys default to countries A, B and C."""

    def run_job(
        name,
        surveys=tuple(map(country, "ABC")),
        extract=(),
        revisions=(),
        csv_lines=(),
        **job_kwargs,
    ):
        tables = {
            "raw_indicators": extract,
            "indicator_revisions": revisions,
            "indicator_csv_lines": csv_lines,
        }
        return JOBS[name](
            spark,
            write_tables(tmp_path, raw_surveys=make_surveys(*surveys), **tables),
            **job_kwargs,
        )

    return run_job


def test_observations_as_of_timestamp_is_inclusive(run):
    revisions = [
        make_revision(1, "A", "gdp", 2010, 10.0, day=1),
        make_revision(2, "A", "gdp", 2010, 11.0, day=1),
        make_revision(3, "A", "gdp", 2010, 12.0, day=1.001),
        make_revision(4, "A", "gdp", 2011, 5.0, withdrawn=True),
        make_revision(5, "A", "gdp", 2012, None, day=2),
    ]
    extract = [series("A", "gdp", **make_year_values(2010, 1, 2, 3))]
    result_df = run(
        "observations_as_of",
        extract=extract,
        revisions=revisions,
        instant="2025-01-02T01:00+01:00",
    )
    assert_rows(result_df, [("A", GDP, 2010, 11.0, 2), ("A", GDP, 2012, 3.0, None)])


def test_revision_impact_is_relative_to_absolute_original_value(run):
    revisions = [
        make_revision(n, "A", "gdp", 2010 + n, value)
        for n, value in enumerate([15.0, -1.0, 3.0, 7.0, None, 1.0, NAN])
    ]
    result_df = run(
        "revision_impact",
        extract=[series("A", "gdp", **make_year_values(2010, 10, -4, 0, 7, 2))],
        revisions=revisions,
    )
    assert_rows(result_df, [(GDP, 7, 1, 1, 3, (0.5 + 0.75) / 2)])


def test_inequality_within_and_between_two_countries(run):
    # Population weights of 3, 0.5 and 0.5 at consumption levels 100, 250 and 750 give a weighted mean of 200.
    surveys = [
        country("A", **EVEN, reporting_pop=3, reporting_pce=100),
        country("A", **UNEVEN, reporting_pop=9, reporting_pce=900, survey_year=2010),
        country("B", **UNEVEN, reporting_pop=1, reporting_pce=500),
        country("C", **EVEN, reporting_pop=0, reporting_pce=1),
    ]
    within = (log(2) + log(2 / 3)) / 8
    between = (3 * log(2) + log(0.4)) / 4
    total = (3 * log(200 / 100) + log(200 / 250) / 2 + log(200 / 750) / 2) / 4
    assert_rows(
        run("inequality_decomposition", surveys).drop("region_name"),
        [(2, within, between, total)],
    )


def test_growth_incidence_computes_compound_rate_between_spell_endpoints(run):
    spell = country("A", welfare_type="income", survey_comparability=1, reporting_pop=1)
    surveys = [
        {**spell, **EVEN, "survey_year": 2010, "reporting_pce": 100},
        {**spell, **EVEN, "survey_year": 2012, "reporting_pce": 1},
        {**spell, **UNEVEN, "survey_year": 2012.9, "reporting_pce": 200},
        {
            **spell,
            **EVEN,
            "survey_year": 2015,
            "reporting_pce": 900,
            "survey_comparability": 2,
        },
    ]
    expected = [
        ("A", "income", 1, 2010, 2012, n, 0.0 if n <= 5 else 3**0.5 - 1)
        for n in range(1, 11)
    ]
    assert_rows(run("growth_incidence", surveys), expected)


def test_survey_validation_rules_and_thresholds(run):
    cases = [
        ({"gini": 1.0, "headcount": 0.0, "decile10": 0.109}, []),
        ({"gini": NAN, **make_decile_shares(*[None] * 10)}, []),
        (
            {"survey_year": NAN, "reporting_pop": None},
            ["missing_year", "missing_population"],
        ),
        (
            {"survey_acronym": "", "gini": 1.01, "poverty_gap": -0.01},
            ["incomplete_key", "gini_range", "poverty_range"],
        ),
        ({"decile1": 0.0, "decile10": 0.2}, ["bottom_decile"]),
        ({"decile1": 0.9, "decile5": None}, ["partial_deciles"]),
        ({"decile10": 0.111}, ["decile_sum"]),
        ({"decile9": 0.101}, ["decile_order"]),
    ]
    result_df = run(
        "validate_surveys",
        [country("A", **EVEN, reporting_pop=1) | overrides for overrides, _ in cases],
    )
    assert_rows(
        result_df,
        [
            (row_id, rule, "A")
            for row_id, (_, rules) in enumerate(cases)
            for rule in rules
        ],
    )


def test_key_collisions_use_truncated_years_and_null_deciles_do_not_conflict(run):
    surveys = [
        country("A", decile1=0.1, welfare_type="income", poverty_line=2),
        country(
            "A",
            decile1=0.2,
            welfare_type="consumption",
            poverty_line=2,
            survey_year=2011.9,
        ),
        country("B", decile1=0.1),
        *map(country, ["B", "C", None, None]),
    ]
    result_df = run("survey_key_collisions", surveys).drop(
        "survey_acronym", "survey_coverage", "reporting_level"
    )
    assert_rows(result_df, [("A", 2011, 2, 2, 1, True), ("B", 2011, 2, 0, 0, False)])


def test_dimension_conflicts_keep_first_variant_even_if_null_and_less_frequent(run):
    result_df = run(
        "dimension_conflicts", [country("A", country_name=""), *map(country, "AAB")]
    )
    assert_rows(
        result_df,
        [
            ("country_name", "A", None, 1, 0, True),
            ("country_name", "A", "A", 2, 1, False),
        ],
    )


def test_observation_conflicts_require_distinct_values_and_mean_includes_duplicates(
    run,
):
    extract = [
        series("Z", "gdp", **make_year_values(2010, *values))
        for values in [(1, 5, 7), (1, 5, NAN), (4, None, None)]
    ]
    assert_rows(
        run("conflicting_observations", extract=extract),
        [("Z", GDP, 2010, 3, 2, 1.0, 4.0, 2.0)],
    )


def test_coverage_counts_catalogued_series_and_years_with_any_value(run):
    extract = [
        series("A", "gdp", y2010=1, y2011=1),
        series("A", "unemp", y2011=1),
        series("B", "gdp", y2010=NAN),
        series("Z", "unheard of", y2010=1),
        series(None, "gdp", y2010=1),
    ]
    expected = [
        ("A", 1, 2, 2, "in_panel"),
        ("B", 1, 1, 0, "no_indicators"),
        ("C", 1, 0, 0, "no_indicators"),
    ]
    assert_rows(
        run("country_coverage", extract=extract),
        [*expected, ("Z", 0, 0, 0, "no_survey")],
    )


def test_completeness_counts_each_surveyed_country_once(run):
    result_df = run(
        "indicator_completeness",
        extract=[series(code, "gdp", y2010=0) for code in "AABZ"],
    )
    gdp_df = result_df.filter(
        f"indicator_code = '{GDP}' AND year IN (2010, 2011)"
    ).drop("region_name", "indicator_code")
    assert_rows(gdp_df, [(2010, "economy", 3, 2, 2 / 3), (2011, "economy", 3, 0, 0.0)])


def test_outliers_require_eight_observations_nonzero_mad_and_score_above_threshold(run):
    # The median is 4.5 and the median absolute deviation (MAD) is 2, so the upper threshold is 14.88.
    extract = [
        series("A", "gdp", **make_year_values(2010, *range(1, 8), 15)),
        series("A", "unemp", **make_year_values(2010, *range(1, 8), 14.8)),
        series("B", "gdp", **make_year_values(2010, *range(1, 7), 999)),
        series("C", "gdp", **make_year_values(2010, *[1] * 7, 999)),
    ]
    assert_rows(
        run("indicator_outliers", extract=extract),
        [("A", GDP, 2017, 15.0, 4.5, 2.0, 3.541125)],
    )


def test_indicator_changes_skip_nulls_and_ratio_requires_positive_previous_value(run):
    result_df = run(
        "indicator_changes",
        extract=[series("A", "gdp", **make_year_values(2010, 2, None, -3, 0, 4))],
    )
    expected = [
        (2010, 2.0, None, None, None, None),
        (2012, -3.0, 2010, 2.0, -5.0, -1.5),
        (2013, 0.0, 2012, -3.0, 3.0, None),
        (2014, 4.0, 2013, 0.0, 4.0, None),
    ]
    assert_rows(result_df.drop("country_code", "indicator_code"), expected)


def test_trend_forecast_requires_five_observations_after_cutoff_year(run):
    # The regression line passes through (2013, 3) with a slope of 0.8.
    extract = [
        series("A", "gdp", **make_year_values(2010, 99, 1, 3, 2, 5, 4)),
        series("B", "gdp", **make_year_values(2010, *range(5))),
    ]
    assert_rows(
        run("indicator_trend_forecast", extract=extract),
        [("A", GDP, 5, 2015, 4.6, 16.6)],
    )


def test_gdp_per_capita_requires_all_six_population_groups_and_positive_total(run):
    first, *others = POPULATION_MEASURES
    extract = [
        series("A", "gdp", **make_year_values(2010, 60, 60, 60)),
        series("A", first, **make_year_values(2010, 2, 0, None, 2)),
    ]
    result_df = run(
        "gdp_per_capita",
        extract=extract
        + [series("A", name, **make_year_values(2010, 2, 0, 2, 2)) for name in others],
    )
    expected = [
        (2010, 60.0, 12.0, 5.0),
        (2011, 60.0, 0.0, None),
        (2012, 60.0, None, None),
    ]
    assert_rows(result_df.drop("country_code", "region_name"), expected)


def test_health_spend_selects_earliest_max_increase_over_exactly_five_years_per_country(
    run,
):
    extract = [
        series("B", "expenditure_health", y2010=1, y2011=2, y2015=4, y2016=5),
        series("A", "expenditure_health", y2012=5, y2017=8),
        series("C", "expenditure_health", y2010=1, y2014=50, y2016=90),
    ]
    expected = [("A", "A", 2017, 8.0, 5.0, 3.0), ("B", "B", 2015, 4.0, 1.0, 3.0)]
    assert_rows(
        run("health_spend_five_year_risers", extract=extract), expected, ordered=True
    )


def test_rollup_distinguishes_null_region_from_world_total(run):
    population_by_age = {"0_14": (1, 2), "15_64": (4, 6), "65_plus": (1, 1)}
    extract = [
        series(code, f"pop_{age_band}_{gender}", y2010=population)
        for code in "ABC"
        for age_band, gender_counts in population_by_age.items()
        for gender, population in zip(("female", "male"), gender_counts)
    ]
    surveys = [country(code, region_name=None) for code in "ABC"]
    expected = [
        (scope, None, 2010, 2, 6.0, 20.0, 4.0, 30.0, 0.5, 0.4)
        for scope in ("region", "world")
    ]
    assert_rows(run("regional_population_rollup", surveys, extract[:-1]), expected)


@pytest.mark.parametrize("few_rows", [1, 1000])
def test_decile_ratio_ranking_averages_by_key_and_breaks_ties_by_name_nulls_last(
    run, monkeypatch, few_rows
):
    monkeypatch.setattr(analyses, "FEW_ROWS", few_rows)
    surveys = [
        country("A", decile1=0.125, decile10=1.5, poverty_line=7),
        country("A", decile1=0.375, poverty_line=2),
        country("B", decile1=0.125, decile10=0.5, country_name=None),
        *(country(code, decile1=0.125, decile10=0.5) for code in "FEDC"),
        *(
            country(code, decile1=share, decile10=9)
            for code, share in [("Y", 0), ("Z", -0.1), (None, 0.1)]
        ),
    ]
    expected = [("A", 2011, 2.0, 6.0), ("A", 2011, 7.0, 6.0), ("C", 2011, None, 4.0)]
    assert_rows(run("decile_ratio_leaders", surveys, k=3), expected, ordered=True)


def test_decile_measures_normalize_shares(run):
    surveys = [
        country("A", **make_decile_shares(*[7] * 10)),
        country("B", **make_decile_shares(*[0] * 9, 2)),
        country("C", **UNEVEN),
        country("D", **make_decile_shares(-1, *[1] * 9)),
        country("E", **make_decile_shares(None, *[1] * 9)),
    ]
    result_df = run("decile_inequality_measures", surveys)
    expected = [
        ("A", 0.4, 0.1, 0.25, 0.0),
        ("B", 0.0, 1.0, None, 0.9),
        ("C", 0.2, 0.15, 0.75, 0.25),
    ]
    assert_rows(result_df.select("country_code", *result_df.columns[-4:]), expected)


def test_poverty_rates_forward_fill_latest_survey_version_for_five_years(run):
    surveys = [
        country("A", poverty_line=2, headcount=0.9, reporting_pop=300),
        country("A", poverty_line=2, headcount=0.5, reporting_pop=300),
        country(
            "B", poverty_line=2, headcount=0.1, reporting_pop=100, survey_year=2012
        ),
        country(
            "C",
            poverty_line=2,
            headcount=1.0,
            reporting_pop=100,
            reporting_level="urban",
        ),
    ]
    overlap_rows = [(year, 2, 400, 160.0, 0.4) for year in range(2012, 2017)]
    result_df = run("regional_poverty_rates", surveys).drop(
        "region_name", "poverty_line"
    )
    assert_rows(
        result_df,
        [(2011, 1, 300, 150.0, 0.5), *overlap_rows, (2017, 1, 100, 10.0, 0.1)],
    )


def test_poverty_rate_is_computed_when_population_sum_overflows(run):
    surveys = [
        country(code, poverty_line=2, headcount=0.5, reporting_pop=6e18)
        for code in "AB"
    ]
    assert_rows(
        run("regional_poverty_rates", surveys)
        .select("population", "poverty_rate")
        .distinct(),
        [(None, 0.5)],
    )


def test_poverty_spell_change_compares_first_and_last_year(run):
    spell = country("A", welfare_type="income", poverty_line=2)
    estimates = [
        (1, 2014, 0.9),
        (1, 2010, 0.5),
        (1, 2012, 0.8),
        (1, 2014, 0.3),
        (1, 2019, None),
        (2, 2020, 0.1),
    ]
    surveys = [
        spell | dict(zip(("survey_comparability", "survey_year", "headcount"), row))
        for row in estimates
    ]
    expected = [("A", "national", "income", 1, 2.0, 3, 2010, 2014, 0.5, 0.3, -0.05)]
    assert_rows(run("poverty_spell_changes", surveys), expected)


def test_history_orders_by_publication_time_then_id_and_deduplicates_revisions(run):
    latest = make_revision(1, "A", "gdp", 2010, 3.0, day=1, withdrawn=True)
    revisions = [
        latest,
        make_revision(3, "A", "gdp", 2010, 2.0),
        make_revision(2, "A", "gdp", 2010, 1.0),
        latest,
    ]
    first_day, second_day = (datetime(2025, 1, day, tzinfo=UTC) for day in (1, 2))
    expected = [
        (2, 1, 1.0, False, first_day, first_day),
        (3, 2, 2.0, False, first_day, second_day),
        (1, 3, None, True, second_day, None),
    ]
    result_df = run(
        "observation_history",
        revisions=[*revisions, make_revision(4, "A", "gdp", None, 1.0)],
    )
    assert_rows(result_df.drop("country_code", "indicator_code", "year"), expected)


def test_delivery_diff_only_compares_delivered_cells(run):
    files = {
        "a.csv": [
            "n,c,l,i,2010,2011,2012,2013,2014",
            f",A,,{GDP},1000.0000001,NA,3,4,",
            f",A,,{GDP},,1e999,5,,",
        ]
    }
    extract = [
        series("A", "gdp", **make_year_values(2010, 1000, 2, 3, float("inf"), None, 6)),
        series("B", "gdp", y2010=1),
    ]
    result_df = run(
        "diff_indicator_delivery", extract=extract, csv_lines=make_line_rows(files)
    )
    expected = [
        (2011, "removed", 2.0, None),
        (2012, "changed", 3.0, 4.0),
        (2013, "added", None, 4.0),
    ]
    assert_rows(result_df.drop("country_code", "indicator_code"), expected)


def test_country_matching_prefers_code_over_name_and_breaks_ties_by_survey_count(run):
    surveys = [
        *(country(code, country_name="Éa") for code in "ABC"),
        country("B"),
        country("C"),
        country(" "),
    ]
    country_variants = [
        (" a", "Éa"),
        (" a", "Éa"),
        ("", "éA "),
        ("  ", None),
        ("A", "Éa"),
    ]
    extract = [
        series(code, "any", country_name=name) for code, name in country_variants
    ]
    result_df = run("link_unmatched_countries", surveys, extract)
    expected = [
        (" a", "Éa", 2, "code", 1, "A"),
        (None, "éA ", 1, "name", 3, "B"),
        ("  ", None, 1, "none", 0, None),
    ]
    assert_rows(result_df, expected)
