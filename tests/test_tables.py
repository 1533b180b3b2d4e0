"""Test table builds and analyses on inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from statlas.errors import MissingColumnError, MissingInputError, TooManyRowsError
from statlas.jobs import indicator_tables, panel_analyses, survey_tables
from statlas.jobs.support import Inputs
from statlas.plans import analyses, indicators, panel, surveys, timeseries, topics
from statlas.schema import DECILES
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    read_csv_records,
    collect_rows,
    run_sql,
)
from tests.sample_data import make_surveys, series, write_tables


def test_clean_preserves_extra_columns_and_raises_on_missing_columns(spark, odd_dir):
    raw_df = Inputs(spark, odd_dir).table("raw_surveys")
    assert (
        surveys.clean(raw_df.withColumn("mean.welfare", F.lit(1.0))).columns[-1]
        == "mean.welfare"
    )
    for column in ("survey_year", "watts"):
        with pytest.raises(
            MissingColumnError, match=f"raw_surveys has no column {column}"
        ):
            surveys.clean(raw_df.drop(column))


def test_years_are_inferred_from_column_names(table):
    label_schema = "country_name string, country_code string, indicator_name string, indicator_code string"
    raw_df = table(
        f"{label_schema}, y2031 string, y1960 int, y20 double, note string",
        ("a", "A", "b", "B", None, 7, 1.0, "x"),
    )
    assert_rows(
        indicators.to_long(indicators.clean(raw_df)).select("year", "value"),
        [(1960, 7.0), (2031, None)],
    )
    with pytest.raises(MissingColumnError, match="indicator_name"):
        indicators.clean(raw_df.drop("indicator_name"))


def test_year_missing_from_extract_returns_no_rows(spark, odd_dir):
    assert panel_analyses.regional_snapshot(spark, odd_dir, year=1900).collect() == []
    assert (
        panel_analyses.indicator_trend_forecast(
            spark, odd_dir, after_year=2100
        ).collect()
        == []
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_surveys"):
        survey_tables.poverty_surveys(spark, str(tmp_path))


def test_deciles_are_averaged_across_estimates_with_same_key(spark, tmp_path):
    rows = make_surveys(
        {"country_code": "A", "decile1": 0.25, "survey_year": 2011.75},
        {"country_code": "A", "decile1": 0.75},
        {"country_code": "A", "decile1": 0.1, "survey_year": None},
    )
    wide_df = Inputs(spark, write_tables(tmp_path, raw_surveys=rows)).poverty_surveys()
    assert_rows(
        wide_df.select("survey_year", "decile1"),
        [(2011, 0.5), (2011, 0.5), (None, None)],
    )


def test_pivoted_decile_entity_matches_directly_computed_means(spark, odd_dir):
    assert_matches_sql(
        surveys.pivot_deciles(surveys.decile_entity(Inputs(spark, odd_dir).surveys)),
        odd_dir,
        "deciles_wide",
    )


def test_merged_topic_tables_match_directly_built_panel(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    long_df = spark.createDataFrame(run_sql(odd_dir, "indicators_in_scope"))
    topic_dfs = {
        name: topics.topic_table(long_df, inputs.catalog, name)
        for name in topics.TOPIC_TAGS
    }
    assert_matches_sql(
        panel.from_topics(topic_dfs, inputs.catalog, inputs.geography),
        odd_dir,
        "country_indicators",
    )
    with pytest.raises(MissingColumnError, match="health has no column year"):
        panel.merge_topics({**topic_dfs, "health": topic_dfs["health"].drop("year")})
    with pytest.raises(MissingInputError, match="health"):
        panel.merge_topics(
            {name: df for name, df in topic_dfs.items() if name != "health"}
        )


@pytest.mark.usefixtures("many_partitions")
def test_outputs_are_globally_sorted_across_part_files(spark, odd_dir, tmp_path):
    names = [
        row.name
        for row in survey_tables.entity_deciles(spark, odd_dir, str(tmp_path)).collect()
    ]
    assert (
        [record[5] for record in read_csv_records(tmp_path / "deciles")]
        == names
        == sorted(names, key=DECILES.index)
    )

    row_count = survey_tables.sort_surveys(spark, odd_dir, str(tmp_path)).count()
    output_dir = tmp_path / "surveys_by_inequality"
    assert len(list(output_dir.glob("part-*"))) > 1
    assert [int(record[0]) for record in read_csv_records(output_dir)] == list(
        range(1, row_count + 1)
    )


def test_dynamic_pivot_computes_mean_for_each_cell(spark, odd_dir, settings):
    wide_df = indicator_tables.pivot_discovered_indicators(spark, odd_dir)
    codes = [field.metadata["comment"] for field in wide_df.schema[2:]]
    actual = [
        (year, country, *cell)
        for year, country, *values in collect_rows(wide_df)
        for cell in zip(codes, values)
    ]
    cells = (
        run_sql(odd_dir, "indicator_cells")
        .select(["year", "country_code", "indicator_code", "value"])
        .drop_null()
    )
    expected_means = cells.group_by(cells.column_names[:3]).aggregate(
        [("value", "mean")]
    )
    assert_rows(
        [cell for cell in actual if cell[-1] is not None], collect_rows(expected_means)
    )
    assert len({name.lower() for name in wide_df.columns}) == len(wide_df.columns)
    with settings({"spark.sql.pivotMaxValues": "5"}), pytest.raises(TooManyRowsError):
        indicator_tables.pivot_discovered_indicators(spark, odd_dir)


def test_regional_trend_counts_countries_once_and_keeps_years_with_null_measures(
    spark, tmp_path
):
    extract = [
        *[series("A", "gdp", y2010=100.0, y2011=10.0)] * 3,
        series("B", "gdp", y2011=30.0),
        series("C", "physicians", y2011=1.0, y2012=1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_indicators=extract,
        raw_surveys=make_surveys(*({"country_code": c} for c in "AABC")),
    )
    assert_rows(
        panel_analyses.regional_trend(spark, data_dir).drop("region_name"),
        [(2011, 20.0, None), (2012, None, None)],
        ordered=True,
    )


def test_regional_inequality_weights_estimates_by_panel_year_count(table):
    estimates_df = table(
        "country_code string, gini double, poverty_line double",
        ("A", 0.25, None),
        ("B", 0.75, None),
        ("C", 9.0, 1.0),
    )
    panel_df = table(
        "country_code string, region_code string, region_name string",
        *[("A", "R", "Rim")] * 3,
        ("B", "R", "Rim"),
    )
    assert_rows(
        analyses.regional_inequality(estimates_df, panel_df), [("Rim", 0.375, None)]
    )


def test_health_spend_increase_uses_previous_non_null_value(table):
    rows = [
        ("Alpha", "A", year, spend)
        for year, spend in zip(range(2010, 2014), [4.0, None, 7.0, 6.0])
    ]
    result_df = analyses.health_spend_risers(
        table(
            "country_name string, country_code string, year int, expenditure_health double",
            *rows,
        )
    )
    assert_rows(
        result_df,
        [("Alpha", 2012, 7.0, 4.0, 3.0), ("Alpha", 2013, 6.0, 7.0, -1.0)],
        ordered=True,
    )


def test_fill_gaps_interpolates_by_calendar_year(table):
    wide_df = table(
        "country_code string, indicator_code string, y2009 double, y2010 double, y2013 double",
        ("A", "X", None, 4.0, 7.0),
    )
    expected = [
        (2010, 4.0, False),
        (2011, 5.0, True),
        (2012, 6.0, True),
        (2013, 7.0, False),
    ]
    assert_rows(
        timeseries.fill_gaps(wide_df).select("year", "value", "is_filled"), expected
    )
