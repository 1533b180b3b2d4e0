"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from statlas.catalog import Catalog
from statlas.jobs import panel_analyses, poverty_analyses
from statlas.jobs.support import Inputs
from statlas.operators import small_tables
from statlas.operators.joins import join_dimension, merge_outer, semi_join
from statlas.plans import surveys, timeseries
from statlas.plans.panel import from_extract, pivot_all_indicators
from statlas.sources.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_rows, final_plan

# Lower the thresholds so that Spark plans a few megabytes as it would terabytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows share one key."""
    return spark.range(0, 150_000, 1, 10).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS key", "xxhash64(id) AS value"
    )


def test_skew_join_applies_between_aggregations_on_join_key(facts, settings):
    dim_df = facts.groupBy("key").agg(F.max("value").alias("highest"))
    with settings(LARGE_DATA_SETTINGS):
        assert "skew=true" in final_plan(
            join_dimension(facts, dim_df, ["key"])
            .groupBy("key")
            .min("value", "highest")
        )
        assert "skew=true" in final_plan(
            semi_join(facts, facts, ["key"]).groupBy("key").min("value")
        )


def test_dimension_is_broadcast_only_below_threshold(facts, settings):
    def build_query():
        return join_dimension(facts, facts.groupBy("key").count(), ["key"]).agg(
            F.max("count")
        )

    assert "BroadcastHashJoin" in final_plan(build_query())
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in final_plan(build_query())


def test_merge_outer_skips_map_side_aggregation(table):
    tables = {
        "a": table("id int, `x.1` double", (1, -2.5), (None, float("-inf")), (3, None)),
        "b": table("id int, note string", (1, "one"), (2, "two"), (None, "none")),
    }
    merged_df = merge_outer(tables, ["id"])
    assert_rows(
        merged_df,
        [
            (1, -2.5, "one"),
            (2, None, "two"),
            (3, None, None),
            (None, float("-inf"), "none"),
        ],
    )
    after_shuffle, before_shuffle = final_plan(merged_df).split(
        "Exchange hashpartitioning"
    )
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_analysis_pushes_down_indicator_filter_and_prunes_year_columns(
    spark, small_dir, settings
):
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(
            panel_analyses.gdp_unemployment_correlation(
                spark, small_dir, after_year=2021
            )
        )
    (scan,) = (line for line in plan.splitlines() if "raw_indicators" in line)
    assert "In(indicator_code, [NY.GDP.MKTP.CD,SL.UEM.TOTL.NE.ZS])" in scan
    assert (
        "struct<country_code:string,indicator_code:string,y2022:double,y2023:double,y2024:double>"
        in scan
    )


def test_national_analyses_push_down_reporting_level_filter(spark, small_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualTo(reporting_level,national)" in final_plan(
            poverty_analyses.growth_incidence(spark, small_dir)
        )


@pytest.mark.parametrize(
    "analysis",
    [timeseries.changes, timeseries.fill_gaps, timeseries.outliers, timeseries.latest],
)
def test_series_analyses_add_no_shuffle_after_aggregation(spark, small_dir, analysis):
    plan = final_plan(analysis(Inputs(spark, small_dir).series()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Window|Sort |Python", plan)


def count_scans_and_shuffles(plan: str) -> tuple[int, int]:
    return plan.count("FileScan"), len(
        re.findall(r"- Exchange (hash|range)partitioning", plan)
    )


def test_geography_shuffles_once_without_rescanning_surveys(spark, small_dir, settings):
    with settings(LARGE_DATA_SETTINGS):
        plan = final_plan(Inputs(spark, small_dir).geography)
    assert count_scans_and_shuffles(plan) == (1, 1) and "raw_surveys" not in plan


def test_results_are_unchanged_when_regions_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(small_tables, "FEW_ROWS", 2)
    assert_matches_sql(
        panel_analyses.regional_snapshot_profile(spark, odd_dir),
        odd_dir,
        "regional_snapshot_profile",
    )


def test_regional_trend_filters_countries_before_aggregating(
    spark, small_dir, settings
):
    with settings(LARGE_DATA_SETTINGS):
        plan = final_plan(panel_analyses.regional_trend(spark, small_dir))
    assert plan.index("partial_avg(y2011") < plan.index("LeftSemi")


def test_decile_ratio_leaders_does_not_shuffle_estimates(spark, small_dir, settings):
    with settings(LARGE_DATA_SETTINGS):
        plan = final_plan(poverty_analyses.decile_ratio_leaders(spark, small_dir))
    assert count_scans_and_shuffles(plan)[0] == 2
    assert not re.search(r"hashpartitioning\(.*survey_year", plan)


def test_decile_entity_orders_partitions_with_one_scan_and_shuffle(
    spark, small_dir, settings, monkeypatch
):
    monkeypatch.setattr(surveys, "MAX_ORDERED_FILES", 30)
    with settings(LARGE_DATA_SETTINGS):
        deciles_df = surveys.decile_entity(Inputs(spark, small_dir).surveys).withColumn(
            "file", F.spark_partition_id()
        )
        assert count_scans_and_shuffles(final_plan(deciles_df)) == (1, 1)
    rows = deciles_df.collect()
    assert rows == sorted(rows, key=lambda row: int(row["name"].removeprefix("decile")))
    assert len({row.file for row in rows}) == 30


def test_top_k_avoids_global_sort(spark, small_dir):
    plan = final_plan(poverty_analyses.decile_ratio_leaders(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert not re.search("rangepartitioning|Cartesian|NestedLoop", plan)


def test_panel_plan_has_few_optimizer_constraints(spark, small_dir):
    """Guard against multi-measure predicates, which double the optimizer's work with each measure."""
    panel_df = Inputs(spark, small_dir).panel(
        Inputs(spark, small_dir).catalog.measures[:10]
    )
    assert panel_df._jdf.queryExecution().optimizedPlan().constraints().size() < 20


def test_pivot_avoids_per_indicator_search(table):
    extract_df = table(
        "country_code string, indicator_code string, y2010 double, y2011 double",
        ("A", "e", 5.0, None),
        ("A", "a", 1.0, None),
        ("A", "a", 3.0, None),
        ("B", "d", None, 4.0),
        ("B", "c", 6.0, None),
        ("C", "b", None, None),
        ("D", "d", 7.0, None),
    )
    wide_df = pivot_all_indicators(extract_df)
    expected = [
        (2010, "A", 2.0, None, None, None, 5.0),
        (2010, "B", None, None, 6.0, None, None),
        (2011, "B", None, None, None, 4.0, None),
        (2010, "D", None, None, None, 7.0, None),
    ]
    assert_rows(wide_df, expected)

    geography_df = table(
        "country_code string, country_name string, region_code string, region_name string",
        *((code, None, None, None) for code in "ABCD"),
    )
    panel_df = from_extract(
        extract_df,
        Catalog([("e", "1", "e"), ("c", "2", "c"), ("e", "3", "e_again")]),
        geography_df,
    )
    expected = [(2010, "A", 5.0, None, 5.0), (2010, "B", None, 6.0, None)]
    non_catalog_rows = [(2011, "B", None, None, None), (2010, "D", None, None, None)]
    assert_rows(
        panel_df.select("year", "country_code", "e", "c", "e_again"),
        expected + non_catalog_rows,
    )
    assert not re.search(
        r"transform\(\[(a,b,c,d,e|e,c,e)\]", final_plan(wide_df) + final_plan(panel_df)
    )


def test_warehouse_table_prunes_year_partitions(spark, table, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(
        "by_year", table("year int, gdp double", (2014, 1.0), (2015, 2.0)), "year"
    )
    assert [
        "year=2015" in file
        for file in warehouse.table("by_year").filter("year = 2015").inputFiles()
    ] == [True]
