"""Jobs that reshape the indicator extract into long format, topic tables and the country-year panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.catalog import Catalog
from statlas.jobs.support import Inputs, Outputs, run_concurrently
from statlas.operators.profiling import audit_tables
from statlas.plans import geography, indicators, panel, topics
from statlas.schema import GEOGRAPHY_COLUMNS
from statlas.sources.csv_files import export_csv, write_csv
from statlas.sources.tables import repartition_if_small
from statlas.sources.workspace import materialize


def _build_topic_table(inputs: Inputs, topic: str) -> DataFrame:
    long_df = inputs.long_in_scope(inputs.extract(inputs.catalog.topic(topic)))
    return topics.topic_table(long_df, inputs.catalog, topic)


def _publish_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None, topic: str
) -> DataFrame:
    return export_csv(
        _build_topic_table(Inputs(spark, data_dir), topic),
        Outputs(spark, output_dir).path(topic),
    )


def _build_shared_long_rows(inputs: Inputs, catalog: Catalog) -> DataFrame:
    """Return long-format rows for surveyed countries, for reuse across topics.

    The extract is scanned and joined once, then materialized before unpivoting.
    """
    wide_df = inputs.extract(catalog).drop("country_name", "indicator_name")
    return indicators.to_long(
        materialize(indicators.filter_surveyed_countries(wide_df, inputs.surveyed))
    )


def indicators_long(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Unpivot the catalogued series to one row per series and year, and write them as fully quoted CSV.

    Years come from the extract's year columns. Null values and duplicate series are preserved. Every row repeats
    the country and indicator names, so the files are gzipped by default; set `compression` to `none` to disable this.
    """
    inputs = Inputs(spark, data_dir)
    long_df = indicators.to_long(repartition_if_small(inputs.extract(inputs.catalog)))
    write_csv(
        long_df,
        Outputs(spark, output_dir).path("indicators_long"),
        quote_all=True,
        compression=compression,
    )
    return long_df


def indicators_in_scope(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write long-format indicators for countries with a poverty survey as fully quoted CSV.

    This filters out aggregates such as regions and income groups, and countries with no matching poverty data.
    The files are gzipped by default; set `compression` to `none` to disable this.
    """
    inputs = Inputs(spark, data_dir)
    long_df = indicators.to_long(
        materialize(
            indicators.filter_surveyed_countries(
                repartition_if_small(inputs.extract(inputs.catalog)), inputs.surveyed
            )
        )
    )
    output_path = Outputs(spark, output_dir).path("indicators_in_scope")
    write_csv(long_df, output_path, quote_all=True, compression=compression)
    return long_df


def topic_demography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write density, migration, births, deaths and rural and urban population per country and year as CSV.

    Duplicates are averaged. Each surveyed country has one row per year with at least one of these measures.
    """
    return _publish_topic(spark, data_dir, output_dir, "demography")


def topic_economy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tax revenue, inflation and GDP per country and year as CSV.

    Duplicates are averaged. Each surveyed country has one row per year with at least one of these measures.
    """
    return _publish_topic(spark, data_dir, output_dir, "economy")


def topic_education(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write enrolment, progression, children out of school and spending per country and year as CSV.

    Duplicates are averaged. Each surveyed country has one row per year with at least one of these measures.
    """
    return _publish_topic(spark, data_dir, output_dir, "education")


def topic_employment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labour market measures per country and year as CSV.

    Duplicates are averaged. Each surveyed country has one row per year with at least one of these measures.
    """
    return _publish_topic(spark, data_dir, output_dir, "employment")


def topic_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hospital beds, physicians and health spending per country and year as CSV.

    Duplicates are averaged. Each surveyed country has one row per year with at least one of these measures.
    """
    return _publish_topic(spark, data_dir, output_dir, "health")


def topic_life_expectancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write life expectancy by gender as CSV, with one row per source cell.

    As with all topics, only surveyed countries are included. Nulls and duplicates are preserved.
    """
    return _publish_topic(spark, data_dir, output_dir, "life_expectancy")


def topic_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write population by age band and gender as CSV, with one row per source cell.

    As with all topics, only surveyed countries are included. Nulls and duplicates are preserved.
    """
    return _publish_topic(spark, data_dir, output_dir, "population")


def split_indicator_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all seven topic tables as CSV and return control totals computed from the written files.

    The extract is read once for all topics. The totals have one row per table and column, so that downstream
    consumers can validate the export.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    long_df = _build_shared_long_rows(inputs, inputs.catalog)

    def export_topic(topic: str) -> DataFrame:
        return export_csv(
            topics.topic_table(long_df, inputs.catalog, topic), outputs.path(topic)
        )

    return audit_tables(run_concurrently(spark, export_topic, topics.TOPIC_TAGS)).drop(
        "ordinal", "column_type"
    )


def life_expectancy_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot life expectancy to one row per country and year, with a column for each gender.

    Duplicates are averaged, and country-years with only null values are dropped.
    """
    inputs = Inputs(spark, data_dir)
    return topics.to_wide(
        _build_topic_table(inputs, "life_expectancy"), inputs.catalog, "life_expectancy"
    )


def population_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot population to one row per country and year, with a column for each age band and gender combination.

    Duplicates are averaged rather than summed, and country-years with only null values are dropped.
    """
    inputs = Inputs(spark, data_dir)
    return topics.to_wide(
        _build_topic_table(inputs, "population"), inputs.catalog, "population"
    )


def merge_topic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the five wide topic tables on year and country, adding suffixes to conflicting column names.

    A country-year is included if it appears in any of the five tables. Education's `expenditure` keeps its name and
    health's becomes `expenditure_health`.
    """
    inputs = Inputs(spark, data_dir)
    catalog = Catalog(
        indicator
        for indicator in inputs.catalog
        if indicator.topic in topics.WIDE_TOPICS
    )
    long_df = _build_shared_long_rows(inputs, catalog)
    return panel.merge_topics(
        {
            topic: topics.topic_table(long_df, catalog, topic)
            for topic in topics.WIDE_TOPICS
        }
    )


def panel_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the panel from the seven topic tables, demonstrating that the split is lossless."""
    inputs = Inputs(spark, data_dir)
    long_df = _build_shared_long_rows(inputs, inputs.catalog)
    tables = {
        topic: topics.topic_table(long_df, inputs.catalog, topic)
        for topic in topics.TOPIC_TAGS
    }
    return panel.from_topics(tables, inputs.catalog, inputs.geography)


def country_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the country-year panel as CSV: all catalogued measures with each country's geography.

    The panel has one row per surveyed country and year with at least one non-null value, and is the input to most
    analyses. Duplicates are averaged. The table's size is logged.
    """
    return export_csv(
        Inputs(spark, data_dir).panel(),
        Outputs(spark, output_dir).path("country_indicators"),
    )


def pivot_discovered_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full extract to one row per country and year, with a column for each indicator code found.

    Use this to explore indicators outside the catalog. Each column holds mean values, with the original indicator
    code as its column comment.
    """
    return panel.pivot_all_indicators(Inputs(spark, data_dir).extract())


def enrich_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each series with the country name and region from the surveys, keeping the source country name.

    Series with no matching country are kept with null geography columns, which makes them easy to find.
    """
    inputs = Inputs(spark, data_dir)
    series_df = inputs.extract().select(
        "country_code", "indicator_code", F.col("country_name").alias("source_name")
    )
    enriched_df = geography.join_geography(series_df, inputs.geography)
    return enriched_df.select(
        "country_code", *GEOGRAPHY_COLUMNS, "indicator_code", "source_name"
    )
