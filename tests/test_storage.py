from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from statlas.errors import MissingColumnError, MissingInputError
from statlas.jobs import handover, indicator_tables, stored_tables, survey_tables
from statlas.operators.selection import last_per_key
from statlas.plans.analyses import STANDARD_ANALYSES
from statlas.sources.versioned import VersionedTable
from statlas.sources.warehouse import Warehouse
from statlas.sources.workspace import shared_folder
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    read_csv_records,
    file_modification_times,
    collect_rows,
    run_sql,
)

TABLE_SCHEMA = "year int, id string, issue int"


def failing_rows(spark):
    return spark.range(4).selectExpr(
        "2015 AS year", "string(id)", "if(id < 3, 1, raise_error('disk full')) AS issue"
    )


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_replace_overwrites_table_atomically(spark, table, tmp_path, partition_by):
    root = str(tmp_path / "it's a 100% folder")
    warehouse = Warehouse(spark, root)
    warehouse.replace(
        "issues", table("year int, other double", (1999, 1.0)), partition_by
    )
    rows = [(2015, "a", 1), (2015, "a", 1), (2016, None, None)]
    warehouse.replace("issues", table(TABLE_SCHEMA, *rows), partition_by)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        warehouse.replace("issues", failing_rows(spark), partition_by)
    assert_rows(spark.sql("SELECT * FROM issues"), rows)

    spark.sql("DROP VIEW issues")
    assert_rows(
        Warehouse(spark, root).sql(
            "SELECT count(*) FROM issues WHERE year = :year", year=2015
        ),
        [(2,)],
    )


@pytest.mark.parametrize("failing_call", [1, 2, 3])
def test_table_stays_queryable_when_any_catalog_call_fails(
    spark, table, tmp_path, monkeypatch, failing_call
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_sql = spark.sql
    statements = []
    warehouse.replace("issues", table(TABLE_SCHEMA, (2015, "old", 1)), "year")

    def flaky_sql(statement):
        statements.append(statement)
        if len(statements) == failing_call:
            raise OSError("lost the catalog")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", flaky_sql)
    with pytest.raises(OSError, match="lost the catalog"):
        warehouse.replace("issues", table(TABLE_SCHEMA, (2016, "new", 2)), "year")
    assert_rows(original_sql("SELECT * FROM issues"), [(2015, "old", 1)])
    assert_rows(warehouse.table("issues"), [(2016, "new", 2)])
    assert len(statements) == failing_call + 3


def test_replace_renames_conflicting_catalog_table(spark, table, tmp_path):
    table(TABLE_SCHEMA, (2015, "foreign", 1)).write.saveAsTable("taken")
    Warehouse(spark, str(tmp_path)).replace(
        "taken", table(TABLE_SCHEMA, (2016, "own", 2))
    )
    (backup_name,) = (
        entry.name for entry in spark.catalog.listTables(pattern="taken_former_*")
    )
    assert (spark.table("taken").first().id, spark.table(backup_name).first().id) == (
        "own",
        "foreign",
    )


def test_warehouse_supports_custom_database(spark, table, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS archive")
    Warehouse(spark, str(tmp_path), "archive").replace(
        "old_issues", table(TABLE_SCHEMA, (2015, "a", 1)), "year"
    )
    assert spark.table("archive.old_issues").count() == 1
    assert not spark.catalog.tableExists("old_issues")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="country_indicators"):
        Warehouse(spark, str(tmp_path)).table("country_indicators")


def test_out_of_order_upserts_rewrite_only_affected_partitions(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))

    def upsert(*rows):
        versioned_table.merge(
            table(TABLE_SCHEMA, *rows),
            lambda df: last_per_key(df, ["year", "id"], ["issue"]),
            "year",
        )

    upsert((2014, "a", 1), (2015, "a", 1), (2015, "b", 5), (2015, "b", 4))
    snapshot_df = versioned_table.read()
    unaffected_files = versioned_table.read({2014}).inputFiles()
    for _ in range(2):
        upsert((2015, "a", 2), (2015, "b", 3), (2016, "a", 1))
    assert_rows(
        versioned_table.read(),
        [(2014, "a", 1), (2015, "a", 2), (2015, "b", 5), (2016, "a", 1)],
    )
    assert_rows(snapshot_df, [(2014, "a", 1), (2015, "a", 1), (2015, "b", 5)])
    assert versioned_table.read({2014}).inputFiles() == unaffected_files
    assert len(versioned_table.superseded_folders()) == 1


def test_replace_partitions_allows_empty_input_but_rejects_rows_outside_target(
    spark, table, tmp_path
):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(table(TABLE_SCHEMA, (2014, "a", 1), (2015, "a", 1)), "year")
    with pytest.raises(ValueError, match="outside the partitions"):
        versioned_table.replace_partitions(table(TABLE_SCHEMA, (2014, "b", 1)), {2015})
    versioned_table.replace_partitions(table(TABLE_SCHEMA), {2015})
    assert_rows(versioned_table.read(), [(2014, "a", 1)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_load_warehouse_preserves_all_values(spark, odd_dir, tmp_path):
    audit_df = stored_tables.load_warehouse(spark, odd_dir, str(tmp_path))
    expected_audit = []
    for name in ("country_indicators", "poverty_surveys"):
        expected = run_sql(odd_dir, name)
        assert_matches_sql(spark.sql(f"SELECT * FROM {name}"), odd_dir, name)
        for ordinal, field in enumerate(expected.schema, 1):
            spark_type = {"int32": "int", "int64": "bigint"}.get(
                str(field.type), str(field.type)
            )
            values = expected[field.name].drop_null().to_pylist()
            total = float(sum(values)) if values and spark_type != "string" else None
            expected_audit.append(
                (
                    name,
                    field.name,
                    ordinal,
                    spark_type,
                    expected.num_rows,
                    len(values),
                    total,
                )
            )
    assert_rows(audit_df, expected_audit)


def test_report_exports_ordered_results_without_modifying_tables(
    spark, odd_dir, tmp_path
):
    report = (
        stored_tables.analysis_report(spark, odd_dir, str(tmp_path))
        .orderBy("place")
        .collect()
    )
    for name in STANDARD_ANALYSES:
        exported_labels = [
            record[0] or None
            for record in read_csv_records(tmp_path / "analyses" / name)
        ]
        assert exported_labels == [row.label for row in report if row.analysis == name]
    assert_rows(
        spark.sql("SELECT * FROM regions"),
        collect_rows(run_sql(odd_dir, "entity_regions")),
    )

    mtimes_before = file_modification_times(tmp_path / "warehouse")
    assert_rows(handover.report(spark, str(tmp_path)), report)
    assert file_modification_times(tmp_path / "warehouse") == mtimes_before


def test_report_error_lists_missing_columns(spark, table, tmp_path):
    Warehouse(spark, str(tmp_path / "warehouse")).replace(
        "country_indicators", table("year int, gdp double")
    )
    with pytest.raises(
        MissingColumnError, match="country_indicators has no column region_name, unemp"
    ):
        handover.report(spark, str(tmp_path))


def test_warehouse_tables_can_be_built_in_stages_from_entity_files(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    survey_tables.split_survey_entities(spark, odd_dir, output_dir)
    with pytest.raises(MissingInputError, match="demography"):
        handover.assemble(spark, output_dir)
    indicator_tables.split_indicator_topics(spark, odd_dir, output_dir)
    totals_df = (
        handover.assemble(spark, output_dir)
        .filter("column_name = 'gdp'")
        .groupBy()
        .sum("row_count", "total")
    )
    gdp = run_sql(odd_dir, "country_indicators")["gdp"]
    assert_rows(totals_df, [(len(gdp), sum(gdp.drop_null().to_pylist()))])
    handover.load(spark, output_dir)
    for name in ("country_indicators", "poverty_surveys"):
        assert_matches_sql(
            Warehouse(spark, str(tmp_path / "warehouse")).table(name), odd_dir, name
        )


def test_handover_load_resolves_columns_by_header_and_requires_only_keys(
    spark, tmp_path
):
    # Both files contain synthetic test data.
    (tmp_path / "country_indicators.csv").write_text(
        "gdp,rank,country_code,year\nNA,7,NA,2015\n2.5,NaN,B,2016\n"
    )
    surveys_path = tmp_path / "poverty_surveys.csv"
    surveys_path.write_text("country_code,survey_year,survey_acronym,survey_coverage\n")
    with pytest.raises(
        MissingColumnError, match="poverty_surveys has no column reporting_level"
    ):
        handover.load(spark, str(tmp_path))

    surveys_path.write_text(
        "country_code,survey_year,survey_acronym,survey_coverage,reporting_level\n"
    )
    handover.load(spark, str(tmp_path), single_line=True)
    loaded_df = spark.table("country_indicators")
    assert (loaded_df.columns[0], loaded_df.dtypes[-1]) == ("year", ("rank", "bigint"))
    assert_rows(
        loaded_df.select("country_code", "gdp", "unemp", "rank"),
        [("NA", None, None, 7), ("B", 2.5, None, None)],
    )
