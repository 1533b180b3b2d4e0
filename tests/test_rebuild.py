import pytest

from statlas.catalog import STANDARD_CATALOG
from statlas.jobs import rebuild
from statlas.jobs.importing import import_csv
from statlas.jobs.support import Inputs
from statlas.jobs.survey_tables import ENTITIES
from statlas.plans import panel, topics
from statlas.plans.analyses import STANDARD_ANALYSES
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    read_csv_records,
    file_modification_times,
    run_sql,
)
from tests.sample_data import write_tables


def tables_from_deliveries(data_dir: str, output_dir) -> str:
    """Write input tables with the same values as the CSV deliveries in `data_dir`, but with extra null cells."""
    surveys = run_sql(data_dir, "read_survey_csv").sort_by(
        [("file_name", "ascending"), ("line_no", "ascending")]
    )
    cells = run_sql(data_dir, "read_indicator_csv").to_pylist()
    return write_tables(
        output_dir,
        raw_surveys=[
            {**row, "row_id": row_id} for row_id, row in enumerate(surveys.to_pylist())
        ],
        raw_indicators=[{**cell, f"y{cell['year']}": cell["value"]} for cell in cells],
    )


def expected_summary(data_dir: str) -> list[tuple]:
    def mean(rows: list[dict], column: str) -> float | None:
        values = [row[column] for row in rows if row[column] is not None]
        return sum(values) / len(values) if values else None

    all_surveys, full_panel = (
        run_sql(data_dir, name).to_pylist()
        for name in ("poverty_surveys", "country_indicators")
    )
    summary = []
    for code in {row["country_code"] for row in all_surveys}:
        surveys, panel_rows = (
            [row for row in rows if row["country_code"] == code]
            for rows in (all_surveys, full_panel)
        )
        non_null_count = sum(
            row[name] is not None
            for row in panel_rows
            for name in STANDARD_CATALOG.measures
        )
        survey_stats = (
            surveys[0]["country_name"],
            surveys[0]["region_name"],
            len(surveys),
            mean(surveys, "gini"),
            mean(surveys, "decile10"),
        )
        summary.append(
            (
                code,
                *survey_stats,
                len(panel_rows),
                non_null_count,
                mean(panel_rows, "gdp"),
            )
        )
    return summary


def test_rebuild_resumes_after_failure_and_skips_completed_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    original_topic_table = topics.topic_table

    def fail_for_health(df, catalog, topic):
        if topic == "health":
            raise OSError("disk full")
        return original_topic_table(df, catalog, topic)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stage health"):
        patch.setattr(topics, "topic_table", fail_for_health)
        rebuild.rebuild_from_csv(spark, odd_dir, str(output_dir))
    mtimes_after_failure = file_modification_times(output_dir / "tables")
    # Simulate the corrupt file that an interrupted write leaves behind.
    (output_dir / "tables" / "health").mkdir()
    (output_dir / "tables" / "health" / "part-00000.parquet").write_text("half written")

    summary_df = rebuild.rebuild_from_csv(spark, odd_dir, str(output_dir))
    assert (
        mtimes_after_failure.items()
        <= file_modification_times(output_dir / "tables").items()
    )
    reference_dir = tables_from_deliveries(odd_dir, tmp_path / "equivalent")
    assert_rows(summary_df, expected_summary(reference_dir))
    for name in ("country_indicators", "poverty_surveys"):
        assert_matches_sql(spark.table(name), reference_dir, name)
    for prefix, names in {"entity": ENTITIES, "topic": topics.WIDE_TOPICS}.items():
        for name in names:
            assert_matches_sql(
                spark.read.parquet(str(output_dir / "tables" / name)),
                reference_dir,
                f"{prefix}_{name}",
            )
    countries = set(
        run_sql(reference_dir, "country_geography")["country_code"].to_pylist()
    )
    cells = [
        cell
        for cell in run_sql(odd_dir, "read_indicator_csv").to_pylist()
        if cell["country_code"] in countries
    ]
    for name, layout in topics.LONG_TOPICS.items():
        codes = STANDARD_CATALOG.topic(name).codes
        expected = [
            (cell["year"], cell["country_code"], cell["value"])
            for cell in cells
            if cell["indicator_code"] in codes
        ]
        assert_rows(
            spark.read.parquet(str(output_dir / "tables" / name)).drop(
                *layout.dimensions
            ),
            expected,
        )
    for name in STANDARD_ANALYSES:
        assert (
            len(read_csv_records(output_dir / "analyses" / name))
            == run_sql(reference_dir, name).num_rows
        )

    mtimes_after_resume = file_modification_times(output_dir)
    monkeypatch.delattr(panel, "from_topics")
    assert_rows(
        rebuild.rebuild_from_csv(spark, odd_dir, str(output_dir)),
        expected_summary(reference_dir),
    )
    assert file_modification_times(output_dir) == mtimes_after_resume


def test_import_csv_produces_valid_input_tables(spark, odd_dir, tmp_path):
    source_paths = [
        f"{odd_dir}/{name}_csv_lines.parquet" for name in ("survey", "indicator")
    ]
    import_dir = str(tmp_path / "imported")
    reference_dir = tables_from_deliveries(odd_dir, tmp_path / "equivalent")
    import_csv(spark, *source_paths, import_dir)
    assert_matches_sql(
        Inputs(spark, import_dir).panel(), reference_dir, "country_indicators"
    )
    assert_matches_sql(
        Inputs(spark, import_dir).poverty_surveys(), reference_dir, "poverty_surveys"
    )
