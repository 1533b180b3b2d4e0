import pytest

from statlas.jobs import corrections
from statlas.sources.versioned import VersionedTable
from tests.comparison import assert_rows
from tests.sample_data import CODES, make_surveys, make_revision, series, write_tables

SURVEYS = make_surveys(
    {"country_code": "A", "country_name": "Alpha"},
    {"country_code": "B", "country_name": "Beta"},
)
EXTRACT = [
    series("A", "gdp", y2010=1.0, y2011=2.0, y2012=3.0),
    series("A", "unemp", y2011=9.0),
]
FEED = [
    make_revision(1, "A", "gdp", 2011, 20.0, day=5),
    make_revision(2, "A", "gdp", 2011, 21.0, day=4),
    make_revision(3, "A", "gdp", 2012, 30.0, day=5, withdrawn=True),
    make_revision(4, "B", "gdp", 2030, 40.0),
    make_revision(5, "Z", "gdp", 2010, 0.0),
    make_revision(6, "A", "unheard of", 2010, 0.0),
    make_revision(7, "A", "gdp", None, 0.0),
]
LATE_REVISIONS = [
    FEED[0],
    make_revision(8, "A", "gdp", 2011, 22.0, day=1),
    make_revision(9, "A", "gdp", 2012, 33.0, day=1),
]


def inputs(data_dir, revisions) -> str:
    return write_tables(
        data_dir,
        raw_surveys=SURVEYS,
        raw_indicators=EXTRACT,
        indicator_revisions=revisions,
    )


def test_upsert_ignores_late_arriving_older_revisions(spark, tmp_path):
    gdp_code = CODES["gdp"]
    output_dir = tmp_path / "out"
    expected = [
        ("A", gdp_code, 2010, 1.0, None),
        ("A", gdp_code, 2011, 20.0, 1),
        ("A", CODES["unemp"], 2011, 9.0, None),
        ("B", gdp_code, 2030, 40.0, 4),
    ]
    assert_rows(
        corrections.upsert_observations(
            spark, inputs(tmp_path / "first", FEED), str(output_dir)
        ),
        expected,
    )
    rejected_df = spark.read.parquet(str(output_dir / "unusable_revisions")).select(
        "revision_id", "reason"
    )
    assert_rows(
        rejected_df,
        [(5, "unknown_country"), (6, "unknown_indicator"), (7, "missing_year")],
    )

    assert_rows(
        corrections.upsert_observations(
            spark, inputs(tmp_path / "second", LATE_REVISIONS), str(output_dir)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "feeds", [(FEED, LATE_REVISIONS[1:]), (LATE_REVISIONS[1:], FEED)]
)
def test_panel_matches_observations_regardless_of_feed_order(
    spark, tmp_path, caplog, feeds
):
    for index, feed in enumerate(feeds):
        assert "other extracts" not in caplog.text
        panel_df = corrections.refresh_panel(
            spark, inputs(tmp_path / str(index), feed), str(tmp_path / "out")
        )
    observations = corrections.upsert_observations(
        spark, inputs(tmp_path / "all", FEED + LATE_REVISIONS)
    ).collect()
    cells = [
        (row.country_code, code, row.year, row[name])
        for row in panel_df.collect()
        for name, code in CODES.items()
    ]
    assert_rows(
        [cell for cell in cells if cell[-1] is not None],
        [row[:4] for row in observations],
    )
    assert "other extracts" in caplog.text


def test_failed_refresh_leaves_panel_readable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    data_dir = inputs(tmp_path / "in", FEED)
    output_dir = tmp_path / "out"
    original_commit = VersionedTable._commit
    columns = ("year", "country_name", "gdp", "unemp")

    def fail_on_second_version(table, manifest):
        if manifest.version == 2:
            raise OSError("lost the cluster")
        original_commit(table, manifest)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(VersionedTable, "_commit", fail_on_second_version)
        corrections.refresh_panel(spark, data_dir, str(output_dir))
    initial_rows = [
        (2010, "Alpha", 1.0, None),
        (2011, "Alpha", 2.0, 9.0),
        (2012, "Alpha", 3.0, None),
    ]
    assert_rows(spark.table("country_indicators").select(*columns), initial_rows)

    panel_table = VersionedTable(
        spark, str(output_dir / "warehouse" / "country_indicators")
    )
    unaffected_files = panel_table.read({2010}).inputFiles()
    for _ in range(2):
        panel_df = corrections.refresh_panel(spark, data_dir, str(output_dir))
        assert_rows(
            panel_df.select(*columns),
            [initial_rows[0], (2011, "Alpha", 20.0, 9.0), (2030, "Beta", 40.0, None)],
        )
    assert panel_table.read({2010}).inputFiles() == unaffected_files
