"""The streaming jobs lose and double nothing when they are stopped and resumed."""

import shutil
from collections import Counter
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from statlas.catalog import STANDARD_CATALOG
from statlas.jobs import streams
from statlas.jobs.support import Inputs
from statlas.schema import ESTIMATE_KEY
from statlas.streaming import extracts, feeds
from statlas.streaming.state import sum_by_key
from statlas.streaming.table import StreamTable
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.sample_data import make_surveys, series, write_tables


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_regional_trend,
        streams.stream_survey_upsert,
        streams.stream_latest_revisions,
        streams.stream_revision_activity,
    ],
)
def test_a_batch_that_was_stored_but_not_acknowledged_is_harmless(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    update = StreamTable.update

    def stop_after_second_batch(table, rows, batch_id):
        update(table, rows, batch_id)
        if batch_id == 1:
            raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(StreamTable, "update", stop_after_second_batch)
        job(spark, odd_dir, str(tmp_path), batches=4)
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path), batches=2), odd_dir, job.__name__
    )
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3

    if job is streams.stream_survey_upsert:
        identities = run_sql(odd_dir, "surveys_clean").select(ESTIMATE_KEY)
        set_aside = spark.read.parquet(str(tmp_path / "current_estimates" / "rejected"))
        assert (
            set_aside.count() == identities.num_rows - identities.drop_null().num_rows
        )


def test_extracts_that_arrive_between_runs_are_appended_once(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    landing = tmp_path / "landing"
    output = str(tmp_path / "observations")
    landing.mkdir()
    for number, part in enumerate(
        pq.read_table(f"{odd_dir}/raw_indicators.parquet").to_batches(400)
    ):
        pq.write_table(
            pa.Table.from_batches([part]), landing / f"extract-{number}.parquet"
        )
        feed = feeds.read_parquet_stream(spark, landing, inputs.raw_indicators.schema)
        feeds.run_available_now(
            spark,
            extracts.append_observations(
                feed, STANDARD_CATALOG, inputs.surveys, output
            ),
            tmp_path / "checkpoint",
        )
        if number == 1:
            # Without its commit record, the batch looks as if the run had stopped just after writing it.
            for record in (tmp_path / "checkpoint" / "commits").glob("*1*"):
                record.unlink()
    assert_matches_sql(spark.read.parquet(output), odd_dir, "stream_indicator_ingest")


def test_a_table_of_many_files_is_streamed_where_it_lies(spark, odd_dir, tmp_path):
    Inputs(spark, odd_dir).table("raw_surveys").repartition(4).write.parquet(
        str(tmp_path / "raw_surveys.parquet")
    )
    result = streams.stream_survey_upsert(
        spark, str(tmp_path), str(tmp_path / "out"), batches=2
    )
    assert_matches_sql(result, odd_dir, "stream_survey_upsert")
    assert not list(tmp_path.rglob("landing"))


def test_files_added_to_a_small_table_are_ingested_by_the_next_run(
    spark, odd_dir, tmp_path
):
    for name in ("raw_surveys", "indicator_catalog"):
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path)
    extract = pq.read_table(f"{odd_dir}/raw_indicators.parquet")
    folder = tmp_path / "raw_indicators.parquet"
    folder.mkdir()
    for name, rows in {
        "first delivery.parquet": extract[:300],
        "é+%20.parquet": extract[300:],
    }.items():
        pq.write_table(rows, folder / name)
        result = streams.stream_indicator_ingest(
            spark, str(tmp_path), str(tmp_path / "out"), batches=2
        )
    assert_matches_sql(result, odd_dir, "stream_indicator_ingest")
    assert not list(tmp_path.rglob("landing"))


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_regional_means_and_their_state_do_not_depend_on_the_batches(
    spark, tmp_path, batches
):
    infinity = float("inf")
    extract = [
        series("A", "gdp", y2015=1e18, y2016=infinity),
        series("B", "gdp", y2015=5.0, y2016=5.0),
        series("A", "gdp", y2015=-1e18, y2016=1.0),
        series("unsurveyed", "gdp", y2015=9.0),
    ]
    surveys = make_surveys({"country_code": "A"}, {"country_code": "B"})
    data_dir = write_tables(tmp_path, raw_surveys=surveys, raw_indicators=extract)
    job_dir = tmp_path / "regional_trend"
    result = streams.stream_regional_trend(spark, data_dir, str(tmp_path), batches)
    assert_rows(result.drop("region_name"), [(2015, 2.5, None), (2016, infinity, None)])
    assert (
        extracts.country_sums_table(spark, str(job_dir / "country_sums"))
        .compacted.read()
        .count()
        == 4
    )
    assert len(list(job_dir.glob("checkpoint/commits/[0-9]*"))) == batches
    assert not (job_dir / "checkpoint" / "state").exists()
    assert (job_dir / "landing").exists() == (batches > 1)


def test_a_table_is_current_after_every_batch_whether_compacted_or_not(
    spark, table, tmp_path
):
    counts = StreamTable(
        spark,
        str(tmp_path),
        lambda rows: sum_by_key(rows, ["year"]),
        "year",
        compact_every=2,
    )
    batches = [[2014, 2015], [2015], [], [], [2015, 2016, 2016]]
    for batch_id, years in enumerate(batches):
        for _ in range(2):
            counts.update(
                table("year int, n bigint", *((year, 1) for year in years)), batch_id
            )
        assert_rows(counts.read(), Counter(chain(*batches[: batch_id + 1])).items())
        assert counts.compacted.version() == (batch_id + 1) // 2
    with pytest.raises(ValueError, match="expects batch 5, not 0"):
        counts.update(table("year int, n bigint"), 0)
