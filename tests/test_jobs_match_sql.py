"""Check that each job matches its reference SQL on regular and dirty tables, and handles empty input."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from statlas.jobs import corrections, csv_deliveries, rebuild, stored_tables, streams
from statlas.jobs.registry import JOBS
from statlas.jobs.sql import has_sql
from tests import sample_data
from tests.comparison import assert_matches_sql

# Jobs that share the session's table names or streaming settings must run serially.
SHARED_RESOURCE = {
    corrections.__name__: "table names",
    csv_deliveries.__name__: "delivery names",
    rebuild.__name__: "table names",
    stored_tables.__name__: "table names",
    streams.__name__: "streaming settings",
}

# Jobs that report on columns, pairs or regression terms return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "split_survey_entities": 29,
    "split_indicator_topics": 45,
    "load_warehouse": 69,
    "analysis_report": 6,
    "wide_table_shapes": 2,
    "regional_snapshot_profile": 6,
    "profile_surveys": 30,
    "profile_panel_approx": 39,
    "indicator_correlations": 561,
    "life_expectancy_regression": 5,
}


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir, small_dir, tmp_path_factory):
    """Run the selected checks concurrently and yield their futures. Each job uses only one core on tables this small."""
    data_dirs = {
        "odd": odd_dir,
        "small": small_dir,
        "empty": sample_data.write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_job(name: str, tables: str) -> None:
        result_df = JOBS[name](spark, data_dirs[tables])
        if tables == "empty":
            assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        else:
            assert_matches_sql(result_df, data_dirs[tables], name)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pools = {
        resource: ThreadPoolExecutor(1) for resource in SHARED_RESOURCE.values()
    } | {None: ThreadPoolExecutor(3)}

    def submit_check(name: str, tables: str) -> Future:
        return pools[SHARED_RESOURCE.get(JOBS[name].__module__)].submit(
            check_job, name, tables
        )

    yield {
        (case["name"], case["tables"]): submit_check(**case) for case in selected_cases
    }
    for pool in pools.values():
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "small"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(checks, name, tables):
    checks[name, tables].result()
