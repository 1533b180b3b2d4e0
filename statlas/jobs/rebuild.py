"""Resumable end-to-end pipeline from raw CSV to warehouse tables and analyses.

Each stage writes its output and then a completion marker. A rerun with the same output directory skips completed
stages and reruns the rest, regardless of any partial output. Markers are scoped to a fingerprint of the inputs,
so new input data triggers a full rebuild instead of mixing with earlier results.
"""

import hashlib
import logging
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.catalog import STANDARD_CATALOG, Catalog
from statlas.jobs.handover import deliver_analysis, build_wide_tables
from statlas.jobs.support import Inputs, Outputs, run_concurrently
from statlas.operators.screening import ValidationResult
from statlas.plans import geography, indicators, ingest, surveys, topics
from statlas.plans.analyses import STANDARD_ANALYSES
from statlas.plans.ingest import LINE_ORDER
from statlas.schema import PANEL_TABLE, SURVEY_TABLE
from statlas.sources import filesystem
from statlas.sources.csv_lines import resolve_delivery_path, read_lines
from statlas.sources.tables import repartition_if_small
from statlas.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class _StageRunner:
    """Runs each named stage once for the current input fingerprint."""

    def __init__(self, outputs: Outputs, fingerprint: str):
        self.spark = outputs.spark
        self.outputs = outputs
        run_ids = filesystem.list_names(self.spark, outputs.path("progress"))
        if not run_ids or not run_ids[-1].endswith(fingerprint):
            run_ids.append(f"{len(run_ids) + 1:06d}-{fingerprint}")
            filesystem.create_text_atomically(
                self.spark, outputs.path("progress", run_ids[-1], "started"), ""
            )
        self._markers = outputs.path("progress", run_ids[-1])

    def run(self, name: str, action: Callable[[], object]) -> None:
        marker_path = filesystem.join(self._markers, f"{name}.done")
        if filesystem.exists(self.spark, marker_path):
            logger.info("stage %s is already finished", name)
            return
        try:
            action()
        except Exception as error:
            error.add_note(
                f"The rebuild stopped in stage {name}; run it again to resume there."
            )
            raise
        filesystem.create_text_atomically(self.spark, marker_path, "")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that writes one Parquet table, then read the table back."""
        path = self.outputs.path("tables", name)
        self.run(name, lambda: build().write.parquet(path, mode="overwrite"))
        return self.spark.read.parquet(path)


def _compute_fingerprint(spark: SparkSession, paths: list[str], settings: list) -> str:
    """Return a hash that changes when a setting changes or an input file is added, removed or rewritten."""
    digests = [filesystem.listing_digest(spark, path) for path in paths]
    return hashlib.sha256(repr([digests, settings]).encode()).hexdigest()[:16]


def _quarantine_rejected_rows(
    runner: _StageRunner, name: str, parse: Callable[[], ValidationResult]
) -> None:
    if rejected_count := runner.table(name, lambda: parse().rejected).count():
        logger.warning(
            "%d unreadable lines are set aside in the table %s", rejected_count, name
        )


def _build_survey_entities(
    runner: _StageRunner, survey_csv: str, by_header: bool, multi_line: bool
) -> dict[str, DataFrame]:
    parse = cache(
        lambda: ingest.parse_surveys(
            repartition_if_small(read_lines(runner.spark, survey_csv, multi_line)),
            by_header,
        )
    )
    _quarantine_rejected_rows(runner, "rejected_surveys", parse)
    cleaned_df = runner.table("surveys_clean", lambda: surveys.clean(parse().accepted))
    builders = {
        "regions": lambda: geography.regions(cleaned_df, LINE_ORDER),
        "countries": lambda: geography.countries(cleaned_df, LINE_ORDER),
        "surveys": lambda: surveys.survey_entity(cleaned_df),
        "deciles": lambda: surveys.decile_entity(cleaned_df, LINE_ORDER),
    }
    return run_concurrently(
        runner.spark, lambda name: runner.table(name, builders[name]), builders
    )


def _build_long_indicators(
    runner: _StageRunner, indicator_csv: str, catalog: Catalog, multi_line: bool
) -> DataFrame:
    parse = cache(
        lambda: ingest.parse_indicators(
            repartition_if_small(read_lines(runner.spark, indicator_csv, multi_line))
        )
    )
    _quarantine_rejected_rows(runner, "rejected_indicators", parse)
    return runner.table(
        "indicators_long",
        lambda: indicators.filter_by_catalog(parse().accepted, catalog).drop(
            *LINE_ORDER
        ),
    )


def _build_topic_entities(
    runner: _StageRunner, long_df: DataFrame, countries: DataFrame, catalog: Catalog
) -> dict[str, DataFrame]:
    in_scope_df = runner.table(
        "indicators_in_scope",
        lambda: indicators.filter_surveyed_countries(long_df, countries),
    )

    def build_topic(topic: str) -> DataFrame:
        return runner.table(
            topic, lambda: topics.topic_table(in_scope_df, catalog, topic)
        )

    return run_concurrently(runner.spark, build_topic, topics.TOPIC_TAGS)


def _load_named_tables(
    runner: _StageRunner, entities: dict[str, DataFrame], catalog: Catalog
) -> None:
    get_tables = cache(lambda: entities | build_wide_tables(entities, catalog))

    def load_table(name: str) -> None:
        runner.run(
            f"load_{name}", lambda: runner.outputs.store(name, get_tables()[name])
        )
        # A table written by an earlier session is not yet registered in this one.
        runner.outputs.warehouse.register(name)

    run_concurrently(runner.spark, load_table, [PANEL_TABLE, SURVEY_TABLE, "regions"])


def rebuild(
    spark: SparkSession,
    survey_csv: str,
    indicator_csv: str,
    output_dir: str,
    catalog: Catalog = STANDARD_CATALOG,
    by_header: bool = False,
    multi_line: bool = False,
) -> Warehouse:
    """Run or resume the build of all tables and analyses from the two inputs, and return the warehouse.

    Each input is a CSV file, a directory of CSV files or a Parquet table of raw CSV lines. See
    `ingest.parse_surveys` for `by_header` and `read_lines` for `multi_line`. Under `output_dir`, `tables` contains
    the cleaned inputs, the rejected lines and the eleven entity tables, `warehouse` the registered tables, and
    `analyses` the five results as CSV.
    """
    outputs = Outputs(spark, output_dir)
    runner = _StageRunner(
        outputs,
        _compute_fingerprint(
            spark, [survey_csv, indicator_csv], [*catalog, by_header, multi_line]
        ),
    )
    branches = {
        "surveys": lambda: _build_survey_entities(
            runner, survey_csv, by_header, multi_line
        ),
        "indicators": lambda: _build_long_indicators(
            runner, indicator_csv, catalog, multi_line
        ),
    }
    entities, long_df = run_concurrently(
        spark, lambda name: branches[name](), branches
    ).values()
    entities |= _build_topic_entities(runner, long_df, entities["countries"], catalog)
    _load_named_tables(runner, entities, catalog)
    run_concurrently(
        spark,
        lambda name: runner.run(name, partial(deliver_analysis, outputs, name)),
        STANDARD_ANALYSES,
    )
    return outputs.warehouse


def country_summary(warehouse: Warehouse, catalog: Catalog) -> DataFrame:
    """Summarise the survey and panel tables per surveyed country, for validating a rebuild."""
    survey_stats_df = (
        warehouse.storage(SURVEY_TABLE)
        .read()
        .groupBy("country_code", "country_name", "region_name")
        .agg(
            F.count("*").alias("survey_rows"),
            F.avg("gini").alias("average_gini"),
            F.avg("decile10").alias("average_decile10"),
        )
    )
    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in catalog.measures)
    )
    panel_stats_df = (
        warehouse.storage(PANEL_TABLE)
        .read()
        .groupBy("country_code")
        .agg(
            F.count("*").alias("panel_rows"),
            F.sum(non_null_count).alias("panel_values"),
            F.avg("gdp").alias("average_gdp"),
        )
    )
    return survey_stats_df.join(panel_stats_df, "country_code", "left").fillna(
        0, ["panel_rows", "panel_values"]
    )


def rebuild_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables and analyses from the CSV inputs, resuming any interrupted run, and summarise by country.

    See `rebuild` for the outputs. The summary contains counts and averages from the survey and panel tables for each
    country code.
    """
    catalog = Inputs(spark, data_dir).catalog
    survey_csv, indicator_csv = (
        resolve_delivery_path(spark, data_dir, name)
        for name in ("survey_csv", "indicator_csv")
    )
    warehouse = rebuild(
        spark, survey_csv, indicator_csv, Outputs(spark, output_dir).root, catalog
    )
    return country_summary(warehouse, catalog)
