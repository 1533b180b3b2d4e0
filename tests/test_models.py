"""Validate the models against brute-force NumPy references and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statlas.jobs import modelling
from statlas.jobs.support import Inputs
from statlas.models import imputation, nowcast, regression
from statlas.models.development import PROFILE_MEASURES
from statlas.operators import clustering, neighbours
from statlas.operators.clustering import k_means
from statlas.operators.correlation import correlation_table
from statlas.operators.neighbours import nearest_neighbours, partition_space
from statlas.plans import indicators
from statlas.schema import OBSERVATION_KEY
from tests.comparison import assert_rows, read_csv_records, collect_rows, run_sql

parametrize_data_dir = pytest.mark.parametrize(
    "data_dir", ["odd_dir", "medium_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def point_table(table):
    def build(points: np.ndarray):
        features = [f"x{axis}" for axis in range(points.shape[1])]
        rows = [(f"{index:05d}", *point) for index, point in enumerate(points.tolist())]
        return (
            table(
                "id string, " + ", ".join(f"{name} double" for name in features), *rows
            ),
            features,
        )

    return build


def standardize(values):
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0, ddof=0), np.inf
    )


def load_country_profiles(data_dir: str) -> pd.DataFrame:
    panel = run_sql(data_dir, "country_indicators").to_pandas().query("year == 2015")
    return standardize(
        panel.set_index("country_code").sort_index()[list(PROFILE_MEASURES)].dropna()
    )


def brute_force_neighbours(ids: list[str], points: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest_indices = [
            j for j in np.argsort(distances, kind="stable")[: k + 1] if j != i
        ][:k]
        rows += [
            (ids[i], rank, ids[j], float(distances[j]))
            for rank, j in enumerate(nearest_indices, 1)
        ]
    return rows


def assert_good_clustering(points: np.ndarray, result: pd.DataFrame) -> None:
    labels = result["cluster_id"].to_numpy()
    assert set(labels) == set(range(min(5, len(np.unique(points, axis=0)))))

    def squared_distances(assignments: np.ndarray) -> np.ndarray:
        centroids = [
            points[assignments == label].mean(axis=0)
            for label in np.unique(assignments)
        ]
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def reference_cost(seed: int) -> float:
        initial_centroids = points[np.random.default_rng(seed).choice(len(points), 5)]
        assignments = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(25):
            assignments = squared_distances(assignments).argmin(axis=1)
        return squared_distances(assignments).min(axis=1).sum()

    distances = squared_distances(labels)
    assert result["squared_distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        result["squared_distance"].sum()
        <= 1.05 * min(map(reference_cost, range(40))) + 1e-9
    )


@pytest.mark.parametrize("shape", ["cloud", "lattice", "copies", "three points"])
def test_nearest_neighbours_match_brute_force(point_table, shape):
    rng = np.random.default_rng(0)
    points = {
        "cloud": rng.standard_t(2, (2500, 5)),
        "lattice": rng.integers(0, 7, (900, 3)).astype(float),
        "copies": np.vstack([np.zeros((400, 2)), rng.normal(size=(800, 2))]),
        "three points": rng.normal(size=(3, 2)),
    }[shape]
    df, features = point_table(points)
    expected = brute_force_neighbours(
        [f"{index:05d}" for index in range(len(points))], points, 5
    )
    assert_rows(nearest_neighbours(df, "id", features, 5, sites_per_cell=100), expected)


def test_oversized_cells_are_split_recursively_from_small_samples(
    point_table, monkeypatch
):
    monkeypatch.setattr(neighbours, "SAMPLE_PER_TREE", 24)
    monkeypatch.setattr(neighbours, "TREE_DEPTH", 2)
    points = np.random.default_rng(0).standard_t(2, (1200, 3))
    df, features = point_table(points)
    partitioned_df, levels = partition_space(df, features, 60)
    cell_sizes = [size for _, size in partitioned_df.groupBy("cell").count().collect()]
    assert len(levels) > 2 and max(cell_sizes) <= 60 and sum(cell_sizes) == len(points)
    expected = brute_force_neighbours(
        [f"{index:05d}" for index in range(len(points))], points, 5
    )
    assert_rows(nearest_neighbours(df, "id", features, 5, sites_per_cell=60), expected)


@parametrize_data_dir
def test_similar_countries_match_brute_force(spark, data_dir):
    profiles = load_country_profiles(data_dir)
    assert_rows(
        modelling.similar_countries(spark, data_dir),
        brute_force_neighbours(list(profiles.index), profiles.to_numpy(), 5),
    )


@pytest.mark.parametrize(
    "shape", ["cloud", "far outliers", "rare profiles", "two profiles"]
)
def test_k_means_has_low_cost_and_is_independent_of_partitioning(point_table, shape):
    rng = np.random.default_rng(0)
    points = standardize(
        {
            "cloud": rng.normal(size=(3000, 3)),
            "far outliers": np.vstack(
                [rng.normal(size=(3000, 3)), 500 * np.eye(3)[:2]]
            ),
            "rare profiles": np.vstack(
                [np.zeros((1500, 3)), np.ones((1500, 3)), 0.01 * np.eye(3)]
            ),
            "two profiles": np.repeat([[0.0, 1.0], [2.0, 1.0]], 4, axis=0),
        }[shape]
    )
    df, features = point_table(points)
    result_df, rerun_df = (
        k_means(df.repartition(n), "id", features, 5, len(points)).orderBy("id")
        for n in (1, 7)
    )
    assert_good_clustering(points, result_df.toPandas())
    assert_rows(rerun_df, collect_rows(result_df))


@pytest.mark.parametrize(("seed", "partitions"), [(0, 1), (1, 3), (2, 8)])
def test_k_means_recovers_small_cluster_among_large_ones(point_table, seed, partitions):
    rng = np.random.default_rng(seed)
    labels = np.repeat(range(5), [2500] * 4 + [10])
    centroids = rng.normal(50, 10, (4, 5))
    points = standardize(
        rng.normal(np.vstack([centroids, centroids.mean(axis=0)])[labels], 0.1)
    )
    true_cost = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in range(5)
    )
    df, features = point_table(points)
    result_df = k_means(df.repartition(partitions), "id", features, 5, len(points))
    assert result_df.agg(F.sum("squared_distance")).first()[0] <= 1.001 * true_cost


def test_k_means_raises_on_non_convergence(point_table, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    df, features = point_table(np.random.default_rng(0).normal(size=(2000, 3)))
    with pytest.raises(ArithmeticError, match="did not settle"):
        k_means(df, "id", features, 5, 2000)


@parametrize_data_dir
def test_countries_are_clustered_by_profile(spark, data_dir):
    result = (
        modelling.cluster_countries(spark, data_dir).orderBy("country_code").toPandas()
    )
    assert_good_clustering(load_country_profiles(data_dir).to_numpy(), result)


@parametrize_data_dir
def test_development_index_matches_first_principal_component(spark, data_dir):
    profiles = load_country_profiles(data_dir)
    weights = np.linalg.svd(profiles, full_matrices=False).Vh[0]
    scores = (
        profiles
        @ weights
        * np.sign(weights[PROFILE_MEASURES.index("life_expectancy_female")])
    )
    assert_rows(
        modelling.development_index(spark, data_dir).drop("region_name"), scores.items()
    )


def test_pairwise_correlation_ignores_outliers_in_incomplete_pairs(table, settings):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(500, 2)) @ [[1, 0.5], [0, 1]] + [1e6, 0]
    rows = [(a, b, 0.1, None) for a, b in values.tolist()] + [
        (1e18, None, None, None),
        (None, None, 7.0, 1.0),
    ]
    df = table("a double, b double, c double, d double", *rows).repartition(3)
    expected = [
        ("A", "B", 500, float(np.corrcoef(values.T)[0, 1])),
        ("A", "C", 500, None),
        ("B", "C", 500, None),
    ]
    expected += [("A", "D", 0, None), ("B", "D", 0, None), ("C", "D", 1, None)]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_rows(correlation_table(df, dict(zip("abcd", "ABCD"))), expected)


@parametrize_data_dir
def test_regression_matches_numpy_least_squares(spark, data_dir):
    panel = run_sql(data_dir, "country_indicators").to_pandas()
    income = run_sql(data_dir, "gdp_per_capita").to_pandas().query("gdp_per_capita > 0")
    terms = [
        "intercept",
        "log_gdp_per_capita",
        "expenditure_health",
        "physicians",
        "sec_enrol",
    ]
    pdf = panel.merge(income, on=["year", "country_code"])
    pdf = pdf.assign(intercept=1.0, log_gdp_per_capita=np.log(pdf["gdp_per_capita"]))
    pdf = pdf[[*terms, "life_expectancy_female"]].dropna()
    target = pdf.pop("life_expectancy_female")
    coefficients, (rss,), *_ = np.linalg.lstsq(pdf, target)
    r_squared = float(1 - rss / len(pdf) / target.var(ddof=0))
    expected = [
        (term, value, len(pdf), r_squared)
        for term, value in zip(terms, coefficients.tolist())
    ]
    assert_rows(modelling.life_expectancy_regression(spark, data_dir), expected)


def test_degenerate_regressions_return_null(table):
    df = table(
        "x double, twice double, flat double, y double",
        *((x, 2 * x + 1, 0.1, x * x) for x in (0.1, 0.7, 2.0, 5.0)),
    )
    for predictors in (["x", "twice"], ["x", "flat"]):
        assert {
            row[1:] for row in regression.least_squares(df, "y", predictors).collect()
        } == {(None, 4, None)}
    assert_rows(
        regression.least_squares(df, "flat", ["x"]),
        [("intercept", 0.1, 4, None), ("x", 0.0, 4, None)],
    )


def reference_fixed_effects(
    panel: pd.DataFrame, target: str, predictor: str
) -> list[tuple]:
    slopes = []
    for name, region in panel.dropna(subset=[target, predictor]).groupby(
        "region_name", dropna=False
    ):
        dummies = np.hstack(
            [
                pd.get_dummies(region[key], dtype=float)
                for key in ("country_code", "year")
            ]
        )
        values = region[[predictor, target]].to_numpy()
        x, y = (values - dummies @ np.linalg.lstsq(dummies, values, rcond=1e-10)[0]).T
        slope = float(x @ y / (x @ x)) if x @ x / len(x) >= 1e-10 else None
        slopes.append(
            (
                None if pd.isna(name) else name,
                len(region),
                region["country_code"].nunique(),
                slope,
            )
        )
    return slopes


@parametrize_data_dir
def test_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    panel = run_sql(data_dir, "country_indicators").to_pandas()
    expected = reference_fixed_effects(
        panel, "life_expectancy_female", "expenditure_health"
    )
    assert_rows(modelling.health_spend_fixed_effects(spark, data_dir), expected)


def test_fixed_effects_on_chained_disconnected_and_unidentified_panels(table):
    noise = iter(np.random.default_rng(0).normal(size=1000).tolist())
    year_ranges = {
        "chain": [range(start, start + 3) for start in range(20)],
        "islands": [range(3), range(3), range(10, 14), range(10, 14), range(20, 21)],
        "alone": [range(22)],
    }
    rows = [
        (region, f"{region}{n}", year, next(noise), next(noise))
        for region in year_ranges
        for n, years in enumerate(year_ranges[region])
        for year in years
    ]
    rows += [
        ("explained", f"e{n}", year, 1e5 * n + 1e4 / (year + 1), next(noise))
        for n in range(3)
        for year in range(n, 9)
    ]
    panel_df = table(
        "region_name string, country_code string, year int, spend double, life double",
        *rows,
    )
    expected = reference_fixed_effects(panel_df.toPandas(), "life", "spend")
    assert [slope is None for *_, slope in expected] == [True, False, True, False]
    assert_rows(
        regression.two_way_fixed_effects(panel_df, "life", "spend", range(25)), expected
    )


@parametrize_data_dir
def test_income_mobility_matches_empirical_markov_chain(spark, data_dir):
    income = (
        run_sql(data_dir, "gdp_per_capita").to_pandas().dropna(subset="gdp_per_capita")
    )
    classes = dict(
        zip(
            zip(income["country_code"], income["year"]),
            np.digitize(income["gdp_per_capita"], [1000, 4000, 13000]),
        )
    )
    transition_counts = np.zeros((4, 4))
    for (country, year), from_class in classes.items():
        if (country, year + 1) in classes:
            transition_counts[from_class, classes[country, year + 1]] += 1
    probs = np.array(
        [
            row / row.sum() if row.any() else default
            for row, default in zip(transition_counts, np.eye(4))
        ]
    )
    expected = []
    for name, region in income.query("year == 2015").groupby(
        "region_name", dropna=False
    ):
        shares = np.bincount(
            [classes[country, 2015] for country in region["country_code"]], minlength=4
        ) / len(region)
        for step in range(26):
            expected += [
                (None if pd.isna(name) else name, step, n, share)
                for n, share in enumerate(shares.tolist(), 1)
            ]
            shares = shares @ probs
    assert_rows(modelling.income_mobility(spark, data_dir), expected)


@parametrize_data_dir
def test_nowcast_returns_split_label_and_prediction_for_every_panel_row(
    spark, data_dir
):
    actual = modelling.poverty_nowcast(spark, data_dir).collect()
    national_surveys = (
        run_sql(data_dir, "surveys_clean")
        .to_pandas()
        .query("reporting_level == 'national' and poverty_line == 2.25")
    )
    labels = (
        national_surveys.groupby(["survey_year", "country_code"])["headcount"]
        .mean()
        .dropna()
        .to_dict()
    )
    keys = collect_rows(
        run_sql(data_dir, "country_indicators").select(["year", "country_code"])
    )
    splits = {key: "train" if key[0] % 5 else "test" for key in labels}
    assert_rows(
        [row[:4] for row in actual],
        [(*key, splits.get(key, "unlabelled"), labels.get(key)) for key in keys],
    )
    assert all(0 <= row.predicted_headcount <= 1 for row in actual)


def test_nowcast_beats_constant_baseline_without_label_leakage(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    panel_df = spark.createDataFrame(run_sql(medium_dir, "country_indicators"))
    predictions_df = nowcast.predict(panel_df, inputs.surveys)
    metrics = nowcast.held_out_error(predictions_df).first()
    assert (
        metrics.test_rows >= 100 and metrics.model_error <= 0.5 * metrics.constant_error
    )

    perturbed_df = inputs.surveys.withColumn(
        "headcount", F.expr("if(survey_year % 5 = 0, 1 - headcount, headcount)")
    )
    assert_rows(
        nowcast.predict(panel_df, perturbed_df).drop("label"),
        collect_rows(predictions_df.drop("label")),
    )


@parametrize_data_dir
def test_imputation_fills_every_cell_and_preserves_training_values(
    spark, data_dir, medium_dir, tmp_path
):
    cells = modelling.impute_panel(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    observations = run_sql(data_dir, "observations").to_pandas()
    codes = sorted(Inputs(spark, data_dir).catalog.codes)
    assert len(cells) == len(codes) * len(
        observations.groupby(["country_code", "year"])
    )
    cells = cells.merge(observations, "outer", list(OBSERVATION_KEY), validate="1:1")
    np.testing.assert_allclose(cells["observed"], cells["value"], rtol=1e-12)

    ordinals = cells["indicator_code"].map(
        {code: ordinal for ordinal, code in enumerate(codes, 1)}
    )
    assert (
        cells["is_hidden"]
        == (cells["observed"].notna() & ((cells["year"] + ordinals) % 10 == 0))
    ).all()
    train = cells[~cells["is_hidden"]].dropna(subset="observed")
    held_out = cells[cells["is_hidden"]]
    assert (
        np.isfinite(cells["estimate"]).all()
        and (train["estimate"] == train["observed"]).all()
    )
    assert (
        cells["estimate"][~cells["indicator_code"].isin(train["indicator_code"])] == 0
    ).all()
    assert {
        record[0] for record in read_csv_records(tmp_path / "imputation_errors")
    } == set(held_out["indicator_code"])

    if data_dir == medium_dir:
        baseline = held_out["indicator_code"].map(
            train.groupby("indicator_code")["observed"].median()
        )
        model_error, baseline_error = (
            (held_out["observed"] - estimates)
            .abs()
            .groupby(held_out["indicator_code"])
            .median()
            for estimates in (held_out["estimate"], baseline)
        )
        assert (model_error / baseline_error).mean() <= 0.25


def test_held_out_values_do_not_affect_imputation(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    series_df = spark.createDataFrame(inputs.series_in_scope().toArrow())
    ordinal = F.array_position(
        F.lit(sorted(inputs.catalog.codes)), F.col("indicator_code")
    )
    perturbed = {
        name: F.when((year + ordinal) % 10 == 0, F.col(name) * -1000).otherwise(
            F.col(name)
        )
        for name, year in indicators.year_columns(series_df).items()
    }
    before_df, after_df = (
        imputation.impute(df, inputs.catalog).drop("observed")
        for df in (series_df, series_df.withColumns(perturbed))
    )
    assert_rows(after_df, collect_rows(before_df))


def test_fully_missing_series_is_imputed_from_related_indicators(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    holdout_filter = "indicator_code = 'SL.TLF.TOTL.IN' AND country_code < 'G'"
    imputed_df = imputation.impute(
        inputs.series_in_scope().where(f"NOT ({holdout_filter})"), inputs.catalog
    )
    truth_df = indicators.to_observations(
        inputs.series_in_scope().where(holdout_filter)
    )
    (error,) = (
        imputed_df.join(truth_df, list(OBSERVATION_KEY))
        .agg(F.expr("median(abs(estimate / value - 1))"))
        .first()
    )
    assert error < 0.2
