"""Tests for the fitted models: accuracy on holdout seasons and absence of target leakage."""

from math import isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gridlake.models.forecast import forecast_points
from gridlake.models.linear import FIRST_HOLDOUT_SEASON
from gridlake.models.podium import predict_podium_probabilities
from gridlake.models.profiles import cluster_driver_careers
from gridlake.plans.snapshot import Snapshot
from gridlake.queries import estimates
from gridlake.schema import RESULT_KEY
from tests.rows import race_facts, values

RATE_COLUMNS = ["finish_rate", "scoring_rate", "podium_rate"]


@pytest.fixture(scope="module")
def sample(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def facts(spark, sample):
    return Snapshot.of_archive(spark, sample).race_facts("grid_position")


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


def with_altered_holdout_outcomes(facts):
    """Replace every holdout outcome with a win, leaving the training seasons unchanged."""
    is_training = col("season") < FIRST_HOLDOUT_SEASON
    overrides = {
        "points": 99.0,
        "finish_position": 1,
        "is_win": True,
        "is_podium": True,
    }
    return facts.withColumns(
        {
            name: when(is_training, col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )


def get_first_holdout_values(predictions, *columns):
    rows = values(predictions.filter(col("season") == FIRST_HOLDOUT_SEASON), *columns)
    return [row[-1] for row in rows]


def test_podium_model_matches_grid_baseline_without_target_leakage(
    spark, sample, facts
):
    predictions = estimates.predict_podium(spark, sample)
    results = facts.fillna({"grid_position": -1, "is_podium": False}).toPandas()
    train = results[results.season < FIRST_HOLDOUT_SEASON]
    holdout = predictions.toPandas().merge(results, on=list(RESULT_KEY))
    grid_podium_rate = holdout.grid_position.map(
        train.groupby("grid_position").is_podium.mean()
    )
    baseline_mse = mean_squared_error(
        grid_podium_rate.fillna(train.is_podium.mean()), holdout.is_podium
    )

    assert len(holdout) == len(results) - len(train)
    assert (holdout.on_podium == holdout.is_podium).all()
    assert (
        mean_squared_error(holdout.podium_probability, holdout.is_podium)
        <= 1.02 * baseline_mse
    )

    columns = (*RESULT_KEY, "podium_probability")
    altered = get_first_holdout_values(
        predict_podium_probabilities(with_altered_holdout_outcomes(facts)), *columns
    )
    assert altered == pytest.approx(get_first_holdout_values(predictions, *columns))


def test_forecast_beats_naive_baselines_without_target_leakage(spark, sample, facts):
    forecast = estimates.forecast_season_points(spark, sample)
    rates = (
        facts.fillna({"points": 0})
        .toPandas()
        .groupby(["season", "driver_id"])
        .points.mean()
    )
    previous = rates.rename(index=lambda season: season + 1, level="season").rename(
        "previous"
    )
    examples = rates.to_frame().join(previous, how="inner").reset_index()
    train = examples[examples.season < FIRST_HOLDOUT_SEASON]
    holdout = forecast.toPandas().merge(examples, on=["season", "driver_id"])

    assert len(holdout) == len(examples) - len(train) >= 500
    assert np.allclose(
        holdout[["previous_rate", "actual_rate"]], holdout[["previous", "points"]]
    )
    mse = mean_squared_error(holdout.predicted_rate, holdout.points)
    assert mse < mean_squared_error(holdout.previous, holdout.points)
    assert mse < mean_squared_error(train.points.mean(), holdout.points)

    columns = ("driver_id", "predicted_rate")
    altered = get_first_holdout_values(
        forecast_points(with_altered_holdout_outcomes(facts)), *columns
    )
    assert altered == pytest.approx(get_first_holdout_values(forecast, *columns))


def test_clusters_converge_and_beat_quantile_binning(spark, sample):
    profiles = estimates.cluster_driver_profiles(spark, sample).toPandas()
    profiles = profiles.sort_values(["scoring_rate", "driver_id"], ignore_index=True)

    def compute_inertia(groups):
        centroids = profiles.groupby(groups)[RATE_COLUMNS].transform("mean")
        return ((profiles[RATE_COLUMNS] - centroids) ** 2).to_numpy().sum()

    means = profiles.groupby("cluster")[RATE_COLUMNS].mean()
    distances = np.linalg.norm(
        profiles[RATE_COLUMNS].to_numpy()[:, None] - means.to_numpy(), axis=2
    )
    assert list(means.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == profiles.cluster).mean() >= 0.95
    assert compute_inertia("cluster") < compute_inertia(
        profiles.index * 5 // len(profiles)
    )


def test_profiles_require_five_races_and_equal_rates_share_a_cluster(spark):
    career = [(1, 25.0), (5, 10.0), (12, 0.0), (15, None), (None, None)]
    careers = {"ada": career, "bo": career, "brief": career[:4]}
    rows = [
        (2024, n, "t", d, *race)
        for d, races in careers.items()
        for n, race in enumerate(races)
    ]
    assert values(cluster_driver_careers(race_facts(spark, rows))) == [
        ("ada", 0.8, 0.4, 0.2, 0),
        ("bo", 0.8, 0.4, 0.2, 0),
    ]


@pytest.mark.parametrize("archive", ["odd", "empty"])
@pytest.mark.parametrize(
    ("model", "is_sound"),
    [
        (estimates.predict_podium, lambda probability: 0 <= probability <= 1),
        (estimates.forecast_season_points, isfinite),
        (estimates.cluster_driver_profiles, lambda cluster: cluster in range(5)),
    ],
    ids=["podium", "forecast", "profiles"],
)
def test_models_handle_edge_case_and_empty_inputs(
    spark, archives, archive, model, is_sound
):
    rows = model(spark, str(archives[archive])).collect()
    assert bool(rows) == (archive == "odd")
    assert all(is_sound(row[-1]) for row in rows)
