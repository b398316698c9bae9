"""Predict the probability of a podium finish from pre-race features.

A logistic regression combines the grid position's podium rate with the driver's and constructor's
podium rates in previous seasons. To avoid leakage, no feature uses the predicted season's results.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, log, rint

from gridlake.models.linear import FIRST_HOLDOUT_SEASON, as_vector, linear_score
from gridlake.operators.joins import lookup
from gridlake.schema import RESULT_KEY
from gridlake.scratch import materialize

_FEATURES = ("grid", "driver", "constructor")

# Pseudo-counts used to smooth each rate towards the overall podium rate.
_GRID_PRIOR_STARTS = 2
_RECORD_PRIOR_STARTS = 10

# Historical log odds are rounded to this step to bound the number of distinct feature vectors.
_RECORD_STEP = 0.125


def predict_podium_probabilities(
    race_facts: DataFrame, first_holdout: int = FIRST_HOLDOUT_SEASON
) -> DataFrame:
    """Train on seasons before ``first_holdout`` and predict ``podium_probability`` for the rest."""
    on_podium = col("is_podium").eqNullSafe(True).alias("on_podium")
    results = _materialize(race_facts.select(*RESULT_KEY, "grid_position", on_podium))
    is_train = col("season") < first_holdout
    starts, podiums = results.filter(is_train).agg(*_podium_count_aggregates()).first()

    if 0 < podiums < starts:
        examples = _with_features(results, is_train, podiums / starts)
        # Collapse identical examples into weighted rows. Materialized as fit reads them four times.
        train_df = _materialize(
            examples.filter(is_train).groupBy(*_FEATURES, "on_podium").count()
        )
        inputs = {
            "features": as_vector(_FEATURES),
            "label": col("on_podium").cast("double"),
        }
        regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
        model = regression.fit(train_df.withColumns(inputs))
        holdout_df = examples.filter(~is_train)
        probability = 1 / (1 + exp(-linear_score(model, _FEATURES)))
    else:
        holdout_df = results.filter(~is_train)
        probability = lit(podiums / max(starts, 1))
    return holdout_df.select(
        *RESULT_KEY, "on_podium", probability.alias("podium_probability")
    )


def _with_features(results: DataFrame, is_train: Column, base_rate: float) -> DataFrame:
    grid_log_odds = _smoothed_log_odds(
        col("podiums"), col("starts"), base_rate, _GRID_PRIOR_STARTS
    )
    grid_counts = (
        results.filter(is_train)
        .groupBy("grid_position")
        .agg(*_podium_count_aggregates())
    )
    grid_features = _materialize(
        grid_counts.select("grid_position", grid_log_odds.alias("grid"))
    )
    examples = lookup(results, grid_features, ["grid_position"])

    for competitor in ("driver", "constructor"):
        key = [f"{competitor}_id", "season"]
        preceding = (
            Window.partitionBy(key[0])
            .orderBy("season")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        podiums = F.sum("podiums").over(preceding)
        starts = F.sum("starts").over(preceding)
        log_odds = _smoothed_log_odds(podiums, starts, base_rate, _RECORD_PRIOR_STARTS)
        feature = (rint(log_odds / _RECORD_STEP) * _RECORD_STEP).alias(competitor)
        history_df = _materialize(
            results.groupBy(*key).agg(*_podium_count_aggregates()).select(*key, feature)
        )
        examples = lookup(examples, history_df, key)

    # Unseen grid positions, drivers and constructors default to the base rate.
    return examples.fillna(0.0, _FEATURES)


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to avoid recomputation and let joins broadcast it when it is small."""
    return materialize(df, compression="zstd")


def _smoothed_log_odds(
    podiums: Column, starts: Column, base_rate: float, prior_starts: int
) -> Column:
    """Return the log odds ratio of the smoothed podium rate to the base rate."""
    rate = (podiums + prior_starts * base_rate) / (starts + prior_starts)
    return log(rate / (1 - rate) * (1 - base_rate) / base_rate)


def _podium_count_aggregates() -> tuple[Column, Column]:
    return count("*").alias("starts"), count_if("on_podium").alias("podiums")
