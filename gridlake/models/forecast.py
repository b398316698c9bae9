"""Forecast each returning driver's points per race from their previous seasons.

The previous season's rate is noisy on its own, especially with few races. A linear regression
therefore combines it with the career-to-date rate, each shrunk towards the mean by sample size.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, stddev_pop, when

from gridlake.functions.racing import points_or_zero
from gridlake.models.linear import FIRST_HOLDOUT_SEASON, as_vector, linear_score
from gridlake.scratch import materialize

# A rate based on this many races is shrunk halfway to the mean.
_SHRINKAGE_PRIOR_RACES = 4


def forecast_points(
    race_facts: DataFrame, first_holdout: int = FIRST_HOLDOUT_SEASON
) -> DataFrame:
    """Train on the seasons before ``first_holdout`` and forecast the remaining seasons.

    Returns ``predicted_rate``, ``previous_rate`` and ``actual_rate`` for each driver and holdout
    season where the driver also raced in the preceding season.
    """
    examples = materialize(_build_examples(race_facts))
    is_train = col("season") < first_holdout
    train_df = examples.filter(is_train & _is_finite(col("actual_rate")))
    mean, stddev = train_df.agg(
        F.mean("actual_rate"), stddev_pop("actual_rate")
    ).first()

    holdout_df = examples.filter(~is_train)
    forecast = lit(mean or 0.0)
    if stddev:
        features = {
            "recent": _apply_shrinkage(
                col("previous_rate") - mean, col("previous_races")
            ),
            "career": _apply_shrinkage(col("career_rate") - mean, col("career_races")),
        }
        inputs = train_df.withColumns(features).withColumn(
            "features", as_vector(list(features))
        )
        model = LinearRegression(
            labelCol="actual_rate", solver="normal", regParam=1e-3
        ).fit(inputs)
        holdout_df = holdout_df.withColumns(features)
        forecast = linear_score(model, list(features))
    return holdout_df.select(
        "season",
        "driver_id",
        "previous_rate",
        "actual_rate",
        forecast.alias("predicted_rate"),
    )


def _build_examples(race_facts: DataFrame) -> DataFrame:
    season_totals = race_facts.groupBy("season", "driver_id").agg(
        count("*").alias("races"), F.sum(points_or_zero()).alias("points")
    )
    career_window = Window.partitionBy("driver_id").orderBy("season")
    preceding = career_window.rowsBetween(Window.unboundedPreceding, -1)
    rate = col("points") / col("races")
    return season_totals.select(
        "season",
        "driver_id",
        rate.alias("actual_rate"),
        lag("season").over(career_window).alias("previous_season"),
        lag(rate).over(career_window).alias("previous_rate"),
        lag("races").over(career_window).alias("previous_races"),
        (F.sum("points").over(preceding) / F.sum("races").over(preceding)).alias(
            "career_rate"
        ),
        F.sum("races").over(preceding).alias("career_races"),
    ).filter("previous_season + 1 = season")


def _apply_shrinkage(deviation: Column, races: Column) -> Column:
    shrunk = deviation * races / (races + _SHRINKAGE_PRIOR_RACES)
    return when(_is_finite(shrunk), shrunk).otherwise(0.0)


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")
