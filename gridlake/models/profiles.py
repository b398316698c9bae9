"""K-means clustering of driver careers by finish, scoring and podium rates."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from gridlake.models.linear import as_vector
from gridlake.scratch import materialize

_RATE_COLUMNS = ("finish_rate", "scoring_rate", "podium_rate")


def cluster_driver_careers(
    race_facts: DataFrame, num_clusters: int = 5, min_races: int = 5, seed: int = 0
) -> DataFrame:
    """Return the three rates and ``cluster`` for each driver with at least ``min_races`` races."""
    race_count = count("*")
    profiles = materialize(
        race_facts.groupBy("driver_id")
        .agg(
            race_count.alias("races"),
            (count("finish_position") / race_count).alias("finish_rate"),
            (count_if("has_points") / race_count).alias("scoring_rate"),
            (count_if("is_podium") / race_count).alias("podium_rate"),
        )
        .filter(col("races") >= min_races)
        .drop("races")
    )
    # Collapse drivers with identical rates into one weighted training row.
    train_df = materialize(profiles.groupBy(*_RATE_COLUMNS).count())
    if len(train_df.take(2)) < 2:
        return profiles.withColumn("cluster", lit(0))

    features = {"features": as_vector(_RATE_COLUMNS)}
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, weightCol="count"
    )
    model = k_means.setPredictionCol("cluster").fit(train_df.withColumns(features))
    return model.transform(profiles.withColumns(features)).drop("features")
