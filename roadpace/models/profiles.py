"""Cluster vehicles into driving profiles by speed and time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from roadpace.functions.clock import utc_hour
from roadpace.operators.road import Road
from roadpace.operators.validation import deduplicate_readings, identified
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import cached

PROFILE_FEATURES = ("pace", "speeding_share", "night_share")
_NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4)


def driving_traits(valid: DataFrame, road: Road, min_readings: int = 5) -> DataFrame:
    """Compute each plate's mean speed-to-limit ratio and shares of speeding and night readings."""
    speed = col("speed_reading")
    limit = col("speed_limit")
    return (
        road.attach(deduplicate_readings(identified(valid)), "speed_limit")
        .groupBy("car_plate")
        .agg(
            avg(speed / limit).alias("pace"),
            avg((speed > limit).cast("int")).alias("speeding_share"),
            avg(utc_hour("event_time").isin(*_NIGHT_HOURS).cast("int")).alias(
                "night_share"
            ),
            count("*").alias("readings"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_profiles(
    features: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the standardised features.

    K-means can converge to a poor local optimum, so keep the lowest-cost of several seeded runs.
    """
    features = materialize(features, "driving-traits")
    if features.isEmpty():
        return features.withColumn("cluster_id", lit(0))
    vectors = features.withColumn("traits", array_to_vector(array(*PROFILE_FEATURES)))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True).fit(
        vectors
    )
    standardised = scaler.transform(vectors)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, initSteps=3, tol=0.01, solver="row", predictionCol="cluster_id"
    )
    with cached(standardised.select("features")) as points:
        models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(standardised).drop("traits", "features")
