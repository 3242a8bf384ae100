"""K-means clustering of daily weather from station measurements."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from gatewind.sources.files import materialize

DAILY_MEANS = {
    "mean_temp": "air_temp",
    "mean_pressure": "p_sea_lvl",
    "mean_humidity": "humidity",
    "mean_visibility": "visibility",
}


def station_days(staged_df: DataFrame) -> DataFrame:
    """Compute daily means per station. Uses exact sums because `avg` rounds decimals."""
    day = col("local_datetime").cast("date").alias("weather_date")
    means = [
        (F.sum(source_col).cast("double") / count("*")).alias(name)
        for name, source_col in DAILY_MEANS.items()
    ]
    return staged_df.groupBy("icao_code", day).agg(*means)


def cluster_days(
    staged_df: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each station day a `cluster_id` using k-means on its standardised daily means.

    Zero-variance features are dropped. If no features remain, all days go in a single cluster.
    """
    daily_df = materialize(station_days(staged_df))
    stats = daily_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in DAILY_MEANS)
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(DAILY_MEANS, stats)
        if stddev
    ]
    if not scaled_cols:
        return daily_df.withColumn("cluster_id", lit(0))
    features_df = daily_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
