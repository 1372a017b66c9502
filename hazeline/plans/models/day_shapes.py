"""Cluster sensors by diurnal profile, independent of their overall pollution level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.clock import epoch_hour
from hazeline.functions.screening import has_valid_coordinates, is_usable
from hazeline.functions.sphere import solar_hour
from hazeline.sources.catalog import load, open_table, replace_table
from hazeline.workspace import materialize, run_folder

HOURS_PER_DAY = 24
NUM_CLUSTERS = 4

# K-means can converge to a poor local optimum, so run it with several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3


def compute_diurnal_profiles(readings: DataFrame) -> DataFrame:
    """Compute ``shape``, the zero-centred mean log value per solar hour, for sensors with readings in all 24 hours."""
    hourly = (
        readings.filter(is_usable() & has_valid_coordinates())
        .groupBy("sensor_id", solar_hour(epoch_hour("ts"), F.col("lon")).alias("hour"))
        .agg(F.count("*").alias("readings"), F.avg(F.log1p("value")).alias("level"))
    )
    sensors = hourly.groupBy("sensor_id").agg(
        F.sum("readings").alias("readings"),
        F.sort_array(F.collect_list(F.struct("hour", "level")))["level"].alias(
            "levels"
        ),
        F.avg("level").alias("centre"),
    )
    profile = F.transform("levels", lambda level: level - F.col("centre"))
    return sensors.filter(F.size("levels") == HOURS_PER_DAY).select(
        "sensor_id", "readings", profile.alias("shape")
    )


def cluster_diurnal_profiles(
    readings: DataFrame, centroids_path: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each sensor's cluster and Euclidean distance from its centroid, and save the centroids."""
    profiles = materialize(
        compute_diurnal_profiles(readings).withColumn(
            "features", array_to_vector("shape")
        )
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(k=num_clusters, predictionCol="cluster", maxIter=100)
        models = [
            kmeans.setSeed(seed).fit(profiles) for seed in range(NUM_INITIALIZATIONS)
        ]
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)

    centroid = F.array(*(F.avg(F.get("shape", hour)) for hour in range(HOURS_PER_DAY)))
    replace_table(
        assignments.groupBy("cluster").agg(centroid.alias("mean_shape")), centroids_path
    )
    centroids = F.broadcast(open_table(readings.sparkSession, centroids_path))
    squared_diffs = F.zip_with(
        "shape", "mean_shape", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroids = assignments.join(centroids, "cluster")
    return with_centroids.select(
        "sensor_id", "readings", "cluster", distance.alias("distance")
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by diurnal profile in solar time, and save the cluster centroids.

    Regardless of the overall level, peak timing hints at the pollution source, such as traffic or wood stoves.
    """
    return cluster_diurnal_profiles(
        load(spark, data_dir, "readings"), run_folder(spark, "shapes")
    )
