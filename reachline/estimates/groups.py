"""Grouping of areas by joint management or by similar daily demand profiles."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    hour,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
)

from reachline.functions.clock import HOURS_PER_DAY
from reachline.functions.vectors import array_literal, distance
from reachline.operators.components import find_connected_components
from reachline.operators.relational import lookup_join
from reachline.plans.runs import build_log_history, find_radius_cuts
from reachline.schemas import AREA_ID, EVENT_TIME, RADIUS_EVENT_SCHEMA, TIME_RECEIVED
from reachline.session import checkpoint, run_concurrently

_KMEANS_STARTS = 4


def find_jointly_cut_groups(radius_log: DataFrame) -> DataFrame:
    """Group areas into connected components, linking those with a cut at the same timestamp."""
    cuts = checkpoint(find_radius_cuts(build_log_history(radius_log)))
    # Linking to the lowest area ID per timestamp gives the same components as linking all pairs.
    cuts_by_time = cuts.groupBy(EVENT_TIME).agg(
        F.min(AREA_ID).alias("first_area"), count("*").alias("n")
    )
    edges = lookup_join(
        cuts, cuts_by_time.where("n > 1"), [EVENT_TIME], "inner"
    ).select(AREA_ID, "first_area")
    components = find_connected_components(edges).toDF(AREA_ID, "group_id")

    areas = (
        radius_log.dropna(subset=RADIUS_EVENT_SCHEMA.names).select(AREA_ID).distinct()
    )
    members = areas.join(components, AREA_ID, "left").withColumn(
        "group_id", coalesce("group_id", AREA_ID)
    )
    return lookup_join(
        members, components.groupBy("group_id").count(), ["group_id"]
    ).select(AREA_ID, "group_id", (zeroifnull("count") + 1).alias("group_size"))


def cluster_areas_by_demand(
    purchases: DataFrame, num_segments: int, min_purchases: int
) -> DataFrame:
    """Cluster areas with k-means on their share of purchases in each hour of the day.

    Segments are numbered in ascending order of mean purchase hour.
    """
    shares_sql = f"""transform(sequence(0, {HOURS_PER_DAY - 1}),
                           hour -> zeroifnull(by_hour[hour]) / purchase_count)"""
    profiles = checkpoint(
        purchases.dropna(subset=[AREA_ID, TIME_RECEIVED])
        .groupBy(AREA_ID, hour(TIME_RECEIVED).alias("hour_of_day"))
        .count()
        .groupBy(AREA_ID)
        .agg(
            F.sum("count").alias("purchase_count"),
            map_from_entries(collect_list(struct("hour_of_day", "count"))).alias(
                "by_hour"
            ),
        )
        .where(col("purchase_count") >= min_purchases)
        .select(AREA_ID, "purchase_count", expr(shares_sql).alias("profile"))
    )
    sorted_centroids = sorted(
        _fit_centroids(profiles, num_segments),
        key=partial(np.dot, range(HOURS_PER_DAY)),
    )
    centroids = array_literal(sorted_centroids, "array<array<double>>")
    distances = transform(
        centroids, lambda centroid: distance(centroid, col("profile"))
    )
    return profiles.withColumn("distances", distances).selectExpr(
        AREA_ID,
        "purchase_count",
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
        "array_min(distances) AS centre_distance",
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    """Return the best k-means run's centroids, or the distinct profiles if there are at most k."""
    distinct_profiles = profiles.select("profile").distinct().take(k + 1)
    if len(distinct_profiles) <= k:
        return [profile for (profile,) in distinct_profiles]
    vectors = profiles.select(array_to_vector(col("profile")).alias("features"))

    def fit_kmeans(seed: int) -> tuple[int, float, list[list[float]]]:
        model = KMeans(k=k, seed=seed, maxIter=500, tol=0.0).fit(vectors)
        num_empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        return num_empty_clusters, model.summary.trainingCost, centroids

    fit_tasks = [partial(fit_kmeans, seed) for seed in range(_KMEANS_STARTS)]
    return min(run_concurrently(profiles.sparkSession, *fit_tasks))[2]
