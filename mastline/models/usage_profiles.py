"""Cluster sites by daily usage profile to distinguish residential, office and leisure areas."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, floor, hour, lit

from mastline.functions import all_not_null
from mastline.operators.lookups import with_site
from mastline.runtime import materialize, run_concurrently

SLOT_HOURS = 3
# K-means converges to a local optimum, so run it with this many seeds and keep the lowest-cost model.
NUM_RESTARTS = 4


def usage_profiles(
    locations: DataFrame, cells: DataFrame, n_clusters: int = 4, min_updates: int = 20
) -> DataFrame:
    """Cluster sites with at least ``min_updates`` location updates by their share of updates per time-of-day slot."""
    slot = floor(hour("date_occurrence") / SLOT_HOURS).alias("slot")
    updates = with_site(locations.where(all_not_null("date_occurrence")), cells).select(
        "record_id", "site_id", slot
    )
    slot_shares = (
        count_if(col("slot") == i) / count("*") for i in range(24 // SLOT_HOURS)
    )
    profile = array(*slot_shares).alias("profile")
    sites = (
        updates.distinct()
        .groupBy("site_id")
        .agg(count("*").alias("update_count"), profile)
    )
    sites = materialize(sites.where(col("update_count") >= min_updates))
    n_clusters = len(sites.select("profile").distinct().take(n_clusters))
    if n_clusters < 2:
        return sites.select("site_id", "update_count", lit(0).alias("cluster_no"))

    sites = sites.withColumn("features", array_to_vector(col("profile")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=1e-4, predictionCol="cluster_no"
        ).fit(sites)

    best_model = min(
        run_concurrently(sites.sparkSession, fit, range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(sites).select("site_id", "update_count", "cluster_no")
