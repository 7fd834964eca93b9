"""Cluster airports by each cause's share of their delay minutes."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onblock.functions.columns import alias_columns, row_sum, sum_columns
from onblock.schema import CAUSE_MINUTES, CAUSES
from onblock.session import run_concurrently
from onblock.sources.scratch import cached, materialize_with_metrics

log = logging.getLogger(__name__)

# K-means can converge to a poor local optimum; taking the best of several seeds makes that rare.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 200

# A run converges once no centroid moves further than this, measured in cause shares.
TOLERANCE = 1e-6


def cluster_by_cause_mix(silver: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each airport's five cause shares and its ``cluster_id`` from k-means on those shares."""
    total_minutes = row_sum(CAUSE_MINUTES)
    shares = {
        f"share_{cause}": F.col(f"{cause}_delay") / total_minutes for cause in CAUSES
    }
    airports, metrics = materialize_with_metrics(
        silver.filter(F.isnotnull("airport"))
        .groupBy("airport")
        .agg(*sum_columns(CAUSE_MINUTES))
        .filter(total_minutes > 0)
        .select("airport", *alias_columns(shares)),
        mixes=F.approx_count_distinct(F.xxhash64(*shares)),
    )
    # Spark's k-means fails unless it starts with k distinct centroids. Each initialisation step
    # finds at least one more, provided any remain.
    k = min(num_clusters, metrics["mixes"])
    if k < 2:
        return airports.withColumn("cluster_id", F.lit(0))

    features_df = VectorAssembler(
        inputCols=list(shares), outputCol="features"
    ).transform(airports)
    make_estimator = partial(
        KMeans, k=k, initSteps=k, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    with cached(features_df.select("features")) as training_df:
        fit_jobs = [
            partial(make_estimator(seed=seed).fit, training_df) for seed in SEEDS
        ]
        models = run_concurrently(silver.sparkSession, fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("k-means had not converged after %d iterations", MAX_ITERATIONS)
    return best_model.transform(features_df).select(
        *airports.columns, F.col("prediction").alias("cluster_id")
    )
