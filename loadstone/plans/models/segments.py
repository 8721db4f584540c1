"""Customer segmentation by business size."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.numbers import sum_money
from loadstone.plans.models.features import clipped_log1p
from loadstone.session import run_concurrently
from loadstone.workspace import truncate_lineage

MEASURES = ("contract_count", "amount_total", "terminal_total")
GRID_CELLS_PER_STDDEV = 20
KMEANS_RESTARTS = 3


def segment_customers(
    contracts: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's totals and k-means segment, numbered by ascending business size.

    Features are standardized log totals. Centroids are fitted on a fine grid over those features,
    weighted by customer count. The grid barely grows with the table, so iterations stay cheap.
    """
    customers = truncate_lineage(_totals(contracts))
    log_totals = [clipped_log1p(name) for name in MEASURES]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_totals)), F.array(*map(F.stddev_pop, log_totals))
    ).first()
    if means[0] is None:
        return customers.withColumn("segment", F.lit(0))

    features = [
        (log_total - mean) / stddev if stddev else F.lit(0.0)
        for log_total, mean, stddev in zip(log_totals, means, stddevs)
    ]
    cells = customers.groupBy(
        *(F.round(feature * GRID_CELLS_PER_STDDEV) for feature in features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("customers"),
    )
    centroids = _fit_centroids(
        truncate_lineage(cells.select("features", "customers")), num_segments, seed
    )
    return customers.withColumn(
        "segment", _nearest_centroid(features, sorted(centroids, key=sum))
    )


def _fit_centroids(cells: DataFrame, num_segments: int, seed: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run, or the cells if there are at most ``num_segments``."""
    first_cells = cells.take(num_segments + 1)
    if len(first_cells) <= num_segments:
        return [list(cell.features) for cell in first_cells]
    estimators = (
        KMeans(
            k=num_segments, seed=seed + n, weightCol="customers", maxIter=50, tol=5e-3
        )
        for n in range(KMEANS_RESTARTS)
    )
    models = run_concurrently(
        cells.sparkSession, *(partial(estimator.fit, cells) for estimator in estimators)
    )
    return list(
        map(
            list,
            min(models, key=lambda model: model.summary.trainingCost).clusterCenters(),
        )
    )


def _totals(contracts: DataFrame) -> DataFrame:
    def clip_at_zero(name: str) -> Column:
        return F.greatest(name, F.lit(0))

    return (
        contracts.where(F.col("custid").isNotNull())
        .groupBy("custid")
        .agg(
            F.count("*").alias("contract_count"),
            sum_money(clip_at_zero("amount")).alias("amount_total"),
            F.sum(clip_at_zero("terminals")).alias("terminal_total"),
        )
    )


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(features, centroid)
            )
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
