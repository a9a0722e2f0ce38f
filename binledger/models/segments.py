"""Behavioural segmentation of tenants using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, when

from binledger.operators.attribution import (
    container_totals,
    is_recyclable,
    join_tenants,
    join_company_links,
)
from binledger.sources.scratch import stage
from binledger.sources.store import Store
from binledger.sources.tables import Source, Tables, read_tables

FEATURES = ("activity", "recycled_share", "unpaid_share")

_SEED = 1
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def segment_tenants(
    spark: SparkSession, source: Source, out_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Assign each tenant with pickups to a segment using k-means on standardised features.

    Publishes the assignments, and each segment's size and centroid as ``segment_centres``.
    """
    tenants = stage(_build_tenant_features(read_tables(spark, source)))
    with Store(spark, out_dir).publish() as draft:
        assignments = draft.replace(
            "tenant_segments", _assign_segments(tenants, segments)
        )
        centroids = assignments.groupBy("segment").agg(
            count("*").alias("tenants"), *(avg(name).alias(name) for name in FEATURES)
        )
        draft.replace("segment_centres", centroids)
    return assignments


def _build_tenant_features(tables: Tables) -> DataFrame:
    pickup_count = F.sum("pickups")
    recycled_count = F.sum(when(is_recyclable(), col("pickups")).otherwise(0))
    company_features = (
        join_company_links(tables, container_totals(tables, tables.pickups))
        .groupBy("company_id")
        .agg(
            log(pickup_count).alias("activity"),
            (recycled_count / pickup_count).alias("recycled_share"),
            (F.sum("unpaid_pickups") / pickup_count).alias("unpaid_share"),
        )
    )
    return join_tenants(tables, company_features).select("id", *FEATURES)


def _assign_segments(tenants: DataFrame, segments: int) -> DataFrame:
    stats = tenants.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev and stddev > _CONSTANT_FEATURE_THRESHOLD
    ]
    if not scaled_features:
        return tenants.withColumn("segment", lit(0))
    training = tenants.withColumn("features", array_to_vector(array(*scaled_features)))
    kmeans = KMeans(
        k=segments, seed=_SEED, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(training).transform(training).drop("features")
