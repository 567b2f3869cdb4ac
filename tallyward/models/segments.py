"""K-means segmentation of patients by visit frequency, attendance and recency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.reports.attendance import attendance_by_patient
from tallyward.sources.tables import run_concurrently
from tallyward.sources.workspace import checkpoint, materialize
from tallyward.staging.layer import StagingLayer

FEATURES = ("total_encounters", "no_show_share", "days_since_last_visit")

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 40
TOLERANCE = 0.01

MIN_PARTITIONS = 8
PATIENTS_PER_PARTITION = 1_000_000


def patient_segments(
    staging: StagingLayer, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return the three features and the assigned ``segment`` for each patient with visits.

    Features are scaled to unit variance for clustering so that they carry equal weight. Segments
    are numbered from 0 in order of mean visit count.
    """
    patients = materialize(
        attendance_by_patient(staging.visits).select(
            "patient_id",
            "total_encounters",
            (F.col("no_shows") / F.col("total_encounters")).alias("no_show_share"),
            F.datediff(F.lit(as_of), "last_visit").alias("days_since_last_visit"),
        )
    )
    patient_count, *stddevs = patients.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    scaled_features = [
        F.col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return patients.withColumn("segment", F.lit(0))
    vectors = patients.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    # Initialization depends on partitioning and row order, so fix both for reproducible segments.
    num_partitions = max(MIN_PARTITIONS, patient_count // PATIENTS_PER_PARTITION)
    partitioned = vectors.repartition(
        num_partitions, "patient_id"
    ).sortWithinPartitions("patient_id")
    training_data = checkpoint(partitioned.select("features"))

    def fit_kmeans(seed: int):
        return KMeans(
            k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(training_data)

    models = run_concurrently(
        vectors.sparkSession, fit_kmeans, range(NUM_INITIALIZATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    return patients.withColumn("segment", _nearest_centroid(scaled_features, centroids))


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to ``point``."""
    distances = F.array(
        *(
            sum(F.pow(coord - value, 2) for coord, value in zip(point, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return the patient count and feature means for each segment."""
    means = (F.avg(feature).alias(f"avg_{feature}") for feature in FEATURES)
    return assignments.groupBy("segment").agg(
        F.count("*").alias("patient_count"), *means
    )
