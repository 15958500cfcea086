"""Segments of bidders who behave alike, by k-means over their z-scores."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.bidders import FEATURES

SCORES = [f"z_score_{f}" for f in FEATURES]
SEGMENTS = 4
# Starting points tried until every segment has members.
STARTS = 20


def assign_segments(z_scores: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Bidders with their scores (NULL counts as 0) and a segment from 0 to k - 1.

    ``z_scores`` is read many times and should be a stored table.  With fewer
    than k different score rows, each is a segment of its own.
    """
    scored = z_scores.select("bidder", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in SCORES])
    different = scored.select(*SCORES).distinct().limit(k + 1).collect()  # k + 1 rows at most
    if len(different) <= k:
        numbered = [(i, *row) for i, row in enumerate(different)]
        schema = "segment int, " + ", ".join(f"{s} double" for s in SCORES)
        return scored.join(F.broadcast(z_scores.sparkSession.createDataFrame(numbered, schema)), SCORES)
    points = scored.withColumn("features", array_to_vector(F.array(*SCORES)))
    for seed in range(STARTS):
        model = KMeans(k=k, seed=seed, maxIter=500, tol=1e-6, predictionCol="segment").fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and min(sizes) > 0:
            return model.transform(points).drop("features")
    raise RuntimeError(f"no start gave {k} segments with members")


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """Per segment: bidders and their mean scores."""
    return assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("bidders"), *[F.avg(s).alias(s) for s in SCORES])


def distances(assigned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each bidder's segment and the Euclidean distance to its mean scores."""
    centres = profiles.select("segment", *[F.col(s).alias(f"mean_{s}") for s in SCORES])
    squares = sum((F.pow(F.col(s) - F.col(f"mean_{s}"), 2) for s in SCORES), F.lit(0.0))
    return (assigned.join(F.broadcast(centres), "segment")  # one row for each segment
            .select("bidder", "segment", F.sqrt(squares).alias("distance")))
