"""Behavioural user segmentation using k-means on standardised features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from fadeout.functions.text import sql_name
from fadeout.models.classifiers import MODEL_SEED
from fadeout.models.encoding import partitions_for
from fadeout.runtime import checkpoint
from fadeout.schema import FEATURES

Point = list[float]

# Tolerance for floating-point error: the mean of identical points can differ slightly from those points.
SAME_POINT_DISTANCE = 1e-9


def segment_users(
    matrix: DataFrame,
    features: Sequence[str] = FEATURES,
    n_segments: int = 5,
    max_iterations: int = 20,
    seed: int = MODEL_SEED,
) -> DataFrame:
    """Return each user's ``segment`` and ``distance`` from the segment mean. Clustering ignores the label."""
    n_users, points = _standardise_features(matrix, features)
    if n_users == 0:
        return matrix.selectExpr("user_id", "churned", "0 AS segment", "0D AS distance")

    repartitioned = points.repartition(partitions_for(n_users), "user_id")
    sorted_points = checkpoint(repartitioned.sortWithinPartitions("user_id"))
    k_means = KMeans(k=n_segments, maxIter=max_iterations, seed=seed)
    model = k_means.fit(
        sorted_points.select(array_to_vector(col("point")).alias("features"))
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    centres, means = _fill_empty_segments(sorted_points, centres, n_segments)

    means_sql = _points_sql(
        [means.get(segment, centre) for segment, centre in enumerate(centres)]
    )
    distance_sql = _distance_sql(f"{means_sql}[segment]")
    assigned = _assign_segments(sorted_points, centres)
    return assigned.selectExpr(
        "user_id", "churned", "segment", f"{distance_sql} AS distance"
    )


def _fill_empty_segments(
    points: DataFrame, centres: list[Point], n_segments: int
) -> tuple[list[Point], dict[int, Point]]:
    """Reseed empty clusters where possible, and return the centres and each segment's mean.

    A few outliers can dominate k-means initialisation, causing it to return too few centres.
    In that case, the point farthest from its nearest centre becomes a new centre.
    """
    mean_sql = (
        "array("
        + ", ".join(f"avg(point[{dim}])" for dim in range(len(centres[0])))
        + ")"
    )
    while True:
        assigned = _assign_segments(points, centres)
        means = dict(assigned.groupBy("segment").agg(expr(mean_sql)).collect())
        if len(means) == n_segments:
            return centres, means
        farthest = assigned.orderBy(desc("gap"), "user_id").first()
        if farthest.gap < SAME_POINT_DISTANCE:
            return centres, means
        centres = [*(centres[segment] for segment in sorted(means)), farthest.point]


def _assign_segments(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centre's index as ``segment``, and the distance to it as ``gap``."""
    distances_sql = (
        f"transform({_points_sql(centres)}, centre -> {_distance_sql('centre')})"
    )
    return points.withColumn("gaps", expr(distances_sql)).selectExpr(
        "*",
        "array_min(gaps) AS gap",
        "int(array_position(gaps, array_min(gaps))) - 1 AS segment",
    )


def _points_sql(points: list[Point]) -> str:
    arrays = ("array(" + ", ".join(f"{x!r}D" for x in point) + ")" for point in points)
    return f"array({', '.join(arrays)})"


def _distance_sql(other_sql: str) -> str:
    differences_sql = f"zip_with(point, {other_sql}, (a, b) -> a - b)"
    return f"sqrt(aggregate({differences_sql}, 0D, (total, d) -> total + d * d))"


def _standardise_features(
    matrix: DataFrame, features: Sequence[str]
) -> tuple[int, DataFrame]:
    """Return the row count and a DataFrame with each user's z-scores in the ``point`` array."""
    columns = [sql_name(name) for name in features]
    stats_exprs = (
        f"array(avg({c}), if(min({c}) < max({c}), stddev({c}), NULL))" for c in columns
    )
    n_users, *stats = matrix.selectExpr("count(*)", *stats_exprs).first()
    z_scores = (
        f"({column} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for column, (mean, stddev) in zip(columns, stats)
    )
    return n_users, matrix.selectExpr(
        "user_id", "churned", f"array({', '.join(z_scores)}) AS point"
    )
