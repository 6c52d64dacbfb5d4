"""Exact statistics of feature distributions.

Rank statistics are computed from a histogram of distinct values and its distributed running sum, so
no task has to hold all of a feature's values, and ties add no cost.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from fadeout.functions.frames import unpivot_columns, create_report_df
from fadeout.functions.text import sql_name
from fadeout.operators.skew import log_scale_bucket, with_running_totals
from fadeout.runtime import checkpoint
from fadeout.schema import FEATURES

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Number of Arrow batches of scores to pre-aggregate together before the shuffle.
BATCHES_PER_HISTOGRAM = 16

_LABEL_SQL = "if(churned = 1, 'churner', 'non-churner') AS label"


def two_sample_histogram(
    values: DataFrame, keys: Sequence[str], is_positive: Column
) -> DataFrame:
    """Count positive and negative rows per key and distinct ``value``.

    ``n_positive`` and ``n_negative`` are counts per value, ``positive_so_far`` and ``negative_so_far``
    are cumulative counts, and ``positive_total`` and ``negative_total`` are totals per key.
    """
    histogram = values.groupBy(*keys, "value").agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
    )
    count_columns = {"positive": "n_positive", "negative": "n_negative"}
    return with_running_totals(
        histogram, keys, log_scale_bucket("value"), ["value"], count_columns
    )


def exact_auc(
    scores: DataFrame,
    score_col: str,
    keys: Sequence[str] = (),
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC of ``score_col`` against ``churned`` for each key.

    The AUC is the fraction of churner/non-churner pairs in which the churner scores higher, with ties
    counting as half. It is null if there are no such pairs. Rows with a null score are ignored.

    Scores are compared only within narrow buckets; cross-bucket pairs need only the bucket counts. Each key's
    buckets are hashed into ``n_partitions`` groups, which defaults to ``spark.sql.shuffle.partitions``.
    """
    n_partitions = n_partitions or int(
        scores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    values = scores.select(*keys, "churned", col(score_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    cumulative_negatives = F.sum("n_negative").over(
        Window.partitionBy(*keys).orderBy("bucket")
    )
    u_statistic_sql = "sum(wins + double(n_positive) * (negative_so_far - n_negative))"
    return (
        _count_wins_by_bucket(values, list(keys), n_partitions)
        .withColumn("negative_so_far", cumulative_negatives)
        .groupBy(*keys)
        .agg(
            expr(
                f"try_divide({u_statistic_sql}, double(sum(n_positive)) * sum(n_negative)) AS auc"
            ),
            F.sum("n_positive").alias("n_churners"),
            F.sum("n_negative").alias("n_non_churners"),
        )
    )


def _count_wins_by_bucket(
    values: DataFrame, keys: list[str], n_partitions: int
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the Mann-Whitney U statistic (``wins``) per key and ``bucket``.

    Counts are pre-aggregated by value, then shuffled as arrays, since model scores are nearly all distinct.
    """

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_HISTOGRAM):
            grouped = pa.Table.from_batches(chunk).group_by(
                [*keys, "part", "bucket", "value"], use_threads=False
            )
            counts = grouped.aggregate([("positive", "sum"), ("negative", "sum")])
            list_aggs = [
                (name, "list")
                for name in ("bucket", "value", "positive_sum", "negative_sum")
            ]
            histograms = counts.group_by([*keys, "part"], use_threads=False).aggregate(
                list_aggs
            )
            yield from histograms.rename_columns(chunk[0].schema.names).to_batches()

    def count_wins(partition: pa.Table) -> pa.Table:
        bucket, value, *counts = (
            column.combine_chunks().flatten().to_numpy(False)
            for column in partition.columns[-4:]
        )
        buckets, bucket_indices = np.unique(bucket, return_inverse=True)
        rank = np.unique(value, return_inverse=True)[1]
        positives, negatives = (np.bincount(rank, count) for count in counts)
        bucket_by_rank = np.zeros(len(negatives), np.int64)
        negatives_below = np.cumsum(negatives) - negatives
        bucket_by_rank[rank] = bucket_indices
        negatives_below -= negatives_below[
            np.unique(bucket_by_rank, return_index=True)[1]
        ][bucket_by_rank]
        bucket_stats = {
            "bucket": buckets,
            "n_positive": np.bincount(bucket_by_rank, positives).astype(np.int64),
            "n_negative": np.bincount(bucket_by_rank, negatives).astype(np.int64),
            "wins": np.bincount(
                bucket_by_rank, positives * (negatives_below + negatives / 2)
            ),
        }
        return pa.table(
            {key: pa.repeat(partition[key][0], len(buckets)) for key in keys}
            | bucket_stats
        )

    bucketed = values.withColumn("bucket", log_scale_bucket("value")).select(
        *keys,
        pmod(xxhash64("bucket"), n_partitions).alias("part"),
        "bucket",
        "value",
        expr("if(churned = 1, 1, 0) AS positive"),
        expr("if(churned != 1, 1, 0) AS negative"),
    )
    dtypes = dict(bucketed.dtypes)
    key_schema = "".join(f"{sql_name(key)} {dtypes[key]}, " for key in keys)
    array_schema = f"bucket array<long>, value array<{dtypes['value']}>, positive array<long>, negative array<long>"
    return (
        bucketed.mapInArrow(build_histograms, f"{key_schema}part long, {array_schema}")
        .groupBy(*keys, "part")
        .applyInArrow(
            count_wins,
            f"{key_schema}bucket long, n_positive long, n_negative long, wins double",
        )
    )


def auc_by_feature(matrix: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's univariate AUC. Below 0.5, churners tend to have lower values."""
    values = unpivot_columns(matrix, features, "feature", "double", keep=["churned"])
    aucs = _fill_missing_features(features, exact_auc(values, "value", ["feature"]))
    return aucs.fillna(0, ["n_churners", "n_non_churners"])


def _fill_missing_features(features: Sequence[str], results: DataFrame) -> DataFrame:
    """Return one row per feature, with nulls for features missing from ``results``."""
    feature_names = create_report_df(
        results.sparkSession, ([name] for name in features), "feature string"
    )
    return feature_names.join(results, "feature", "left")


def label_comparison(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's range, interpolated quartiles and mean for churners and non-churners."""
    return _box_plot_stats(_label_histogram(matrix, features))


def compare_by_label(
    statistics: DataFrame, labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Summarise per-user statistics as in :func:`label_comparison`, imputing 0 for labelled users with no value.

    ``statistics`` has ``user_id``, the non-null ``keys`` that identify a statistic, and its ``value``.
    ``labels`` has one row per ``user_id`` with ``churned``. ``n_with_value`` counts users with an observed value.
    """
    labels = checkpoint(labels.select("user_id", expr(_LABEL_SQL)))
    class_sizes = (
        labels.groupBy("label")
        .count()
        .agg(collect_list(struct("label", "count")))
        .scalar()
    )
    observed_counts = checkpoint(
        statistics.filter("value IS NOT NULL")
        .join(labels, "user_id")
        .groupBy(*keys, "label", col("value").cast("double").alias("value"))
        .agg(F.count("*").alias("n"), F.count("*").alias("n_present"))
    )
    missing_counts = (
        observed_counts.select(*keys)
        .distinct()
        .withColumn("sizes", class_sizes)
        .select(*keys, inline("sizes").alias("label", "n"))
        .unionByName(observed_counts.select(*keys, "label", (-col("n")).alias("n")))
        .groupBy(*keys, "label")
        .agg(lit(0.0).alias("value"), F.sum("n").alias("n"), lit(0).alias("n_present"))
    )
    histogram = _cumulative_histogram(
        observed_counts.unionByName(missing_counts.filter("n > 0")), keys
    )
    return _box_plot_stats(histogram, keys, F.sum("n_present").alias("n_with_value"))


def label_outliers(matrix: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute box plot whiskers and the outlier count beyond each, per feature and label.

    A whisker ends at the last value within 1.5 interquartile ranges of the box.
    """
    histogram = _label_histogram(matrix, features)
    outlier_bounds = _box_plot_stats(histogram).selectExpr(
        "feature",
        "label",
        "q1 - 1.5D * (q3 - q1) AS low",
        "q3 + 1.5D * (q3 - q1) AS high",
    )
    return (
        histogram.join(broadcast(outlier_bounds), ["feature", "label"])
        .groupBy("feature", "label")
        .agg(
            expr("min(value) FILTER (WHERE value >= round(low, 9)) AS low_whisker"),
            expr("max(value) FILTER (WHERE value <= round(high, 9)) AS high_whisker"),
            expr("sum(if(value < round(low, 9), n, 0)) AS n_below"),
            expr("sum(if(value > round(high, 9), n, 0)) AS n_above"),
        )
    )


def _label_histogram(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    histogram = (
        unpivot_columns(matrix, features, "feature", "double", keep=["churned"])
        .groupBy("feature", expr(_LABEL_SQL), "value")
        .agg(F.count("*").alias("n"))
    )
    return _cumulative_histogram(histogram, ["feature"])


def _cumulative_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_running_totals(
        histogram,
        [*keys, "label"],
        log_scale_bucket("value"),
        ["value"],
        {"users": "n"},
    )


def _box_plot_stats(
    histogram: DataFrame, keys: Sequence[str] = ("feature",), *extra_aggs: Column
) -> DataFrame:
    return histogram.groupBy(*keys, "label").agg(
        F.sum("n").alias("n_users"),
        *extra_aggs,
        F.min("value").alias("min_value"),
        *(_quantile(share).alias(name) for name, share in QUARTILES.items()),
        F.max("value").alias("max_value"),
        expr("sum(value * n) / sum(n) AS mean"),
    )


def _quantile(share: float) -> Column:
    position = f"{share}D * (users_total - 1)"
    lower = f"min(value) FILTER (WHERE users_so_far > floor({position}))"
    upper = f"min(value) FILTER (WHERE users_so_far > ceil({position}))"
    return expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")


def feature_drift(
    train: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's mean in both datasets and the exact Kolmogorov-Smirnov distance between them."""
    combined = train.select(*features, lit(False).alias("is_current")).unionByName(
        current.select(*features, lit(True).alias("is_current"))
    )
    values = unpivot_columns(
        combined, features, "feature", "double", keep=["is_current"]
    )
    cdf_diff_sql = "try_divide(positive_so_far, positive_total) - try_divide(negative_so_far, negative_total)"
    drift = (
        two_sample_histogram(values, ["feature"], col("is_current"))
        .groupBy("feature")
        .agg(
            expr("try_divide(sum(value * n_negative), sum(n_negative)) AS train_mean"),
            expr(
                "try_divide(sum(value * n_positive), sum(n_positive)) AS current_mean"
            ),
            expr(f"max(abs({cdf_diff_sql})) AS ks_distance"),
        )
    )
    return _fill_missing_features(features, drift)


def correlations(
    matrix: DataFrame, columns: Sequence[str] = ("churned", *FEATURES)
) -> DataFrame:
    """Compute pairwise Pearson correlations, null if either column is constant. Inputs must not contain nulls."""
    columns = sorted(columns)
    variance_flags = matrix.selectExpr(
        *(f"min({c}) < max({c})" for c in map(sql_name, columns))
    ).first()
    non_constant = [
        name for name, has_variance in zip(columns, variance_flags) if has_variance
    ]
    coefficients = {}
    if len(non_constant) > 1:
        vectors = matrix.select(array_to_vector(array(*non_constant)).alias("values"))
        corr_matrix = (
            Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
        )
        coefficients = {
            (a, b): corr_matrix[i, j]
            for (i, a), (j, b) in combinations(enumerate(non_constant), 2)
        }
    return create_report_df(
        matrix.sparkSession,
        ((*pair, coefficients.get(pair)) for pair in combinations(columns, 2)),
        "column_a string, column_b string, correlation double",
    )
