"""Feature encoding with min-max scaling and category indexes fitted on the training data."""

import json
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from fadeout.functions.frames import create_report_df
from fadeout.functions.text import sql_name
from fadeout.operators.profiling import get_columns_by_type
from fadeout.operators.skew import (
    FIELD_BYTES,
    can_broadcast,
    broadcast_or_salted_join,
    with_position,
    with_random_position,
)
from fadeout.runtime import checkpoint

N_FOLDS = 3
FOLD_SEED = 0
PARTITION_ROWS = 100_000
# Bytes that MLlib caches per training row in addition to its features. Tree ensembles need the most.
FIT_ROW_BYTES = 150

_NON_FEATURE_COLUMNS = ("user_id", "churned")
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_INDEX_SCHEMA = "value string, n_rows bigint, value_index int"


@dataclass(frozen=True)
class CategoryIndex:
    """A categorical column's lookup table (``value``, ``n_rows``, ``value_index``) and a bound on its size.

    Values are indexed from 0 by descending frequency, with ties broken by code point.
    """

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, counts: DataFrame, n_bytes: int) -> "CategoryIndex":
        """Build an index from ``value`` and ``n`` columns, on the driver if it is small enough to broadcast."""
        order = [desc("n"), "value"]
        if can_broadcast(n_bytes):
            rows = (
                (*row, i)
                for i, row in enumerate(
                    counts.coalesce(1).sortWithinPartitions(order).collect()
                )
            )
            return cls(
                create_report_df(counts.sparkSession, rows, _INDEX_SCHEMA), n_bytes
            )
        index_df = with_position(counts, order).selectExpr(
            "value", "n AS n_rows", "int(position) AS value_index"
        )
        return cls(checkpoint(index_df), n_bytes)

    def look_up(self, matrix: DataFrame, name: str) -> DataFrame:
        """Add ``<name>_indexed``, which is null for a null or unseen value."""
        lookup_df = self.table.selectExpr(
            "value AS _value", f"double(value_index) AS {_indexed(name)}"
        )
        keyed_df = matrix.withColumn("_value", col(sql_name(name)))
        return broadcast_or_salted_join(
            keyed_df, lookup_df, "_value", self.n_bytes, "left"
        ).drop("_value")


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder holding min-max ranges, category indexes and label counts.

    A row is *usable* if all its categorical values were seen in training. The label counts (most frequent
    first) and the unscaled feature ``means`` are computed over usable rows only.
    """

    ranges: dict[str, list[float]]
    categories: dict[str, CategoryIndex]
    label_counts: dict[str, int]
    means: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame) -> "Encoder":
        """Fit the encoder in a single pass. Features are selected by type: bigint, double, then string."""
        features = train.drop(*_NON_FEATURE_COLUMNS)
        numeric = get_columns_by_type(features, "bigint", "double")
        categorical = get_columns_by_type(features, "string")
        numeric_exprs = [f"double({sql_name(name)})" for name in numeric]
        stat_exprs = (
            f"array(min({x}), max({x}), sum({x})) AS _{i}"
            for i, x in enumerate(numeric_exprs)
        )
        groups = train.groupBy("churned", *map(sql_name, categorical))
        groups = checkpoint(
            groups.agg(count("*").alias("_n"), *map(F.expr, stat_exprs))
        )
        categories = {
            name: _build_category_index(groups, sql_name(name)) for name in categorical
        }

        subtotals = [
            *(f"_{i}[2]" for i in range(len(numeric))),
            *(f"_n * {_indexed(name)}" for name in categorical),
        ]
        usable_filter = f"FILTER (WHERE {_known_categories_sql(categories)})"
        agg_exprs = [
            f"nvl(sum(_n) {usable_filter}, 0) AS n_rows",
            f"array({', '.join(f'array(min(_{i}[0]), max(_{i}[1]))' for i in range(len(numeric)))}) AS ends",
            f"array({', '.join(f'nvl(sum({subtotal}) {usable_filter}, 0)' for subtotal in subtotals)}) AS sums",
        ]
        stats = (
            _with_category_indexes(groups, categories)
            .groupBy("churned")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        stats.sort(key=lambda row: (-row.n_rows, str(row.churned)))
        n_rows = max(sum(row.n_rows for row in stats), 1)
        return cls(
            ranges={
                name: _overall_range([row.ends[i] for row in stats])
                for i, name in enumerate(numeric)
            },
            categories=categories,
            label_counts={
                str(row.churned): row.n_rows
                for row in stats
                if row.n_rows and row.churned is not None
            },
            means={
                name: sum(row.sums[i] for row in stats) / n_rows
                for i, name in enumerate(numeric + categorical)
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        state = json.loads(spark.read.text(f"{path}/summary").first().value)
        categories = {
            name: CategoryIndex(
                spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index-{i}"), n_bytes
            )
            for i, (name, n_bytes) in enumerate(state["categories"].items())
        }
        return cls(**state | {"categories": categories})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory: one Parquet table per category index, and the rest as JSON."""
        for i, index in enumerate(self.categories.values()):
            index.table.write.parquet(f"{path}/index-{i}")
        state = vars(self) | {
            "categories": {
                name: index.n_bytes for name, index in self.categories.items()
            }
        }
        create_report_df(spark, [[json.dumps(state)]], "value string").write.text(
            f"{path}/summary"
        )

    @property
    def input_names(self) -> list[str]:
        """The feature column names, in feature vector order."""
        return [*self.ranges, *self.categories]

    @property
    def mean_inputs(self) -> list[float]:
        """The mean feature vector of the usable training rows."""
        scaled_means = {
            name: (self.means[name] - low) / (high - low) if high > low else 0.5
            for name, (low, high) in self.ranges.items()
        }
        return list((self.means | scaled_means).values())

    @property
    def n_usable(self) -> int:
        """The number of training rows that a model is fitted on."""
        return sum(self.label_counts.values())

    @property
    def fit_bytes(self) -> int:
        """The estimated memory usage, in bytes, of one fit on all training rows."""
        return self.n_usable * (8 * len(self.input_names) + FIT_ROW_BYTES)

    @property
    def has_both_labels(self) -> bool:
        """Whether the usable training rows contain both classes."""
        return len(self.label_counts) == 2

    def class_size(self, churned: int) -> int:
        """Return the number of usable training rows with the given label."""
        return self.label_counts.get(str(churned), 0)

    def usable(self, matrix: DataFrame) -> DataFrame:
        """Return the rows that a model can score."""
        return self._indexed_rows(matrix).select(*map(sql_name, matrix.columns))

    def skipped(self, matrix: DataFrame) -> DataFrame:
        """Return the rows with a categorical value that is null or was not seen in training."""
        unusable = _with_category_indexes(matrix, self.categories).filter(
            f"NOT ({_known_categories_sql(self.categories)})"
        )
        return unusable.select(*map(sql_name, matrix.columns))

    def scale(self, matrix: DataFrame) -> DataFrame:
        """Return the usable rows with scaled numeric features, ``<category>_indexed`` and the indexed ``label``.

        Values outside the training range are not clipped, and a constant column becomes 0.5. The
        ``features`` vector holds the same feature values in the order of :attr:`input_names`.
        """
        feature_exprs = self._input_sql()
        label_cases = "".join(
            f"WHEN '{label}' THEN {i}D " for i, label in enumerate(self.label_counts)
        )
        return self._indexed_rows(matrix).withColumns(
            {
                **{name: F.expr(feature_exprs[name]) for name in self.ranges},
                "label": F.expr(
                    f"CASE string(churned) {label_cases}END"
                    if label_cases
                    else "double(NULL)"
                ),
                "features": array_to_vector(
                    F.expr(f"array({', '.join(feature_exprs.values())})")
                ),
            }
        )

    def encode(self, matrix: DataFrame, non_negative: bool = False) -> DataFrame:
        """Return the usable rows with their encoded features assembled into the ``inputs`` array."""
        feature_exprs = self._input_sql().values()
        if non_negative:
            feature_exprs = [f"greatest({expr}, 0D)" for expr in feature_exprs]
        other_columns = (
            sql_name(name) for name in matrix.columns if name not in self.input_names
        )
        return self._indexed_rows(matrix).selectExpr(
            *other_columns, f"array({', '.join(feature_exprs)}) AS inputs"
        )

    def training_rows(self, train: DataFrame, folds: bool = True) -> DataFrame:
        """Return the encoded training rows with feature vectors, checkpointed for iterative fitting.

        Each user's ``fold`` is assigned round-robin, ordered by label and then by a hash of the user id.
        Folds, partitioning and row order depend only on the data, so fits are reproducible on any cluster.
        """
        encoded_df = self.encode(train)
        if folds:
            fold = F.expr(f"(position + churned * {self.class_size(0)}) % {N_FOLDS}")
            encoded_df = with_random_position(
                encoded_df, ["churned"], FOLD_SEED
            ).withColumn("fold", fold)
        partitioned = encoded_df.repartition(partitions_for(self.n_usable), "user_id")
        return checkpoint(
            with_feature_vector(
                partitioned.sortWithinPartitions(
                    "churned", xxhash64("user_id"), "user_id"
                )
            )
        )

    def _indexed_rows(self, matrix: DataFrame) -> DataFrame:
        return _with_category_indexes(matrix, self.categories).filter(
            _known_categories_sql(self.categories)
        )

    def _input_sql(self) -> dict[str, str]:
        scaled_exprs = {
            name: (
                f"({sql_name(name)} - {low!r}D) / {high - low!r}D"
                if high > low
                else "0.5D"
            )
            for name, (low, high) in self.ranges.items()
        }
        return scaled_exprs | {name: _indexed(name) for name in self.categories}


def to_feature_matrix(
    table: DataFrame, id_column: str = "user_id", label_column: str = "churned"
) -> DataFrame:
    """Rename a feature table's id and label columns to the reserved non-feature names ``user_id`` and ``churned``."""
    if missing_columns := {id_column, label_column} - set(table.columns):
        raise ValueError(
            f"the feature table lacks {sorted(missing_columns)}; name its id and label columns"
        )
    aliases = {name: f"{name}_input" for name in _NON_FEATURE_COLUMNS} | {
        id_column: "user_id",
        label_column: "churned",
    }
    renamed_df = table.toDF(*(aliases.get(name, name) for name in table.columns))
    return renamed_df.withColumn("churned", col("churned").cast("long"))


def with_feature_vector(encoded_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector and ``label`` columns that MLlib expects, unless already present.

    The label is ``churned`` itself rather than its frequency index, so churn remains the positive class
    even when churners are the majority.
    """
    if "features" in encoded_df.columns:
        return encoded_df
    return encoded_df.select(
        "*",
        array_to_vector(col("inputs")).alias("features"),
        col("churned").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
    )


def partitions_for(n_rows: int) -> int:
    """Return a partition count low enough that task overhead does not dominate a training iteration."""
    return max(1, math.ceil(n_rows / PARTITION_ROWS))


def _build_category_index(groups: DataFrame, column: str) -> CategoryIndex:
    non_null_df = groups.selectExpr(f"{column} AS value", "_n").filter(
        "value IS NOT NULL"
    )
    n_bytes = non_null_df.selectExpr(
        f"nvl(sum(octet_length(value) + {3 * FIELD_BYTES}), 0)"
    ).first()[0]
    return CategoryIndex.of(
        non_null_df.groupBy("value").agg(F.sum("_n").alias("n")), n_bytes
    )


def _with_category_indexes(
    matrix: DataFrame, categories: dict[str, CategoryIndex]
) -> DataFrame:
    for name, index in categories.items():
        matrix = index.look_up(matrix, name)
    return matrix


def _indexed(name: str) -> str:
    return sql_name(f"{name}_indexed")


def _known_categories_sql(categories: dict[str, CategoryIndex]) -> str:
    return (
        " AND ".join(f"{_indexed(name)} IS NOT NULL" for name in categories) or "true"
    )


def _overall_range(ranges: list[list[float | None]]) -> list[float]:
    bounds = [bound for min_max in ranges for bound in min_max if bound is not None]
    return [min(bounds, default=0.0), max(bounds, default=0.0)]
