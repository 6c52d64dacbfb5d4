"""Approximate nearest neighbour search over encoded rows, with cost linear in the row count.

Uses random-hyperplane locality-sensitive hashing (LSH). For each hash table, rows are sorted by signature
and split into blocks that are searched exactly. Signatures have enough bits to keep blocks compact as the
data grows, and neighbours split across blocks in one table usually share a block in another.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from fadeout.operators.skew import with_position

N_NEIGHBOURS = 5
BLOCK_ROWS = 1024
N_HASH_TABLES = 6
N_PLANES = 62
PLANE_SAMPLE_ROWS = 2000


def with_neighbours(
    df: DataFrame, seed: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a ``neighbours`` column to a DataFrame with ``inputs`` and a unique ``row_no``.

    Neighbours are structs of ``distance``, ``row_no`` and ``inputs``, nearest first, excluding the row itself.
    """
    signatures = df.select(
        "row_no", "inputs", posexplode(_lsh_signatures(df, seed)).alias("cut", "sides")
    )
    rows_per_table = f"(n_rows div {N_HASH_TABLES})"
    block_id = expr(
        f"position % {rows_per_table} * ceil({rows_per_table} / {block_rows}) div {rows_per_table}"
    )
    neighbours = (
        with_position(signatures, ["cut", "sides", "row_no"])
        .groupBy("cut", block_id.alias("block"))
        .applyInArrow(
            _make_block_search(),
            "origin long, distance double, row_no long, inputs array<double>",
        )
        .groupBy("origin")
        .agg(
            sort_array(collect_set(struct("distance", "row_no", "inputs"))).alias(
                "found"
            )
        )
        .select(
            col("origin").alias("row_no"),
            F.slice("found", 1, N_NEIGHBOURS).alias("neighbours"),
        )
    )
    return df.join(neighbours, "row_no", "left")


def _lsh_signatures(df: DataFrame, seed: int) -> Column:
    """Return one signature per hash table, with one bit per hyperplane. Planes follow a sample's distribution."""
    sample = (
        df.orderBy(xxhash64(lit(seed), "row_no"))
        .select("inputs")
        .take(PLANE_SAMPLE_ROWS)
    )
    sample, rng = np.array([row.inputs for row in sample]), np.random.default_rng(seed)
    normals = (sample - sample.mean(axis=0)).T @ rng.normal(
        size=(len(sample), N_HASH_TABLES * N_PLANES)
    )
    projections = np.sort(sample @ normals, axis=0)
    offsets = projections[
        (rng.beta(2, 2, projections.shape[1]) * len(sample)).astype(int),
        range(projections.shape[1]),
    ]

    @arrow_udf("array<long>")
    def compute_signatures(inputs: pa.Array) -> pa.Array:
        bits = inputs.flatten().to_numpy().reshape(len(inputs), -1) @ normals > offsets
        return pa.array(
            list(bits.reshape(-1, N_HASH_TABLES, N_PLANES) @ (1 << np.arange(N_PLANES)))
        )

    return compute_signatures("inputs")


def _make_block_search():
    """Return the block search as a closure, so Spark pickles it by value and executors don't need this package."""

    def search_block(block: pa.Table) -> pa.Table:
        rows = block.sort_by("row_no").select(["row_no", "inputs"])
        points = (
            rows["inputs"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        partial_sq_distances = (points**2).sum(axis=1) - 2 * points @ points.T
        np.fill_diagonal(partial_sq_distances, np.inf)
        k = min(N_NEIGHBOURS, len(points) - 1)
        query_indices = np.repeat(np.arange(len(points)), k)
        neighbour_indices = np.argpartition(partial_sq_distances, k, axis=1)[
            :, :k
        ].ravel()
        distances = np.linalg.norm(
            points[query_indices] - points[neighbour_indices], axis=1
        )
        neighbours = rows.take(neighbour_indices).add_column(
            0, "distance", pa.array(distances)
        )
        return neighbours.add_column(0, "origin", rows["row_no"].take(query_indices))

    return search_block
