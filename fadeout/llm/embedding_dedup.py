"""Exact near-duplicate detection on embeddings using dual-tree traversal of a cover tree.

The index has two tiers. In the lower tier, distinct vectors are partitioned into *cells* of bounded size,
each a cover tree built by one task (:mod:`fadeout.llm.cover_tree`). In the upper tier, the cell roots are
grouped into a hierarchy with one table per level, which is traversed with joins. Each cell pair that cannot
be pruned by its covering radii becomes a task that continues the traversal down to individual points.

Cells are ordered by a small cover tree over ``N_PIVOTS`` sampled vectors. This only keeps cells compact and
never affects results. Pruning depends on the data: uniformly distributed high-dimensional vectors are all
roughly equidistant, which makes any exact search nearly quadratic in time. Disk usage stays bounded: cells
are shuffled at the input precision and their pairs are processed in *waves*, each of which shuffles a small
multiple of the table size and releases its shuffle files before the next one starts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, first, size, struct

from fadeout.functions.frames import union_all
from fadeout.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    group_by_digest,
    with_components,
)
from fadeout.llm.cover_tree import (
    CHORD_ERROR,
    CoverTree,
    chord_distance,
    dual_traversal,
)
from fadeout.llm.staging import stage
from fadeout.operators.skew import salted_join

CELL_VALUES = 2**19
N_PIVOTS = 1024
FAN_OUT = 16
# Cell pairs per wave: this many per cell or per core, whichever gives more.
WAVE_PER_CELL, WAVE_PER_CORE = 2, 4
# Tolerance for normalisation rounding error, so a pair whose cosine equals the threshold still matches.
COSINE_ERROR = 1e-15


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, cell_values: int = CELL_VALUES
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Vectors that
    are null, empty or zero, or contain a null or non-finite element, have no links, and vectors of different
    lengths are never linked. ``component_id`` is the smallest id in the connected component, and a row is
    kept if that is its own id. Duplicate rows are linked to each other and get the same result.
    """
    rows = _prepare_embeddings(embeddings)
    distinct_vectors = group_by_digest(rows, "embedding")
    link_counts = _map_cell_pairs(
        _build_cells(distinct_vectors, cell_values),
        threshold,
        _tally,
        LINK_COUNTS_SCHEMA,
    )
    return with_components(
        rows.drop("embedding"), distinct_vectors, link_counts
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.9, cell_values: int = CELL_VALUES
) -> DataFrame:
    """Return ``low_id``, ``high_id`` and ``cosine`` for every linked pair of distinct vectors.

    Identical vectors are deduplicated and represented by their smallest id.
    """
    cells = _build_cells(
        group_by_digest(_prepare_embeddings(embeddings), "embedding"), cell_values
    )
    pairs = _map_cell_pairs(
        cells, threshold, _find_pairs_in_cells, "a long, b long, cosine double"
    )
    return pairs.selectExpr(
        "if(a > b, b, a) AS low_id", "if(a > b, a, b) AS high_id", "cosine"
    )


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest = "struct(xxhash64(embedding), xxhash64(1, embedding))"
    return embeddings.selectExpr(
        "bigint(vec_id) AS id", f"if({is_valid}, {digest}, null) AS digest", "embedding"
    )


def _build_cells(distinct_vectors: DataFrame, cell_values: int) -> DataFrame:
    """Build one row per cell with its root ``centre`` and ``radius``, serialised ``tree`` and member arrays."""
    vector_type = distinct_vectors.schema["embedding"].dataType.simpleString()
    cells = (
        _assign_cells(distinct_vectors, cell_values)
        .groupBy("dims", "cell")
        .applyInArrow(
            _build_cell,
            "dims int, cell long, centre array<double>, radius double, tree binary, "
            f"vectors array<{vector_type}>, nodes array<long>, copies array<long>, ids array<long>",
        )
    )
    return stage(cells, "cells")


def _map_cell_pairs(
    cells: DataFrame,
    threshold: float,
    func: Callable[[pa.Table, float], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each candidate cell pair, passed as a table of two cells (one for a self-pair)."""
    pairs = _candidate_cell_pairs(
        cells.select("dims", "cell", "centre", "radius"),
        chord_distance(threshold) + CHORD_ERROR,
    )
    pairs = stage(pairs, "meetings")
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    n_waves = (
        pairs.count() // max(WAVE_PER_CELL * cells.count(), WAVE_PER_CORE * n_cores) + 1
    )
    exploded_pairs = pairs.withColumn(
        "cell", expr("explode(array_distinct(array(a, b)))")
    )

    def run_wave(wave_idx: int) -> DataFrame:
        pair_cells = exploded_pairs.filter(f"(a + b) % {n_waves} = {wave_idx}").join(
            cells.drop("centre", "radius"), ["dims", "cell"]
        )
        return stage(
            pair_cells.groupBy("dims", "a", "b").applyInArrow(
                lambda pair: func(pair, threshold), schema
            ),
            "wave",
        )

    return union_all([run_wave(wave_idx) for wave_idx in range(n_waves)])


def _assign_cells(distinct_vectors: DataFrame, cell_values: int) -> DataFrame:
    """Order vectors by their nearest pivot and partition them into cells of roughly equal size."""
    sample = (
        distinct_vectors.orderBy("digest")
        .limit(N_PIVOTS)
        .select("embedding")
        .toArrow()["embedding"]
    )
    pivots_by_dims = {
        points.shape[1]: CoverTree.build(points).points_in_order()
        for _, points in _unit_vectors(sample.combine_chunks())
    }

    @arrow_udf("long")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        nearest = np.zeros(len(vectors), np.int64)
        for indices, points in _unit_vectors(vectors):
            if (pivots := pivots_by_dims.get(points.shape[1])) is not None:
                nearest[indices] = (points @ pivots.T).argmax(axis=1)
        return pa.array(nearest)

    bucket = struct(
        size("embedding").alias("dims"), find_nearest_pivot("embedding").alias("guide")
    )
    bucketed = stage(
        distinct_vectors.select("*", bucket.alias("slot")).withColumnRenamed(
            "n_rows", "copies"
        ),
        "slotted",
    )
    running_count = F.sum("n_rows").over(
        Window.partitionBy("slot.dims").orderBy("slot.guide")
    )
    bucket_counts = (
        bucketed.groupBy("slot")
        .agg(count("*").alias("n_rows"))
        .withColumn("so_far", running_count)
    )
    position = "so_far - 1 - pmod(xxhash64(digest), n_rows)"
    return salted_join(bucketed, bucket_counts, "slot").withColumns(
        {
            "dims": col("slot.dims"),
            "cell": expr(f"({position}) * slot.dims div {cell_values}"),
        }
    )


def _candidate_cell_pairs(cells: DataFrame, max_distance: float) -> DataFrame:
    """Build a cell hierarchy per vector length and traverse it to find the candidate pairs ``a`` <= ``b``."""
    levels = [cells]
    max_cell = cells.agg(F.max("cell")).first()[0] or 0
    while max_cell := max_cell // FAN_OUT:
        sibling_window = Window.partitionBy("dims", "parent").orderBy("cell")
        parents = (
            levels[-1]
            .withColumn("parent", expr(f"cell div {FAN_OUT}"))
            .withColumn("first", first("centre").over(sibling_window))
            .groupBy("dims", col("parent").alias("cell"))
            .agg(
                first("first").alias("centre"),
                expr(f"max({_chord_distance_sql('first', 'centre')} + radius) radius"),
            )
        )
        levels.append(stage(parents, "level"))

    pairs = levels[-1].selectExpr("dims", "0L AS a", "0L AS b").distinct()
    for level in reversed(levels):
        for side in "ab":
            children = level.selectExpr(
                "dims", f"cell div {FAN_OUT} AS {side}", f"struct(*) AS child_{side}"
            )
            pairs = pairs.join(children, ["dims", side])
        min_distance = expr(
            f"{_chord_distance_sql('child_a.centre', 'child_b.centre')} - child_a.radius - child_b.radius"
        )
        pairs = pairs.filter(
            expr("child_a.cell <= child_b.cell") & (min_distance <= float(max_distance))
        )
        pairs = pairs.selectExpr("dims", "child_a.cell AS a", "child_b.cell AS b")
    return pairs


def _chord_distance_sql(left: str, right: str) -> str:
    return f"sqrt(reduce(zip_with({left}, {right}, (x, y) -> x - y), 0D, (total, d) -> total + d * d))"


def _unit_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct vector length."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        points = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scaling by a power of two is exact and prevents the norm from overflowing or underflowing.
        points = np.ldexp(
            points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1]
        )
        yield indices, points / np.linalg.norm(points, axis=1, keepdims=True)


def _build_cell(rows: pa.Table) -> pa.Table:
    ((_, points),) = _unit_vectors(rows["embedding"].combine_chunks())
    tree = CoverTree.build(points)
    source_columns = {
        "vectors": "embedding",
        "nodes": "node",
        "copies": "copies",
        "ids": "first_id",
    }
    members = {
        name: pa.ListArray.from_arrays([0, len(rows)], rows[source].combine_chunks())
        for name, source in source_columns.items()
    }
    root = {
        "dims": rows["dims"][:1],
        "cell": rows["cell"][:1],
        "centre": [points[0]],
        "radius": tree.radius[:1],
    }
    return pa.table(root | {"tree": [tree.to_bytes()]} | members)


def _links(cells: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the links between two cells, or within one, as indices into their concatenated points."""
    trees = [
        CoverTree.from_bytes(tree_bytes.as_py(), points)
        for tree_bytes, vectors in zip(cells["tree"], cells["vectors"])
        for _, points in _unit_vectors(vectors.values)
    ]
    offset = sum(len(tree.points) for tree in trees[:-1])
    for left_idx, right_idx, cosines in dual_traversal(
        trees[0], trees[-1], threshold - COSINE_ERROR
    ):
        is_ordered = left_idx < right_idx + offset
        yield left_idx[is_ordered], right_idx[is_ordered] + offset, cosines[is_ordered]


def _tally(cells: pa.Table, threshold: float) -> pa.Table:
    counter = LinkCounter(
        *(
            cells[name].combine_chunks().flatten().to_numpy()
            for name in ("nodes", "copies")
        )
    )
    for left_idx, right_idx, _ in _links(cells, threshold):
        counter.add(left_idx, right_idx)
    return counter.table()


def _find_pairs_in_cells(cells: pa.Table, threshold: float) -> pa.Table:
    ids = cells["ids"].combine_chunks().flatten()
    empty = np.zeros(0, int)
    left_idx, right_idx, cosines = map(
        np.concatenate, zip((empty, empty, np.zeros(0)), *_links(cells, threshold))
    )
    return pa.table(
        {"a": ids.take(left_idx), "b": ids.take(right_idx), "cosine": cosines}
    )
