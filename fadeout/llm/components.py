"""Assign each row to a connected component without materialising the full edge list.

Identical rows are first deduplicated into a single graph node. Each task emits only per-node link counts
and a spanning star for each component, so the output for a dense cluster is linear in its size.
"""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    lit,
    monotonically_increasing_id,
)

from fadeout.llm.staging import stage
from fadeout.operators.skew import salted_join
from fadeout.runtime import WorkingTables

LINK_COUNTS_SCHEMA = "node long, links long, root long"


class LinkCounter:
    """Task-local union-find that counts links per node and roots each component at its smallest node."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        order = np.argsort(nodes)
        self._nodes = nodes[order]
        self._copies = copies[order]
        self._rank = np.argsort(order)
        self._links = np.zeros(len(nodes), np.int64)
        self._root = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links by the indices of their endpoints. Each link must be passed only once."""
        left, right = self._rank[left], self._rank[right]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def table(self) -> pa.Table:
        """Return one ``LINK_COUNTS_SCHEMA`` row per linked node. ``links`` counts rows, including duplicates."""
        table = pa.table(
            {"node": self._nodes, "links": self._links, "root": self._nodes[self._root]}
        )
        return table.filter(self._links > 0)


def group_by_digest(df: DataFrame, content_col: str) -> DataFrame:
    """Return one row per non-null ``digest`` with its ``node`` id, ``n_rows``, ``first_id`` and content."""
    digest_groups = (
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            count("*").alias("n_rows"),
            F.min("id").alias("first_id"),
            first(content_col).alias(content_col),
        )
    )
    return stage(
        digest_groups.withColumn("node", monotonically_increasing_id()), "kinds"
    )


def with_components(
    df: DataFrame, digest_groups: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and the component's ``root`` node to rows with ``id`` and ``digest``.

    ``component_id`` is the smallest id in the component, and is null only if all of its ids are null.
    A row with a null digest forms a singleton component with a null ``root``.
    """
    link_counts = stage(link_counts, "tallies")
    digest_roots = (
        digest_groups.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(link_counts.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "n_rows",
            "first_id",
            "coalesce(links, 0) + n_rows - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    digest_roots = stage(digest_roots, "placed-kinds")
    components = digest_roots.groupBy("root").agg(
        F.min("first_id").alias("smallest"), count("*").alias("n_rows")
    )
    digest_components = salted_join(
        digest_roots.select("digest", "n_links", "root"), components, "root"
    )
    return salted_join(
        df, digest_components, "digest", "left", sizes=digest_groups
    ).select(
        *df.columns,
        "root",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("smallest", "id").alias("component_id"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for each node with an edge to another.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star, which
    takes a polylogarithmic number of iterations. Neighbourhoods are aggregated without being collected into
    lists, and each iteration's tables replace those of the previous one.
    """
    edges = edges.toDF("a", "b")
    with WorkingTables() as working_tables:
        for step in cycle([_large_star, _small_star]):
            canonical_edges = edges.filter("a != b").selectExpr(
                "greatest(a, b) AS high", "least(a, b) AS low"
            )
            edges = stage(canonical_edges.distinct(), "edges")
            endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
            nodes = endpoints.groupBy("node").agg(
                F.min("low").alias("root"), count("*").alias("n_rows")
            )
            nodes = stage(nodes, "nodes")
            working_tables.keep_only(edges, nodes)
            if nodes.filter("root < node AND n_rows > 1").isEmpty():
                return nodes.select("node", "root")
            edges = step(edges, nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges_with_root = salted_join(edges.withColumnRenamed("low", "node"), nodes, "node")
    return edges_with_root.selectExpr("high AS a", "root AS b")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_root = salted_join(
        edges.withColumnRenamed("high", "node"), nodes, "node"
    )
    return edges_with_root.selectExpr("if(low = root, node, low) AS a", "root AS b")
