"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_lookup
from tillwise.runtime import checkpoint

EDGE_SCHEMA = "high long, low long"


class UnionFind:
    """Vectorized union-find over a fixed set of nodes."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._slots[left]
        right = self._slots[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its component's root (the minimum node), sorted by node."""
        root_nodes = self.nodes[self._roots]
        return pa.record_batch({"high": self.nodes, "low": root_nodes}).filter(
            self.nodes != root_nodes
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the (`high`, `low`) edge list to its `root`, the minimum node in its component.

    In each iteration, every task reduces its edges to stars, then each edge is redirected to the minimum neighbour
    of its lower endpoint (based on Kiveris et al., 2014). Paths shrink geometrically and the edge count never grows.
    To handle skew, the hub of a large component only goes through a partial aggregation and a salted join.
    """
    while True:
        edges = checkpoint(
            edges.repartition("high")
            .sortWithinPartitions("high", "low")
            .mapInArrow(_reduce_to_stars, EDGE_SCHEMA)
        )
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        roots = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), F.max("low").alias("rival")
        )
        if not roots.filter(F.col("root") != F.col("rival")).count():
            return roots.drop("rival")
        edges_with_roots = join_lookup(
            edges, roots.select(F.col("node").alias("low"), "root"), ["low"]
        )
        edges = edges_with_roots.select("high", F.col("root").alias("low"))


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of edges sorted by `high` to stars. Only a batch's highest node can carry over to the next."""
    carryover = pa.record_batch(
        {"high": np.empty(0, np.int64), "low": np.empty(0, np.int64)}
    )
    for batch in batches:
        num_edges = len(carryover) + len(batch)
        union_find = UnionFind(
            np.concatenate(
                [carryover["high"], batch["high"], carryover["low"], batch["low"]]
            )
        )
        union_find.join(np.arange(num_edges), np.arange(num_edges, 2 * num_edges))
        star_edges = union_find.links()
        yield star_edges[:-1]
        carryover = star_edges[-1:]
    yield carryover
