"""Connected components of an undirected graph of any diameter.

The edges are rewritten by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) until each component is a star around its smallest
node, which takes a number of passes logarithmic in the component's size. Each step is a salted
aggregate and join, so the neighbours of a high-degree node never end up in a single task. Between
steps, each partition also contracts its edges with a local union-find, which saves most passes.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from trendmill.functions.aggregates import aliased_exprs
from trendmill.operators.salted import with_group_aggregates
from trendmill.runtime import materialize

# Each task flushes its union-find state at this many nodes to bound memory usage.
LOCAL_NODES = 1_000_000
LOCAL_EDGES = LOCAL_NODES // 4


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` rows mapping each node to the smallest node in its component.

    Root nodes have no row of their own. The edges are read twice.
    """
    links = edges_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    ).where("node <> root")
    # Larger partitions contract more edges, and a single partition converges in one pass.
    num_partitions = math.ceil(links.count() / LOCAL_EDGES) or 1
    while True:
        contracted_df = links.repartition(num_partitions).mapInArrow(
            _contract_edges, links.schema
        )
        links = materialize(contracted_df, "components")
        if num_partitions == 1:
            return links
        if _has_converged(links):
            return links.distinct()
        links = _small_star(_large_star(links.distinct()))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = links.selectExpr(
        "stack(2, node, root, root, node) AS (centre, node)"
    )
    min_exprs = {"root": "least(centre, node)"}
    with_root_df = with_group_aggregates(
        neighbours_df, "centre", "node", minima=min_exprs
    )
    return with_root_df.where("node > centre").select("node", "root")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return with_group_aggregates(
        links, "node", "root", minima={"smallest": "root"}
    ).selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    assignments_df = links.selectExpr(
        "stack(2, node, root, root, root) AS (member, claimed)"
    )
    conflicts_df = assignments_df.groupBy("member").agg(
        *aliased_exprs(disputed="min(claimed) <> max(claimed)")
    )
    return conflicts_df.where("disputed").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars with union-find, preserving connectivity."""
    parents: dict = {}

    def find(node):
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        star_edges = pa.record_batch(
            [nodes, [find(node) for node in nodes]], schema=schema
        )
        parents.clear()
        return star_edges

    for batch in batches:
        for node, root in zip(
            batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True
        ):
            min_root, max_root = sorted((find(node), find(root)))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= LOCAL_NODES:
            yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
