"""Compute the connected components of an edge list in a logarithmic number of iterations.

Iterations alternate pointer jumping (a join) with contraction within each task. These are the large-star and
small-star steps of Kiveris et al., "Connected components in MapReduce and beyond", 2014.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headpond.operators.salting import skew_safe_join
from headpond.session import stage_to_parquet

BATCHES_PER_CONTRACTION = 100
# Up to this many edges, contracting in a single partition is cheaper than one more distributed iteration.
FEW_LINKS = 100_000

_LINKS_SCHEMA = "node bigint, component bigint"


def _edges_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs, each rooted at the minimum node ID of its component."""
    if edge_batches := list(batches):
        nodes, endpoints = np.unique(
            np.stack(pa.Table.from_batches(edge_batches).columns), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(root, root[endpoints].max(0), root[endpoints].min(0))
            while (root[root] != root).any():
                root = root[root]
        is_leaf = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[is_leaf], "component": nodes[root][is_leaf]}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded chunks of edges into stars, leaving each node at most one outgoing edge per chunk."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CONTRACTION):
            yield from _edges_to_stars(chunk)

    return edges.mapInArrow(contract, _LINKS_SCHEMA)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = links.selectExpr("node", "1 AS parents").union(
        links.selectExpr("component", "0")
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("sum(parents) AS parents"), F.expr("count(*) AS mentions")
    )
    return degrees.filter("parents > 0 AND mentions > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum ID connected to it.

    The minimum node of each component is omitted from the ``node`` column.
    """
    links = stage_to_parquet(_contract_edges(edges))
    if links.count() <= FEW_LINKS:
        return stage_to_parquet(
            links.coalesce(1).mapInArrow(_edges_to_stars, _LINKS_SCHEMA)
        )
    links = stage_to_parquet(_contract_edges(links.repartition("node")))
    while not _is_star_forest(links):
        parents = links.groupBy(F.expr("node AS component")).agg(
            F.expr("min(component) AS grandparent")
        )
        compressed = skew_safe_join(links, parents, ["component"], "left").selectExpr(
            "node", "coalesce(grandparent, component)"
        )
        links = stage_to_parquet(
            _contract_edges(_contract_edges(compressed).repartition("node"))
        )
    return links


def with_component(
    rows: DataFrame, id_column: str, components: DataFrame, name: str
) -> DataFrame:
    """Add each row's component ID as column ``name``, defaulting to the row's own ID."""
    labelled = rows.join(
        components.withColumnRenamed("node", id_column), id_column, "left"
    )
    return labelled.selectExpr(
        "* EXCEPT (component)", f"coalesce(component, {id_column}) AS {name}"
    )
