"""Compute connected components while keeping the graph distributed, regardless of component size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galesift.llm.groups import GroupTable
from galesift.session import materialize

EDGE_SCHEMA = "node BIGINT, parent BIGINT"
ROWS_PER_TASK = 250_000


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Each row of ``links`` is an edge from a ``node`` to a smaller ``parent``. Two steps alternate until the edges form
    star graphs. First, edges are bucketed by their larger endpoint and each task contracts its edges into stars,
    which connects the parents of any node that has several. Then pointer jumping reassigns each node to its
    grandparent, which halves long chains. Neither step needs all children of a parent in one partition.
    """
    links = materialize(links)
    bucket = assign_bucket(F.col("node"), links.count(), links)
    while True:
        merged_df = materialize(
            links.groupBy(bucket).applyInArrow(_merge_edges, EDGE_SCHEMA)
        )
        endpoints_df = merged_df.selectExpr(
            "stack(2, node, parent, 0, parent, NULL, 1) AS (parent, grandparent, is_parent)"
        )
        parents = GroupTable(
            endpoints_df.groupBy("parent")
            .agg(
                F.min("grandparent").alias("grandparent"),
                F.count("grandparent").alias("n_above"),
                F.sum("is_parent").alias("members"),
            )
            .where("members > 0 OR n_above > 1"),
            ["parent"],
        )
        if not parents.table.where("n_above > 0").count():
            return merged_df.withColumnRenamed("parent", "root")
        links = parents.attach(merged_df, spread_by="node").selectExpr(
            "node", "nvl(grandparent, parent) AS parent"
        )


def assign_bucket(key: Column, n_rows: int, df: DataFrame) -> Column:
    """Hash keys into buckets, with at least one bucket per core and at most about `ROWS_PER_TASK` rows in each."""
    n_buckets = max(
        math.ceil(n_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce edges to a minimal set with the same components, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    is_child = nodes[roots] != nodes
    return pa.table({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _merge_edges(links: pa.Table) -> pa.Table:
    return build_star_edges(links["node"].to_numpy(), links["parent"].to_numpy())
