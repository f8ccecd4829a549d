"""Connected components of an undirected graph."""

from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    shiftleft,
    spark_partition_id,
)

from tablecraft.operators.joins import Lookup
from tablecraft.sources.workspace import materialize, materialize_with_metrics

# One million edges at the default Arrow batch size.
BATCHES_PER_CHUNK = 100
# Up to this many edges, finishing in a single task is faster than one distributed star step.
FEW_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list (``a``, ``b``) to a ``component``, identified by its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the
    edge count. The number of iterations is polylogarithmic in component size, regardless of diameter.
    Before each iteration, every task reduces its own partition to stars in chunks of bounded size.
    """
    edges_df = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        chunk_bounds = {"first": F.min("chunk"), "last": F.max("chunk")}
        materialized_df, metrics = materialize_with_metrics(
            _compute_local_components(edges_df), edges=count("*"), **chunk_bounds
        )
        edges_df = materialized_df.drop("chunk")
        if metrics["first"] == metrics["last"]:
            break
        if metrics["edges"] <= FEW_EDGES:
            edges_df = materialize(
                _compute_local_components(edges_df.coalesce(1), metrics["edges"]).drop(
                    "chunk"
                )
            )
            break
        if _is_star_forest(edges_df):
            break
        edges_df = _small_star(materialize(_large_star(edges_df))).distinct()
    roots_df = edges_df.select(col("parent").alias("node"), "parent").distinct()
    return edges_df.union(roots_df).withColumnRenamed("parent", "component")


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's smallest parent, if there is one."""
    grandparent_lookup = Lookup.of(
        _get_min_parents(edges_df).withColumnRenamed("node", "parent"), "parent"
    )
    return grandparent_lookup.attach(edges_df).select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parent_lookup = Lookup.of(_get_min_parents(edges_df), "node")
    parents_df = (
        min_parent_lookup.attach(edges_df, "inner")
        .where("parent != smallest")
        .select("parent", "smallest")
    )
    return min_parent_lookup.table.union(parents_df).toDF("node", "parent")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    roles_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (name, as_child, as_parent)"
    )
    return (
        roles_df.groupBy("name")
        .agg(expr("sum(as_child) + max(as_parent) AS uses"))
        .where("uses > 1")
        .isEmpty()
    )


def _compute_local_components(
    edges_df: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Rewrite each chunk's edges so that nodes point to the smallest node of their component in that chunk."""

    def reduce_to_stars(batches):
        for chunk_id, chunk in enumerate(batched(batches, batches_per_chunk)):
            chunk_pdf = pd.concat(chunk)
            codes, node_ids = pd.factorize(
                pd.concat([chunk_pdf["node"], chunk_pdf["parent"]]), sort=True
            )
            endpoints = codes.reshape(2, -1)
            roots = np.arange(len(node_ids))
            while endpoints.size:
                np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(roots[roots], roots):
                    roots = roots[roots]
                endpoints = roots[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            is_child = roots != np.arange(len(node_ids))
            yield pd.DataFrame(
                {
                    "node": node_ids[is_child],
                    "parent": node_ids[roots[is_child]],
                    "chunk": chunk_id,
                }
            )

    stars_df = edges_df.mapInPandas(
        reduce_to_stars, edges_df.selectExpr("*", "0L AS chunk").schema
    )
    return stars_df.withColumn("chunk", shiftleft("chunk", 32) + spark_partition_id())
