"""Group near duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillwright.analytics.components import connected_components
from tillwright.functions.frames import broadcast_if_small, join_lookup
from tillwright.llm.frames import with_lookup_struct
from tillwright.session import checkpointed

EDGES_PER_TASK = 1_000_000
_EDGES_SCHEMA = "a long, b long"


def with_component(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component``, the minimum ``label`` in each node's connected component.

    ``nodes_df`` has a unique long ``node`` and a ``label``; ``edges_df`` connects node ``a`` to node ``b``. Each task
    first contracts its own edges to a forest. If at most ``edges_per_task`` edges remain in total, a single task
    finishes the contraction; larger graphs are contracted in distributed passes. Both paths give the same result.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_task:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    forest_df = checkpointed(
        edges_df.select("a", "b").mapInArrow(contract_edges, _EDGES_SCHEMA)
    )
    n_edges = forest_df.count()
    if not n_edges:
        return nodes_df.withColumn("component", col("label"))
    if n_edges <= edges_per_task:
        star_edges_df = forest_df.coalesce(1).mapInArrow(contract_edges, _EDGES_SCHEMA)
        roots_df = star_edges_df.selectExpr(
            "explode(array(a, b)) AS node", "b AS root"
        ).distinct()
    else:
        endpoints_df = forest_df.selectExpr("explode(array(a, b)) AS node").distinct()
        roots_df = connected_components(endpoints_df, forest_df, []).withColumnRenamed(
            "component", "root"
        )

    members_df = nodes_df.select("node", "label").join(
        broadcast_if_small(checkpointed(roots_df), 2 * n_edges), "node"
    )
    min_labels_df = members_df.groupBy("root").agg(F.min("label").alias("label"))
    labelled_df = join_lookup(
        members_df.drop("label"), broadcast_if_small(min_labels_df, n_edges), ["root"]
    )
    joined_df = with_lookup_struct(
        nodes_df,
        col("node"),
        checkpointed(labelled_df.selectExpr("node AS key", "label")),
        "group",
    )
    return joined_df.select(
        *nodes_df.columns, coalesce("group.label", "label").alias("component")
    )


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair from ``a`` and ``b`` and return the updated ``roots``. A set's root is its smallest element."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[union_find(np.arange(len(nodes)), *np.split(endpoints, 2))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
