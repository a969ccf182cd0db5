"""Connected components of a large graph, by repeated local union-find.

Every task joins the links of its own partition and keeps one link per node, to
the smallest node it knows.  Nodes that some task tied to a smaller one leave
the graph; what other tasks said about them links the nodes that stay.  The
graph shrinks from round to round, and no task ever holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over the links: every node, and the smallest node tied to it."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))
    for x, y in zip(places[:len(a)].tolist(), places[len(a):].tolist()):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x < y:
            parent[y] = x
        else:
            parent[x] = y
    root = np.array(parent, np.int64)
    while (root[root] != root).any():
        root = root[root]
    return nodes, nodes[root]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        more = (batch["a"].to_numpy(), batch["b"].to_numpy())
        a, b = forest(np.concatenate([a, more[0]]), np.concatenate([b, more[1]]))
    a, b = forest(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links lead to) of every linked node.

    ``links`` has the long columns ``a`` and ``b``, neither null; direction,
    order and repeats don't matter.  An empty table gives no rows.
    """
    shared_dir(links.sparkSession)
    left, rounds = links.select("a", "b"), []
    while True:
        roots = left.mapInArrow(_joined, "node long, root long")
        known = (roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
                 .withColumn("component", F.array_min("roots")).checkpoint())
        rounds.append(known.select("node", "component"))
        left = (known.where(F.size("roots") > 1)
                .select(F.col("component").alias("a"), F.explode("roots").alias("b"))
                .where("a <> b"))
        if left.isEmpty():
            break
    found = rounds[0]
    for later in rounds[1:]:
        moved = later.select(F.col("node").alias("component"), F.col("component").alias("further"))
        found = (found.join(moved, "component", "left")
                 .select("node", F.coalesce("further", "component").alias("component")))
    return found
