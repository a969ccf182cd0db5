"""Exact top-k search by inner product, in three phases with one uniform threshold.

Each vector's components are dealt to lists, and every task holds one part of
one list, so it knows only a share of a score.  First, the tasks hand over their
highest shares; the exact scores of those vectors give a cutoff that the k-th
best surely reaches.  A score at the cutoff needs a share of at least the cutoff
divided by the number of lists, so, second, the tasks hand over all shares from
there on.  Third, the scores still unknown are resolved exactly.

Equal vectors are folded into one with their smallest ids, so a vector that many
rows share costs no more than others.  Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

LISTS = 2
#: Distinct query vectors searched at once; each task holds them and their cutoffs.
QUERY_BLOCK = 2048

PAIRS = "query int, item long"


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down to whole numbers.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), wide.alias("v"))
            .where("vec_id is not null and v is not null").where(finite)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale))))


def _rows(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _cuts(size: int) -> np.ndarray:
    """Where vectors of ``size`` components are cut into lists, none of which is empty."""
    return np.linspace(0, size, max(1, min(LISTS, size)) + 1).astype(int)


def _shares(batch: pa.RecordBatch, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each list in the batch: its items, and each query's share of the score with them."""
    lists = batch["list"].to_numpy()
    cuts = _cuts(queries.shape[1])
    for k in np.unique(lists):
        own = batch.filter(pa.array(lists == k))
        share = queries[:, cuts[k]:cuts[k + 1]].astype(np.float64) @ _rows(own["part"]).T.astype(np.float64)
        yield int(k), own["item"].to_numpy(), share


def _pairs(query: np.ndarray, item: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(item, pa.int64())],
                                      names=["query", "item"])


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10,
                     scale: int = 1024) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``.  Components are scaled and rounded down to whole numbers first.  The
    result has ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties
    go to the smaller id, and a query with fewer partners returns them all.

    Vectors that are null or hold a null or non-finite component take no part,
    and only vectors of equal length meet.  Rows that repeat an id with the same
    vector are one vector.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    scaled = scaled_vectors(vectors, scale).distinct()
    smallest = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    items = (scaled.withColumn("place", smallest).where(F.col("place") <= k + 1)
             .groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
             .withColumn("item", F.col("ids")[0]).checkpoint())
    queries = scaled.where(is_query)
    asked = (queries.groupBy("v").agg(F.min("vec_id").alias("query_item"))
             .withColumn("size", F.size("v")).checkpoint())
    parts = []
    for (size,) in asked.select("size").distinct().collect():
        own = items.where(F.size("v") == size)
        blocks = max(1, -(-asked.where(F.col("size") == size).count() // QUERY_BLOCK))
        block = F.pmod(F.xxhash64("query_item"), F.lit(blocks))
        for b in range(blocks):
            rows = asked.where((F.col("size") == size) & (block == b)).select("query_item", "v").collect()
            if rows:
                parts.append(_search_block(own, [r.query_item for r in rows],
                                           np.array([r.v for r in rows], np.int64), k))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.union(part)
    query_ids = (queries.withColumnRenamed("vec_id", "query_id")
                 .join(asked.select("v", "query_item"), "v").select("query_id", "query_item"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (query_ids.join(scores, "query_item").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_block(items: DataFrame, query_items: list[int], queries: np.ndarray,
                  k: int) -> DataFrame:
    """``query_item``, ``vec_id`` and ``score`` of the ``k`` + 1 best vectors for each query."""
    spark = items.sparkSession
    cuts = _cuts(queries.shape[1])
    lists = items.select("item", F.posexplode(F.array(*(
        F.slice("v", int(a) + 1, int(b - a)) for a, b in zip(cuts, cuts[1:])))).alias("list", "part"))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k_list, item, share in _shares(batch, queries):
                item = np.broadcast_to(item, share.shape)
                if k_list in kept:
                    share = np.concatenate([kept[k_list][0], share], 1)
                    item = np.concatenate([kept[k_list][1], item], 1)
                if share.shape[1] > k + 1:
                    top = np.argpartition(-share, k, axis=1)[:, :k + 1]
                    share, item = np.take_along_axis(share, top, 1), np.take_along_axis(item, top, 1)
                kept[k_list] = share, item
        for _, item in kept.values():
            yield _pairs(np.repeat(np.arange(len(item)), item.shape[1]), item.ravel())

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = np.einsum("ij,ij->i", queries[batch["query"].to_numpy()], _rows(batch["v"]))
                yield pa.RecordBatch.from_arrays([batch["query"], batch["ids"], pa.array(score)],
                                                 names=["query", "ids", "score"])

    def resolved(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(items, "item").select("query", "ids", "v")
                .mapInArrow(resolve, "query int, ids array<long>, score long"))

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    first = resolved(lists.mapInArrow(highest, PAIRS)).withColumn("place", place)
    cutoff = np.full(len(queries), -np.inf)
    for row in first.where(F.col("place") == k + 1).select("query", "score").collect():
        cutoff[row.query] = row.score
    least = (cutoff / (len(cuts) - 1) - 1e-9 * np.abs(cutoff) - 1e-6)[:, None]

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, item, share in _shares(batch, queries):
                query, place = np.nonzero(share >= least)
                yield _pairs(query, item[place])

    names = spark.createDataFrame(list(enumerate(query_items)), "query int, query_item long")
    exact = resolved(lists.mapInArrow(sufficient, PAIRS)).withColumn("place", F.rank().over(
        Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("place") <= k + 1)
    return (exact.join(F.broadcast(names), "query")
            .select("query_item", F.explode("ids").alias("vec_id"), "score"))
