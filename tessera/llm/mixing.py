"""Mixing of sources to target weights, in words, with exact quotas for every output shard.

A source's documents stand in a seeded random order, cut into blocks.  The mix
takes the source whole as often as its target allows and then a last part of
that order.  Which shard gets which blocks follows from a splitting tree: the
root holds all blocks, and every node deals its blocks of each source to its
two halves by one multivariate hypergeometric draw.  Each draw is seeded by its
node, so any task finds a block's shard by itself and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import find_words, text_slices
from tessera.session import shared_dir

ORDER_BITS = 48
#: The random order is searched for the last part's end in steps of so many bits.
STEP_BITS = 8
#: Documents of a source among which the last ones are picked one by one.
LAST_PICKS = 2000
#: No document has more words.
LONGEST = (1 << 63) - 1
BLOCK_DOCS = 64
MOST_BLOCKS = 1 << 20
#: Words of an output shard, which one task shuffles.
SHARD_WORDS = 1_000_000


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict:
    """Weights that repeat ``cycle`` over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[k % len(cycle)] for k, s in enumerate(ordered)}


def share_out(total: float, weights: dict, limits: dict) -> dict:
    """Split ``total`` by weight; what exceeds a limit goes to the others by weight."""
    targets, free, left = {}, set(weights), float(total)
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] >= limits[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in free}
        targets |= {s: float(limits[s]) for s in full}
        left -= sum(limits[s] for s in full)
        free -= full
    return targets


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words of the whole text; a null text has 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.diff(find_words(batch["text"][a:b]).first)
                     for a, b in text_slices(batch["text"])]
            sizes = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(sizes)],
                                             names=["doc_id", "source", "size"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
            .mapInArrow(count, "doc_id long, source string, size long"))


class Window(NamedTuple):
    """Where a source's last part is searched: ``1 << bits`` places of its order from ``at`` on.

    All documents from ``begin`` to ``at`` of at most ``longest`` words are taken.
    """

    begin: int
    at: int
    bits: int
    longest: int


class SplittingTree:
    """Deals blocks of several sources to ``shards`` (a power of two) equal shards."""

    def __init__(self, quotas: list[int], shards: int, seed: int) -> None:
        self.quotas, self.shards, self.seed = tuple(quotas), shards, seed
        self.left = lru_cache(maxsize=100_000)(self._left)
        self.shard = lru_cache(maxsize=100_000)(self._shard)

    def _left(self, node: int, quotas: tuple[int, ...]) -> tuple[int, ...]:
        """How many blocks of each source the first half of a node gets."""
        draw = np.random.default_rng([self.seed, node])
        half = sum(quotas) // 2
        return tuple(draw.multivariate_hypergeometric(quotas, half, method="marginals").tolist())

    def _shard(self, source: int, block: int) -> int:
        """The shard that gets the numbered block of a source."""
        node, quotas = 1, self.quotas
        while node < self.shards:
            left = self.left(node, quotas)
            if block < left[source]:
                node, quotas = 2 * node, left
            else:
                block -= left[source]
                node, quotas = 2 * node + 1, tuple(q - x for q, x in zip(quotas, left))
        return node - self.shards


def _last_part(items: DataFrame, wanted: dict, spark: SparkSession) -> tuple[dict, DataFrame]:
    """Where each source's last part ends in its order, and the documents picked beyond that.

    ``wanted`` has the words still to take by source number, and ``items`` each
    document's ``number``, ``order`` and ``size``.  A source takes every
    document in turn that fits in what it still wants, so in the end none of
    those left out fits.  Each step narrows the place where the words run out
    down to one of 256 intervals, until few documents are left to pick from.
    Behind them the search goes on among the documents that are short enough.
    """
    left, ends, later, picks = dict(wanted), {}, [], []
    open_ = {s: Window(0, 0, ORDER_BITS, LONGEST) for s in wanted}
    while open_:
        windows = spark.createDataFrame([(s, *w) for s, w in open_.items()],
                                        "number int, begin long, at long, bits int, longest long")
        inside = items.join(F.broadcast(windows), "number").where(
            "size between 1 and longest and order >= at and order - at < shiftleft(1L, bits)")
        step = F.expr(f"shiftright(order - at, greatest(bits - {STEP_BITS}, 0))").alias("step")
        sums = inside.groupBy("number", step).agg(F.count("*").alias("n"), F.sum("size")).collect()
        steps = {s: sorted(tuple(r)[1:] for r in sums if r.number == s) for s in open_}
        few = {s for s in open_ if sum(n for _, n, _ in steps[s]) <= LAST_PICKS}
        near = inside.where(F.col("number").isin([s for s in few if steps[s]]))
        for number, order, size in sorted(near.select("number", "order", "size").collect()):
            if size <= left[number]:
                left[number] -= size
                picks.append((number, order))
        for s, (begin, at, bits, longest) in list(open_.items()):
            if s not in few:
                for k, _, size in steps[s]:
                    if size > left[s]:
                        bits -= STEP_BITS
                        open_[s] = Window(begin, at + (k << bits), bits, longest)
                        break
                    left[s] -= size
                else:
                    at, few = 1 << ORDER_BITS, few | {s}
            if s in few:
                ends.setdefault(s, at)
                if begin:
                    later.append((s, begin, at, longest))
                behind = at + (1 << bits)
                if behind < 1 << ORDER_BITS and left[s] >= 1:
                    open_[s] = Window(behind, behind, ORDER_BITS, int(left[s]))
                else:
                    del open_[s]
    ranges = spark.createDataFrame(later, "number int, begin long, end long, longest long")
    taken = items.join(F.broadcast(ranges), "number").where(
        "size between 1 and longest and order >= begin and order < end")
    return ends, taken.select("number", "order").union(
        spark.createDataFrame(picks, "number int, order long"))


def mix_sources(docs: DataFrame, share: float = 1.5, most_repeats: float = 2.0,
                weights: dict | None = None, seed: int = 7,
                shard_words: int = SHARD_WORDS) -> DataFrame:
    """Draw a mix of ``share`` times the corpus's words, its sources near their targets.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  ``weights`` maps each source (None for null) to its weight and
    defaults to :func:`cycled_weights`; a target stops at ``most_repeats`` times
    its source's words.  The list of sources is the recipe and is held by the driver.

    The result has every row of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` and ``places``: one entry for each time the mix takes the
    document, with its ``shard`` and its ``position``, by which a shard is
    sorted to shuffle it.  Documents that the mix leaves out have no place.
    Rows that repeat a ``doc_id`` are drawn alike, a null or empty text has no
    words, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - ORDER_BITS)
    sized = word_sizes(docs).withColumn("order", order).checkpoint()
    sums = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sums.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = {r.source: r["size"] for r in sums}
    weights = weights or cycled_weights(list(sizes))
    targets = share_out(share * sum(sizes.values()), {s: weights[s] for s in sizes},
                        {s: most_repeats * n for s, n in sizes.items()})
    whole = [int(targets[r.source] // r["size"]) if r["size"] else 0 for r in sums]
    recipe = spark.createDataFrame(
        [(k, r.source, r["size"], targets[r.source], whole[k]) for k, r in enumerate(sums)],
        "number int, name string, source_size long, target double, whole int")
    rows = (sized.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name")))
            .drop("name"))
    rest = {k: targets[r.source] - whole[k] * r["size"] for k, r in enumerate(sums)}
    # rows that repeat an id are taken together
    items = rows.groupBy("number", "order").agg(F.sum("size").alias("size")).checkpoint()
    ends, picked = _last_part(items, {k: x for k, x in rest.items() if x >= 1}, spark)

    bits = [min(MOST_BLOCKS, max(1, r.n // BLOCK_DOCS)).bit_length() - 1 for r in sums]
    quotas = [(whole[k] + (k in ends)) << b for k, b in enumerate(bits)]
    wanted_shards = max(1, sum(targets.values()) / shard_words)
    shards = 1 << int(np.ceil(np.log2(min(wanted_shards, max(1, sum(quotas))))))
    picked = picked.withColumn("picked", F.lit(1))
    ends_of = spark.createDataFrame([(k, ends.get(k, 0), b) for k, b in enumerate(bits)],
                                    "number int, end long, bits int")
    copies = F.col("whole") + F.when(
        (F.col("order") < F.col("end")) | F.col("picked").isNotNull(), 1).otherwise(0)
    drawn = (rows.join(F.broadcast(ends_of), "number")
             .join(F.broadcast(picked), ["number", "order"], "left")
             .withColumn("copies", copies.cast("int")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = SplittingTree(quotas, shards, seed)
        for batch in batches:
            number, order, bits, copies = (batch[c].to_numpy() for c in
                                           ("number", "order", "bits", "copies"))
            row = np.repeat(np.arange(len(copies)), copies)
            ends = np.cumsum(copies)
            turn = np.arange(len(row)) - np.repeat(ends - copies, copies)
            block = (turn << bits[row]) + (order[row] >> (ORDER_BITS - bits[row]))
            shard = np.fromiter(map(tree.shard, number[row].tolist(), block.tolist()),
                                np.int32, len(row))
            position = (order[row] * np.int64(0x5851F42D4C957F2D)
                        + (turn + 1) * np.int64(0x14057B7EF767814F))
            places = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(shard), pa.array(position)],
                                           names=["shard", "position"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["size"], batch["source_size"],
                 batch["target"], places],
                names=["doc_id", "source", "size", "source_size", "target", "places"])

    return drawn.mapInArrow(place, "doc_id long, source string, size long, source_size long, "
                            "target double, places array<struct<shard int, position long>>")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, all columns, as often as the mix takes them.

    Each output shard lies in one partition, in its shuffled order.  The options
    are those of :func:`mix_sources`.
    """
    places = (mix_sources(docs, **options).where(F.size("places") > 0)
              .select(F.col("doc_id").alias("id"), "places").dropDuplicates(["id"]))
    rows = docs.select(F.struct("*").alias("doc"))
    placed = (rows.join(places, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("id")))
              .select("doc", F.explode("places").alias("place")))
    return (placed.repartition(F.col("place.shard"))
            .sortWithinPartitions("place.shard", "place.position").select("doc.*"))
