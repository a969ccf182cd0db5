"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart.  The vectors are sorted
by grid cells of that width on their leading principal dimensions, and the
sequence is cut into intervals of bounded size.  Only intervals whose boxes lie
within that distance meet, each pair in a task of its own, where both are halved
again and again and parts that are provably too far apart are skipped.  What is
left is compared exactly, in double precision.

Equal vectors are folded into one beforehand.  A task returns counts and a
spanning forest of what it found, so its output grows with its rows, not with
their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, forest
from tessera.session import shared_dir

PRINCIPAL = 8
GRID = 3
#: Vectors in an interval, of which a task holds two, and in a part that is compared whole.
INTERVAL = 8192
PART = 512
#: Vectors from which the principal dimensions are taken.
SAMPLE = 4096

LINKED = "rep long, weight long, root long"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors as doubles, without those that are null, zero or hold a null or non-finite component."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), wide.alias("v"))
            .where("vec_id is not null and v is not null").where(finite)
            .where(F.exists("v", lambda x: x != 0)))


def principal_axes(sample: np.ndarray, count: int) -> np.ndarray:
    """The leading principal dimensions of the sample, as orthonormal columns."""
    spread = np.cov(sample.T) if len(sample) > 1 else np.eye(sample.shape[1])
    return np.linalg.eigh(np.atleast_2d(spread))[1][:, ::-1][:, :count].copy()


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _far(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the boxes around two sets of projected vectors lie further apart than ``reach``."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return (gap * gap).sum() > reach * reach


def _halves(count: int) -> list[tuple[int, int]]:
    return [(0, count // 2), (count // 2, count)] if count > PART else [(0, count)]


def _near(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, least: float,
          reach: float, at: tuple[int, int] = (0, 0)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in two sequences whose vectors have a cosine of at least ``least``."""
    if _far(px, py, reach):
        return
    if max(len(x), len(y)) <= PART:
        i, j = np.nonzero(x.astype(np.float32) @ y.astype(np.float32).T >= least - 1e-4)
        sure = np.einsum("ij,ij->i", x[i], y[j]) >= least
        yield i[sure] + at[0], j[sure] + at[1]
        return
    for f, g in _halves(len(x)):
        for h, k in _halves(len(y)):
            yield from _near(x[f:g], y[h:k], px[f:g], py[h:k], least, reach, (at[0] + f, at[1] + h))


def _join_intervals(left: dict, right: dict | None, axes: np.ndarray, least: float,
                    reach: float) -> pa.RecordBatch:
    """Counts and links of the vectors in two intervals, or within one if ``right`` is None."""
    own = right is None
    right = left if own else right
    x, y = left["v"], right["v"]
    linked = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i, j in _near(x, y, x @ axes, y @ axes, least, reach):
        if own:
            i, j = i[i != j], j[i != j]
        linked[0][:] += np.bincount(i, right["n"][j], len(x)).astype(np.int64)
        if not own:
            linked[1][:] += np.bincount(j, left["n"][i], len(y)).astype(np.int64)
        if len(i):
            a, b = forest(np.concatenate([a, left["rep"][i]]), np.concatenate([b, right["rep"][j]]))
    reps = left["rep"] if own else np.concatenate([left["rep"], right["rep"]])
    counts = linked[0] if own else np.concatenate(linked)
    order = np.argsort(reps)
    root = reps.copy()
    root[order[np.searchsorted(reps, a, sorter=order)]] = b
    some = counts > 0
    return pa.RecordBatch.from_arrays([pa.array(reps[some]), pa.array(counts[some]),
                                       pa.array(root[some])], names=["rep", "weight", "root"])


def group_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and group them by their links.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    The result has a row per row of ``vectors``: ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id that links lead to, its
    own included) and ``kept`` (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components link with
    nothing, and vectors of different lengths don't link.  A row that repeats an
    id counts as a further vector.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    usable = usable_vectors(vectors)
    folded = (usable.groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("n"))
              .checkpoint())
    found = [_grid_join(folded.where(F.size("v") == r.size), r.size, r.n, least)
             for r in folded.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n")).collect()]
    linked = spark.createDataFrame([], LINKED)
    for part in found:
        linked = linked.union(part)
    linked = linked.checkpoint()
    counts = linked.groupBy("rep").agg(F.sum("weight").alias("weight"))
    groups = connected_components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    reps = (folded.join(counts, "rep", "left")
            .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
            .select("v", (F.col("n") - 1 + F.coalesce("weight", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "rep").alias("component_id")))
    ids = usable.join(reps, "v").select("vec_id", "n_links", "component_id")
    rest = (vectors.select(F.col("vec_id").cast("long"))
            .join(ids.select("vec_id").distinct(), "vec_id", "left_anti")
            .select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))
    return ids.union(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _grid_join(folded: DataFrame, size: int, count: int, least: float) -> DataFrame:
    """The join over distinct vectors of one length."""
    spark = folded.sparkSession
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) * (1 + 1e-9) + 1e-9
    sample = folded.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("v").collect()
    axes = principal_axes(_unit(np.array([r.v for r in sample])), min(PRINCIPAL, size))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = _unit(batch["v"].flatten().to_numpy().reshape(len(batch), size))
            cells = np.floor((unit @ axes[:, :GRID]) / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["rep"], batch["n"], pa.array([r.tobytes() for r in unit]),
                 pa.array(list(cells), pa.list_(pa.int32()))], names=["rep", "n", "unit", "cell"])

    cells = folded.select("rep", "n", "v").mapInArrow(
        project, "rep long, n long, unit binary, cell array<int>")
    intervals = max(1, -(-count // INTERVAL))
    placed = (cells.repartitionByRange(intervals, "cell", "rep")
              .withColumn("interval", F.spark_partition_id()).checkpoint())

    def box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shown = batch["interval"].to_numpy(), _matrix(batch["unit"]) @ axes
            for k in np.unique(at):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([shown[at == k].min(0).tolist()]),
                     pa.array([shown[at == k].max(0).tolist()])], names=["interval", "low", "high"])

    shown = placed.select("interval", "unit").mapInArrow(
        box, "interval int, low array<double>, high array<double>")
    dims = range(axes.shape[1])
    boxes = shown.groupBy("interval").agg(
        F.array(*(F.min(F.col("low")[d]) for d in dims)).alias("low"),
        F.array(*(F.max(F.col("high")[d]) for d in dims)).alias("high"))
    pairs = _close_intervals(boxes, reach)

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("rep") if len(rows) else rows
        sides = []
        for side in (0, 1):
            own = rows.filter(pa.compute.equal(rows["side"], side))
            if len(own):
                cell = _matrix(own["unit"].combine_chunks()) @ axes[:, :GRID]
                order = np.lexsort(np.floor(cell / reach).T[::-1])
                sides.append({"rep": own["rep"].to_numpy()[order], "n": own["n"].to_numpy()[order],
                              "v": _matrix(own["unit"].combine_chunks())[order]})
        own = key[0].as_py() == key[1].as_py()
        return pa.Table.from_batches([_join_intervals(
            sides[0], None if own else sides[1], axes, least, reach)])

    left = placed.join(pairs, placed.interval == pairs.a).select(
        "a", "b", F.lit(0).alias("side"), "rep", "n", "unit")
    right = placed.join(pairs.where("a < b"), F.col("interval") == F.col("b")).select(
        "a", "b", F.lit(1).alias("side"), "rep", "n", "unit")
    return left.union(right).groupBy("a", "b").applyInArrow(join, LINKED)


def _close_intervals(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of intervals whose boxes lie within ``reach``.

    Boxes meet by the cells they touch in the first dimension, so intervals
    that are far apart in it never meet.
    """
    touched = F.sequence(F.floor(F.col("low")[0] / reach), F.floor(F.col("high")[0] / reach) + 1)
    shown = boxes.withColumn("cell", F.explode(touched))
    gap = F.aggregate(
        F.arrays_zip(F.col("x.low").alias("p"), F.col("x.high").alias("q"),
                     F.col("y.low").alias("r"), F.col("y.high").alias("s")), F.lit(0.0),
        lambda total, d: total + F.pow(F.greatest(F.lit(0.0), d.p - d.s, d.r - d.q), F.lit(2)))
    return (shown.alias("x").join(shown.alias("y"), "cell")
            .where("x.interval <= y.interval").where(gap <= reach * reach)
            .select(F.col("x.interval").alias("a"), F.col("y.interval").alias("b")).distinct())
