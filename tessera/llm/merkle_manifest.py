"""A manifest that proves each row of a data set by its digest: trees of hashes.

The rows of a group (such as a language) are the leaves of one tree, in the order of
their ids.  Eight neighbours at a time are hashed into their parent until one node is
left, the group's root, and the roots of all groups make one more tree.  A row can then
be checked with the digests of its siblings on the way up alone.

Each level is one table.  A window over neighbouring places gives every node the nodes
at fixed distances before and behind it (``lag`` and ``lead``); which of them are
siblings follows from the node's slot in its run of eight and the run's length.  First
children, which see their whole run, hash the parents.  On the way back down, a parent
stands before its children in the window and hands them what lies above.  Windows hold a
bounded number of nodes however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import broadcast_if_small
from tessera.session import shared_dir

#: Children of a node.
FAN = 8
#: Runs in one window.
WINDOW_RUNS = 512
#: Rows of one partition have neighbouring positions; those of the next start here.
PARTITION_STEP = 1 << 33

STEP = "struct<left:string,right:string>"


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the joined parts; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values, each with its length in bytes, so that no two rows look alike."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text), F.lit(":"), text))
    return digest(*map(part, values))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the siblings of its ``proof`` lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: digest(step["left"], node, step["right"]))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order``) and ``total`` within each ``tree``.

    Spark sorts the rows into ranges; a place is the position in the range and what the
    ranges before it hold of the same tree.
    """
    order = ["tree", *order]
    ranged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    part = F.floor(F.col("at") / PARTITION_STEP)
    held = ranged.groupBy(part.alias("part"), "tree").agg(F.min("at").alias("first"), F.count("*").alias("n")).checkpoint()
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = broadcast_if_small(held.select(
        F.col("part").alias("p"), F.col("tree").alias("t"), "first", F.sum("n").over(tree).alias("total"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    same = (part == F.col("p")) & F.col("tree").eqNullSafe(F.col("t"))
    return (ranged.join(held, same).withColumn("place", F.col("at") - F.col("first") + F.col("before"))
            .drop("at", "p", "t", "first", "before"))


def _slot() -> Column:
    return F.col("place") % FAN


def _behind(window: Window) -> list[Column]:
    """The siblings behind a node, null beyond its run."""
    length = F.least(F.lit(FAN), F.col("total") - F.col("place") + _slot())
    return [F.when(_slot() + k < length, F.lead("node", k).over(window)) for k in range(1, FAN)]


def _ahead(window: Window) -> list[Column]:
    """The siblings before a node, the farthest first, null beyond its run."""
    return [F.when(_slot() >= k, F.lag("node", k).over(window)) for k in range(FAN - 1, 0, -1)]


def _parents(nodes: DataFrame) -> DataFrame:
    window = Window.partitionBy("tree", F.floor(F.col("place") / (FAN * WINDOW_RUNS))).orderBy("place")
    hashed = nodes.where("total > 1").select(
        "tree", "place", "total", digest("node", *_behind(window)).alias("parent"))
    return hashed.where(_slot() == 0).select(
        "tree", F.floor(F.col("place") / FAN).alias("place"), F.ceil(F.col("total") / FAN).alias("total"),
        F.col("parent").alias("node"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, level by level from the leaves up."""
    levels = [leaves]
    most = leaves.agg(F.max("total")).first()[0] or 0
    while most > 1:
        levels.append(_parents(levels[-1].select("tree", "place", "total", "node")).checkpoint())
        most = -(-most // FAN)
    return levels


def _handed_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``above``: what ``tops`` has for their tree, and the siblings on the way there.

    ``tops`` has a row per tree, ``top`` and ``above``, a struct with the array ``proof``.
    """
    parents = None
    for level in reversed(levels):
        nodes = (level.where("total = 1").join(tops, F.col("tree").eqNullSafe(F.col("top")), "left").drop("top"))
        if parents is not None:
            rows = (level.where("total > 1").withColumn("run", F.floor(F.col("place") / FAN))
                    .unionByName(parents, allowMissingColumns=True))
            # a parent has no place of its own here, so it comes before its first child
            window = Window.partitionBy("tree", F.floor(F.col("run") / WINDOW_RUNS)).orderBy("run", "place")
            above = F.last("above", ignorenulls=True).over(window)
            siblings = F.struct(F.concat_ws("", *_ahead(window)).alias("left"),
                                F.concat_ws("", *_behind(window)).alias("right"))
            found = (rows.withColumn("siblings", siblings).withColumn("above", above)
                     .where("place is not null").drop("run"))
            nodes = nodes.unionByName(found.withColumn("above", F.col("above").withField(
                "proof", F.concat(F.array("siblings"), "above.proof"))).drop("siblings"))
        parents = nodes.select("tree", F.col("place").alias("run"), "above")
    return nodes


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """The proof of every leaf.

    ``leaves`` has ``tree`` (the group, text or null), ``id``, ``leaf`` (its digest) and any
    other columns, which stay.  Added are ``subroot`` (the root of the group's tree),
    ``root`` (that of all groups, null first, then by their bytes) and ``proof``: for each
    level the joined digests of the siblings to the left and to the right.
    ``fold(leaf, proof)`` gives the root again.  A group of one row is its own subroot.

    Leaves stand by id, null first, and by digest where ids repeat, so reruns agree.  An
    empty table gives no rows.
    """
    shared_dir(leaves.sparkSession)
    carried = F.struct(*[c for c in leaves.columns if c != "tree"]).alias("row")
    stored = leaves.select("tree", F.col("id").alias("id"), F.col("leaf").alias("node"), carried).checkpoint()
    levels = _levels(_numbered(stored, ["id", "node"]).drop("id"))
    tops = levels[0].where("total = 1").select("tree", "node")
    for level in levels[1:]:
        tops = tops.union(level.where("total = 1").select("tree", "node"))
    upper = _levels(_numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "node"), ["row"]))
    root = upper[-1].where("total = 1").select(F.lit("").alias("top"), F.struct(
        F.col("node").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof")).alias("above"))
    subroots = _handed_down(upper, root)
    above = F.col("above").withField("subroot", F.col("node"))
    found = _handed_down(levels, subroots.select(F.col("row").alias("top"), above.alias("above")).checkpoint())
    return found.select("tree", "row.*", "above.subroot", "above.root", "above.proof")
