"""Chat formatting of reply trees: one conversation for each chosen root-to-leaf path.

Self-joins double the distance to each message's known ancestor, so a tree of
depth n takes log2(n) of them, on ids alone.  Paths are ranked by the mean score
of their messages; the texts join in only once the paths are chosen.

A turn reads ``### role``, a new line, the text, ``</turn>`` and a new line.
A backslash goes before every backslash and control string inside a text, so
the template can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

CONTROL = re.compile(r"\\|###|</turn>")
CONTROL_OR_LINE = re.compile(r"\\|###|</turn>|\n")
ESCAPED = re.compile(r"\\(.)", re.S)
TURN = re.compile(r"### ((?:[^\\\n]|\\.)*+)\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)

FORMATTED = ("tree_id long, leaf_id long, rank int, n_turns long, formatted string, "
             "loss_spans array<struct<begin int, end int>>")


def format_turns(turns: list[tuple[str, str]],
                 learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of the texts that a model learns to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"### {CONTROL_OR_LINE.sub(r'\\\g<0>', role)}\n"
        body = CONTROL.sub(r"\\\g<0>", text)
        parts += [head, body, "</turn>\n"]
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + 8
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in TURN.findall(formatted)]


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _ancestors(nodes: DataFrame) -> list[DataFrame]:
    """Tables of each message's ancestor 1, 2, 4, ... steps up, as far as there are any."""
    jumps = [nodes.where("parent_id is not null")
             .select("tree_id", "id", F.col("parent_id").alias("up")).checkpoint()]
    longest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while not jumps[-1].isEmpty():
        if 1 << len(jumps) - 1 > longest:
            raise ValueError("replies form a circle")
        last = jumps[-1]
        further = last.select("tree_id", F.col("id").alias("up"), F.col("up").alias("next"))
        jumps.append(last.join(further, ["tree_id", "up"])
                     .select("tree_id", "id", F.col("next").alias("up")).checkpoint())
    return jumps[:-1]


def reply_paths(nodes: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``id`` and ``above`` (steps from the leaf) of every path's messages."""
    parents = nodes.select("tree_id", F.col("parent_id").alias("id")).distinct()
    paths = (nodes.join(parents, ["tree_id", "id"], "left_anti")
             .select("tree_id", F.col("id").alias("leaf_id"), "id", F.lit(0).alias("above")))
    for k, jump in reversed(list(enumerate(_ancestors(nodes)))):
        both = F.array(F.struct("id", "above"),
                       F.struct(F.col("up").alias("id"), (F.col("above") + (1 << k)).alias("above")))
        paths = (paths.join(jump, ["tree_id", "id"], "left")
                 .select("tree_id", "leaf_id", F.explode(both).alias("m"))
                 .where("m.id is not null").select("tree_id", "leaf_id", "m.*"))
    return paths


def format_reply_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format each tree's paths, or only its ``best`` ones, as conversations.

    ``messages`` needs ``tree_id``, ``id``, ``parent_id`` (null for a root),
    ``role``, ``text`` and ``score``; other columns are ignored.  The result has
    a row per path: ``leaf_id``, ``rank`` (1 for the highest mean score, ties to
    the smaller leaf), ``n_turns``, ``formatted`` and ``loss_spans``, the code
    points that hold assistant texts.

    A null role or text is empty and a null score 0.  A reply to a message that
    is missing starts a path.  Rows that repeat an id count once, with their
    smallest role and text.  Messages with a null ``tree_id`` are one tree, and
    those with a null ``id`` are left out, as nothing tells them apart.  Replies
    in a circle raise a ValueError.  An empty table gives no rows.
    """
    shared_dir(messages.sparkSession)
    # inside a struct, null equals null, so the joins below keep the tree without an id
    tree = F.struct(F.col("tree_id").cast("long").alias("id")).alias("tree_id")
    content = (messages.where("id is not null")
               .groupBy(tree, F.col("id").cast("long").alias("id"))
               .agg(F.min(F.struct(
                   F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"),
                   F.col("parent_id").cast("long").alias("parent_id"),
                   F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))).alias("m"))
               .select("tree_id", "id", "m.*"))
    listed = content.select("tree_id", "id", "parent_id", "score").checkpoint()
    known = listed.select("tree_id", F.col("id").alias("parent_id"), F.lit(1).alias("known"))
    nodes = (listed.join(known, ["tree_id", "parent_id"], "left")
             .withColumn("parent_id", F.when(F.col("known") == 1, F.col("parent_id")))
             .drop("known"))
    paths = reply_paths(nodes)
    scores = (paths.join(listed.select("tree_id", "id", "score"), ["tree_id", "id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score")))
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))).drop("score")
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    turns = (paths.join(ranked, ["tree_id", "leaf_id"])
             .join(content.select("tree_id", "id", "role", "text"), ["tree_id", "id"])
             .groupBy("tree_id", "leaf_id", "rank")
             .agg(F.sort_array(F.collect_list(F.struct("above", "role", "text")), asc=False)
                  .alias("turns")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[(t["role"], t["text"]) for t in turns] for turns in batch["turns"].to_pylist()]
            made = [format_turns(r) for r in rows]
            spans = [[{"begin": a, "end": b} for a, b in s] for _, s in made]
            yield pa.RecordBatch.from_arrays(
                [batch["tree_id"], batch["leaf_id"], batch["rank"],
                 pa.array(map(len, rows), pa.int64()), pa.array([m[0] for m in made], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))],
                names=["tree_id", "leaf_id", "rank", "n_turns", "formatted", "loss_spans"])

    return turns.withColumn("tree_id", F.col("tree_id.id")).mapInArrow(write, FORMATTED)
