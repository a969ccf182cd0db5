"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, docs_each: int,
                    longest: int, usable: Column | None = None) -> list[tuple[str, int]]:
    """Up to ``docs_each`` texts of each label 0 and 1, none of over ``longest`` bytes.

    Documents are drawn by a hash of their id, so reruns agree.  ``usable`` is a
    condition on ``doc_id`` that holds documents back from training.  Null
    texts and labels are left out.  Only drawn ids meet the documents, so the
    texts are read once and not shuffled.
    """
    order = F.xxhash64("doc_id")
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    if usable is not None:
        known = known.where(usable)
    drawn = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(3 * docs_each)
             for k in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.octet_length("text") <= longest)
    found = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    rows = sorted(found.select(order.alias("order"), "doc_id", "text", "label").collect())
    return [(r.text, k) for k in (0, 1) for r in [r for r in rows if r.label == k][:docs_each]]
