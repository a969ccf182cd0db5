"""Exact token counts of a corpus for every context limit, from one histogram.

Documents are aggregated by encoded length.  The histogram has at most one row
per distinct length, which is at most the square root of twice the corpus's
tokens, and its suffix sums answer totals, quantiles and truncated totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import tokenizer_path, word_encoder
from tessera.llm.words import text_slices


def encoded_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens`` (ids of the whole text) of each document; a null text has 0."""
    path = tokenizer or tokenizer_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            found = [encoder.lengths(batch["text"][a:b]) for a, b in text_slices(batch["text"])]
            counts = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts)],
                                             names=["doc_id", "tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, tokens long"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals for each distinct length, from a table with the column ``tokens``.

    ``n_docs`` documents have exactly ``tokens`` ids.  ``docs_at_least`` and
    ``tokens_at_least`` are the suffix sums over this and longer lengths.
    ``truncated_total`` is what the corpus holds if each document is cut at
    this length, and ``quantile`` the share of documents that are no longer.
    For a limit between two lengths, take the next longer row and subtract
    ``docs_at_least`` for each id that the limit is shorter.

    Null lengths are ignored; an empty table gives no rows.
    """
    counts = (lengths.where(F.col("tokens").isNotNull())
              .groupBy("tokens").agg(F.count("*").alias("n_docs")))
    longer = Window.orderBy(F.desc("tokens"))
    everything = Window.partitionBy()
    sums = counts.select(
        "tokens", "n_docs",
        F.sum("n_docs").over(longer).alias("docs_at_least"),
        F.sum(F.col("n_docs") * F.col("tokens")).over(longer).alias("tokens_at_least"),
        F.sum("n_docs").over(everything).alias("all_docs"),
        F.sum(F.col("n_docs") * F.col("tokens")).over(everything).alias("all_tokens"))
    shorter = F.col("all_tokens") - F.col("tokens_at_least")
    return sums.select(
        "tokens", "n_docs", "docs_at_least", "tokens_at_least",
        (shorter + F.col("tokens") * F.col("docs_at_least")).alias("truncated_total"),
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs"))
         / F.col("all_docs")).alias("quantile"))
