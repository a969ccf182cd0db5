"""Packing by powers of two: no training sequence crosses a document.

A document's token ids are cut into pieces whose lengths are powers of two, the
longest first: as many of the longest allowed as fit, then one for each binary
digit of what is left.  Every piece is a sequence of its own, and sequences of
equal length share a bucket, so batches drawn from one bucket need no padding
and attention never reaches into another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.encoding import tokenizer_path, word_encoder
from tessera.llm.words import text_slices

LONGEST = 4096
END_OF_DOCUMENT = 2

PIECES = ("doc_id long, start long, length long, doc_tokens long, bucket int, tokens binary")


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """The power-of-two lengths that add up to ``tokens``, none above ``longest``."""
    rest = tokens % longest
    digits = [1 << k for k in reversed(range(longest.bit_length() - 1)) if rest >> k & 1]
    return [longest] * (tokens // longest) + digits


def power_of_two_pieces(docs: DataFrame, tokenizer: str | None = None,
                        longest: int = LONGEST, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    result has a row per piece: ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` (ids of the whole document), ``bucket`` (binary
    logarithm of the length), ``tokens`` (ids as little-endian unsigned 32-bit
    numbers) and ``sequence_id``, unique in the result.

    ``longest`` is a power of two.  ``end_id`` closes every document, so a null
    or empty text still gives one piece of one id.  Repeated rows are packed
    as often as they occur; an empty table gives no rows.  Each text is read
    where its file is, and nothing is shuffled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer or tokenizer_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for first, last in text_slices(batch["text"]):
                yield _pieces(batch["doc_id"][first:last],
                              *encoder.encode(batch["text"][first:last]), longest, end_id)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def _pieces(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, longest: int,
            end_id: int) -> pa.RecordBatch:
    ids = np.insert(ids.astype("<u4"), np.cumsum(counts), end_id)
    lengths = [piece_lengths(n + 1, longest) for n in counts.tolist()]
    per_doc = np.array([len(x) for x in lengths])
    length = np.concatenate([np.array(x, np.int64) for x in lengths])
    ends = np.cumsum(length)
    doc_start = np.repeat(np.cumsum(counts + 1) - (counts + 1), per_doc)
    borders = np.concatenate([[0], ends]).astype(np.int32) * 4
    tokens = pa.Array.from_buffers(pa.binary(), len(length),
                                   [None, pa.py_buffer(borders), pa.py_buffer(ids)])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(np.repeat(np.arange(len(counts)), per_doc))),
         pa.array(ends - length - doc_start), pa.array(length),
         pa.array(np.repeat(counts + 1, per_doc)),
         pa.array(np.log2(length).astype(np.int32)), tokens],
        names=["doc_id", "start", "length", "doc_tokens", "bucket", "tokens"])
