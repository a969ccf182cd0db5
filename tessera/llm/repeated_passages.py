"""Removal of passages that an earlier document has already said.

A window is a fixed number of neighbouring words.  Documents are grouped into
blocks of about equal text by ranges of their id, so an earlier block holds only
smaller ids.
Three steps follow:

1. Confirm recurring passages.  Each block sends the hash of every distinct
   window to the shard that owns it, packed and sorted; the shard answers with
   one bit for each: does an earlier block have it?  A passage that very many
   documents share costs one hash for each block.
2. Compile automata.  Recurring windows that always stand together make a phrase,
   and each block builds an Aho-Corasick automaton that has each phrase once.
3. Locate every occurrence.  All documents of the block stream through its
   automaton, and the words of every phrase found in a later document than its
   owner go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, find_words, run_hashes, word_hashes

WINDOW = 13
#: Text bytes of a block, all of which one task holds.
BLOCK_BYTES = 8 << 20
#: Ranges of ids that are measured for each block; one range is never cut.
BLOCK_RANGES = 8
#: Text bytes whose windows one shard compares.
SHARD_BYTES = 24 << 20

EARLIER = -(2 ** 63)


class Windows(NamedTuple):
    """Every window of some documents; ``distinct`` has each hash once, sorted."""

    words: Words
    codes: np.ndarray  # the hash of each word
    start: np.ndarray  # the first word of each window
    doc: np.ndarray
    distinct: np.ndarray
    first: np.ndarray  # the first window of each distinct hash
    which: np.ndarray  # the distinct hash of each window


def document_windows(texts: pa.Array, width: int) -> Windows:
    words = find_words(texts)
    codes = word_hashes(words)
    runs = run_hashes(codes, width)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    start = np.flatnonzero(doc[:len(runs)] == doc[len(doc) - len(runs):])
    distinct, first, which = np.unique(runs[start], return_index=True, return_inverse=True)
    return Windows(words, codes, start, doc[start], distinct, first, which)


def _planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes byte plane by byte plane, as the upper planes compress well."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of sorted hashes, in rising order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def recurring_phrases(windows: Windows, earlier: np.ndarray,
                      doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases to search for, each once: its first window, its words and its owner.

    A window recurs if an earlier block has it (``earlier`` tells for each distinct
    window) or if it stands in documents of different ids.  Windows that follow each
    other wherever either of them stands make one phrase, so whoever has one of
    a phrase's windows has the whole phrase.  The owner is the smallest id that has it.
    """
    which, first = windows.which, windows.first
    if not len(which):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids = doc_ids[windows.doc]
    # documents stand in the order of their ids, so a window's first place has its smallest
    owner = np.where(earlier, EARLIER, ids[first])
    recurs = np.zeros(len(first), bool)
    recurs[which[owner[which] < ids]] = True

    joined = windows.doc[1:] == windows.doc[:-1]
    before = np.concatenate([[-1], np.where(joined, which[:-1], -1)])
    after = np.concatenate([np.where(joined, which[1:], -1), [-1]])

    def constant(neighbour: np.ndarray) -> np.ndarray:
        """Each distinct window's neighbour if it is the same everywhere, else -1."""
        found = neighbour[first]
        found[which[neighbour != found[which]]] = -1
        return found

    previous, following = constant(before), constant(after)
    goes_on = ((previous >= 0) & (following[previous] == np.arange(len(first)))
               & (owner[previous] == owner))
    heads = np.flatnonzero(~goes_on[which])
    sizes = np.diff(np.append(heads, len(which))) + WINDOW - 1
    wanted = recurs[which[heads]] & (first[which[heads]] == heads)
    return heads[wanted], sizes[wanted], owner[which[heads[wanted]]]


def compiled(phrases: Iterable[tuple[str, int, int]]) -> ahocorasick.Automaton | None:
    """An automaton of the phrases (text, words, owner)."""
    automaton = ahocorasick.Automaton()
    for phrase, size, owner in phrases:
        automaton.add_word(phrase, (size, owner))
    if not len(automaton):
        return None
    automaton.make_automaton()
    return automaton


def located(texts: list[str], words: Words, automaton: ahocorasick.Automaton,
            doc_ids: np.ndarray) -> np.ndarray:
    """Which words lie in a phrase that a document of smaller id owns."""
    marks = np.zeros(len(words.starts) + 1, np.int64)
    sizes = words.ends - words.starts + 1
    for doc, (text, doc_id) in enumerate(zip(texts, doc_ids.tolist())):
        found = [(at, size) for at, (size, owner) in automaton.iter(text) if owner < doc_id]
        if found:
            at, size = np.array(found).T
            first = words.first[doc]
            # a phrase ends on the space after its last word
            end = first + np.searchsorted(np.cumsum(sizes[first:words.first[doc + 1]]), at) + 1
            np.add.at(marks, end - size, 1)
            np.add.at(marks, end, -1)
    return np.cumsum(marks[:-1]) > 0


def repeated_words(windows: Windows, earlier: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Compile the block's recurring phrases and stream all its documents through them."""
    words = windows.words
    borders = [*(int(words.starts[f]) if f < len(words.starts) else len(words.data)
                 for f in words.first[:-1]), len(words.data)]
    # single spaces around all words, and one character for each byte
    texts = [b" ".join([b"", *words.data[a:b].tobytes().split(), b""]).decode("latin-1")
             for a, b in zip(borders, borders[1:])]
    places = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    heads, sizes, owners = recurring_phrases(windows, earlier, doc_ids)
    docs, begins = windows.doc[heads], windows.start[heads]
    shift = places[words.first[docs]]
    automaton = compiled((texts[doc][a:b + 1], size, owner) for doc, a, b, size, owner in zip(
        docs.tolist(), (places[begins] - shift).tolist(), (places[begins + sizes] - shift).tolist(),
        sizes.tolist(), owners.tolist()))
    if automaton is None:
        return np.zeros(len(windows.codes), bool)
    return located(texts, words, automaton, doc_ids)


def _without(words: Words, doc: int, removed: np.ndarray) -> str:
    """A document's text without its removed words; kept runs stay as they are."""
    begin, end = words.first[doc], words.first[doc + 1]
    kept = np.concatenate([[False], ~removed[begin:end], [False]])
    borders = np.flatnonzero(kept[1:] != kept[:-1]) + begin
    return b" ".join(words.data[words.starts[a]:words.ends[b - 1]].tobytes()
                     for a, b in zip(borders[::2], borders[1::2])).decode("utf-8")


def _block_bounds(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The last id of each block but the last, and the text bytes of all documents.

    Quantiles of the ids cut the documents into several ranges for each block, and
    neighbouring ranges make a block until it has its bytes.  The driver holds one
    number for each range.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    ranges = BLOCK_RANGES * -(-total // BLOCK_BYTES)
    if ranges <= BLOCK_RANGES:
        return np.zeros(0, np.int64), total
    doc_id = F.col("doc_id").cast("long")
    cuts = docs.select(F.percentile_approx(doc_id, [k / ranges for k in range(1, ranges)],
                                           F.lit(4 * ranges))).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            np.add.at(held, np.searchsorted(cuts, batch["doc_id"].to_numpy()), batch["size"].to_numpy())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["part", "size"])

    sizes = np.zeros(len(cuts) + 1, np.int64)
    known = docs.where(doc_id.isNotNull()).select(doc_id.alias("doc_id"), size.alias("size"))
    for part, held in (known.mapInArrow(measure, "part long, size long")
                       .groupBy("part").agg(F.sum("size")).collect()):
        sizes[part] = held
    bounds, held = [], 0
    for cut, size_before, size_after in zip(cuts.tolist(), sizes.tolist(), sizes[1:].tolist()):
        held += size_before
        if held + size_after > BLOCK_BYTES:
            bounds.append(cut)
            held = 0
    return np.array(bounds, np.int64), total


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word in a window of 13 words that also stands in a document of smaller id.

    ``docs`` needs ``doc_id`` and ``text``.  The result has a row per row of
    ``docs``: ``doc``, a struct of all its columns with the text cleaned,
    ``n_words`` and ``n_removed``.  Windows are judged on the texts as they come
    in.  A text that loses nothing stays as it is; else the runs of words that
    stay are joined by spaces.

    Documents with fewer than 13 words or a null text lose nothing.  Those with
    a null id take no part and have null counts.  Rows that repeat an id are not
    earlier than each other.  An empty table gives no rows.
    """
    bounds, total = _block_bounds(docs)
    shards = max(1, -(-total // SHARD_BYTES))
    schema = docs.select(F.struct("*").alias("doc"), F.lit(0).alias("block")).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc"].field("doc_id").cast(pa.int64()).fill_null(EARLIER).to_numpy()
            # documents without an id search nothing, so they are dealt out evenly
            block = np.where(ids == EARLIER, np.arange(len(ids)) % (len(bounds) + 1),
                             np.searchsorted(bounds, ids))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(block.astype(np.int32))],
                                             names=["doc", "block"])

    placed = docs.select(F.struct("*").alias("doc")).mapInArrow(place, schema)

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        _, _, windows = _sorted_windows(rows)
        owner = _shard_of(windows.distinct, shards)
        cuts = np.searchsorted(owner, np.arange(shards + 1))
        held = [k for k in range(shards) if cuts[k] < cuts[k + 1]]
        return pa.table({"shard": pa.array(held, pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(held), pa.int32()),
                         "hashes": pa.array([_planes(windows.distinct[cuts[k]:cuts[k + 1]])
                                             for k in held], pa.binary())})

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        hashes = [_from_planes(h) for h in rows["hashes"].to_pylist()]
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        again = np.zeros(len(every), bool)
        again[order[1:]] = every[order[1:]] == every[order[:-1]]
        ends = np.cumsum([len(h) for h in hashes])
        masks = [np.packbits(m).tobytes() for m in np.split(again, ends[:-1])]
        return pa.table({"block": rows["block"], "shard": rows["shard"],
                         "earlier": pa.array(masks, pa.binary())})

    def clean(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        docs, ids, windows = _sorted_windows(rows)
        owner = _shard_of(windows.distinct, shards)
        earlier = np.zeros(len(owner), bool)
        for shard, mask in zip(answers["shard"].to_pylist(), answers["earlier"].to_pylist()):
            begin, end = np.searchsorted(owner, [shard, shard + 1])
            earlier[begin:end] = np.unpackbits(np.frombuffer(mask, np.uint8), count=end - begin)
        removed = repeated_words(windows, earlier, ids)
        sums = np.concatenate([[0], np.cumsum(removed)])
        first = windows.words.first
        lost = sums[first[1:]] - sums[first[:-1]]
        texts = docs.field("text").to_pylist()
        for doc in np.flatnonzero(lost).tolist():
            texts[doc] = _without(windows.words, doc, removed)
        fields = list(docs.type)
        columns = [pa.array(texts, f.type) if f.name == "text" else docs.field(k)
                   for k, f in enumerate(fields)]
        return pa.table({"doc": pa.StructArray.from_arrays(columns, fields=fields),
                         "n_words": pa.array(np.diff(first), mask=ids == EARLIER),
                         "n_removed": pa.array(lost, mask=ids == EARLIER)})

    asked = placed.groupBy("block").applyInArrow(ask, "shard int, block int, hashes binary")
    answered = asked.groupBy("shard").applyInArrow(answer, "block int, shard int, earlier binary")
    result = (placed.select("doc").schema.add("n_words", "long").add("n_removed", "long"))
    return placed.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(clean, result)


def _sorted_windows(rows: pa.Table) -> tuple[pa.StructArray, np.ndarray, Windows]:
    """A block's documents by id, their ids, and their windows; a null id has none."""
    docs = rows["doc"].combine_chunks()
    if isinstance(docs, pa.ChunkedArray):
        docs = docs.chunk(0) if docs.num_chunks else pa.array([], docs.type)
    known = docs.field("doc_id").cast(pa.int64())
    ids = known.fill_null(EARLIER).to_numpy()
    order = np.argsort(ids, kind="stable")
    docs = docs.take(pa.array(order))
    ids = ids[order]
    texts = pa.compute.if_else(pa.array(ids == EARLIER), None, docs.field("text"))
    return docs, ids, document_windows(texts, WINDOW)
