"""Words of whole Arrow text columns, found and hashed without a loop over rows.

A word is a run of bytes other than space and the control characters 9 to 13.
UTF-8 never uses those bytes inside a character, so this splits exactly like
``[^\\x20\\x09-\\x0D]+`` does on the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once; a longer document is worked on alone.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of a run of documents; ``first[d]`` to ``first[d + 1]`` are those of document d."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``most`` bytes each."""
    sizes = np.diff(_buffer(texts)[1])
    at, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield at, row
            at, held = row, 0
        held += size
    if at < len(texts):
        yield at, len(texts)


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text array; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[ends[0]:ends[-1]], ends - ends[0]


def find_words(texts: pa.Array) -> Words:
    """Where the words of each text start and end, as positions in the joined bytes."""
    data, offsets = _buffer(texts)
    inside = ~_SPACE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    before[borders] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[borders[borders > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        _powers[:] = [np.concatenate([np.ones(1, np.uint64),
                                      np.cumprod(np.full(size, base, np.uint64))])
                      for base in (_BASE, _INVERSE)]
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
    powers, inverses = _power_tables(max(len(data), SLICE_BYTES))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(words: Words) -> np.ndarray:
    """The hash of each word, taken slice by slice to keep the sums small."""
    cuts = np.searchsorted(words.starts, np.arange(0, len(words.data) + SLICE_BYTES, SLICE_BYTES))
    parts = [np.zeros(0, np.uint64)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            at, until = words.starts[a], words.ends[b - 1]
            parts.append(span_hashes(words.data[at:until], words.starts[a:b] - at,
                                     words.ends[a:b] - at))
    return np.concatenate(parts)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` neighbours in ``hashes``, in order-sensitive combination."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out += hashes[k:k + count] * np.uint64(pow(_BASE, 2 * k + 1, 2**64))
    return mix(out)


def lowered(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in lower case and all else unchanged."""
    data, offsets = _buffer(texts)
    upper = (data >= 65) & (data <= 90)
    lower = np.where(upper, data + np.uint8(32), data).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(lower))
