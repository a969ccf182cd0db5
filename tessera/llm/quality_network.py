"""A small convolutional network over bytes that tells good documents from junk.

Learned filters slide over every byte of a text.  What they find is averaged in
overlapping chunks, a hidden layer reads each chunk, and the strongest answer
of each hidden unit anywhere in the document decides its probability.  So a
text of any length is read whole, and junk in one place is enough.

The network is plain numpy: it is trained on a bounded sample of labelled
documents on the driver (about 100 kB of weights) and scores inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import labelled_sample
from tessera.llm.words import text_slices

WIDTH = 5
FILTERS = 16
HIDDEN = 16
STRIDE = 128  # a chunk is two strides long
#: Text bytes scored at once, so that a processor's cache holds what the filters find.
SCORED_BYTES = 1 << 16
#: Documents that score less are junk.
LEAST_SCORE = 0.3

#: The training sample: so many documents of each label, none longer than LONGEST_SAMPLE bytes.
SAMPLE_DOCS = 800
LONGEST_SAMPLE = 6000
EPOCHS = 9


class Network(NamedTuple):
    filters: np.ndarray  # width x 256 x filters
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _fresh(seed: int) -> Network:
    draw = np.random.default_rng(seed)
    normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
    return Network(normal(WIDTH, 256, FILTERS, scale=0.5), np.zeros(FILTERS, np.float32),
                   normal(FILTERS, HIDDEN, scale=0.7), np.zeros(HIDDEN, np.float32),
                   normal(HIDDEN, scale=0.3), np.ones(1, np.float32))


def _found(net: Network, data: np.ndarray) -> np.ndarray:
    """What each filter finds at each byte; ``data`` is padded by WIDTH - 1 zero bytes."""
    size = len(data) - WIDTH + 1
    out = net.filters[0].take(data[:size], axis=0)
    for k in range(1, WIDTH):
        out += net.filters[k].take(data[k:k + size], axis=0)
    out += net.bias
    return np.maximum(out, 0, out=out)


def _chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, each padded with zero bytes to whole strides and one more; strides of each."""
    strides = np.array([-(-len(t) // STRIDE) + 1 for t in texts])
    joined = b"".join(t.ljust(n * STRIDE, b"\0") for t, n in zip(texts, strides.tolist()))
    return np.frombuffer(joined + b"\0" * (WIDTH - 1), np.uint8), strides


def _chunks(net: Network, data: np.ndarray, strides: np.ndarray) -> tuple[np.ndarray, ...]:
    """Filter means of every chunk, the bytes in each, and the first chunk of each text."""
    found = _found(net, data)
    text = data[:len(found)] > 0
    found *= text[:, None]
    sums = found.reshape(-1, STRIDE, found.shape[1]).sum(1)
    held = text.reshape(-1, STRIDE).sum(1)
    first = np.cumsum(strides) - strides
    last = np.zeros(len(sums), bool)
    last[first[1:] - 1] = last[-1] = True
    follow = np.roll(sums, -1, 0)
    follow[last] = 0
    more = np.roll(held, -1)
    more[last] = 0
    size = np.maximum(held + more, STRIDE // 4)
    return found, (sums + follow) / size[:, None], size, first, last


def network_scores(net: Network, texts: list[bytes]) -> np.ndarray:
    """The probability of the label 1 for each text."""
    data, strides = _chunked(texts)
    _, means, _, first, _ = _chunks(net, data, strides)
    strongest = np.maximum.reduceat(np.maximum(means @ net.hidden + net.hidden_bias, 0), first)
    return 1 / (1 + np.exp(-(strongest.astype(np.float64) @ net.out + net.out_bias)))


def _gradients(net: Network, texts: list[bytes], labels: np.ndarray,
               weights: np.ndarray) -> Network:
    data, strides = _chunked(texts)
    found, means, size, first, last = _chunks(net, data, strides)
    hidden = np.maximum(means @ net.hidden + net.hidden_bias, 0)
    doc = np.repeat(np.arange(len(texts)), strides)
    strongest = np.maximum.reduceat(hidden, first)
    score = 1 / (1 + np.exp(-(strongest @ net.out + net.out_bias)))
    error = ((score - labels) * weights / len(texts)).astype(np.float32)
    # only the chunk with a unit's strongest answer learns from the document
    back = (hidden == strongest[doc]) & (hidden > 0)
    back = back * (error[:, None] * net.out)[doc]
    of_means = back @ net.hidden.T / size[:, None]
    before = np.roll(of_means, 1, 0)
    before[0] = 0
    before[1:][last[:-1]] = 0
    of_found = np.repeat(of_means + before, STRIDE, 0) * (found > 0)
    live = np.flatnonzero(of_found.any(1))
    of_live = of_found[live]
    filters = np.zeros_like(net.filters)
    for k in range(WIDTH):
        codes = data[live + k].astype(np.int64) * FILTERS
        places = (codes[:, None] + np.arange(FILTERS)).ravel()
        filters[k] = np.bincount(places, of_live.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return Network(filters, of_live.sum(0), means.T @ back, back.sum(0),
                   strongest.T @ error, error.sum(keepdims=True))


def train_network(texts: list[bytes], labels: list[int], epochs: int = EPOCHS,
                  seed: int = 5) -> Network:
    """Train on whole texts with Adam; both labels count alike."""
    net, draw = _fresh(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    slope, power, step = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for rows in np.array_split(order, max(1, len(order) // 32)) if len(order) else []:
            step += 1
            rate = 0.02 * min(1, 2 * (1 - epoch / epochs))
            changes = _gradients(net, [texts[r] for r in rows], labels[rows], weights[rows])
            for p, g, m, v in zip(net, changes, slope, power):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return net


def fit_quality_network(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                        docs_each: int = SAMPLE_DOCS) -> Network:
    """Train on a bounded sample: ``docs_each`` documents of either quality, short ones only.

    ``labels`` has ``doc_id`` and ``quality``; ``usable`` is a condition on
    ``doc_id`` that holds the others back.  Without labels the network is untrained.
    """
    sample = labelled_sample(docs, labels, "quality", docs_each, LONGEST_SAMPLE, usable)
    return train_network([t.encode("utf-8") for t, _ in sample], [y for _, y in sample])


def batch_scores(net: Network, texts: pa.Array) -> np.ndarray:
    """The score of each text of an Arrow column; a null text is an empty one."""
    found = [network_scores(net, [(t or "").encode("utf-8") for t in texts[a:b].to_pylist()])
             for a, b in text_slices(texts, SCORED_BYTES)]
    return np.concatenate([np.zeros(0), *found])


def quality_scores(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is good, for every row.

    ``docs`` needs ``doc_id`` and ``text``, of which only the text is read for
    the score.  Null and empty texts get the score of an empty text.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(batch_scores(net, batch["text"]))],
                names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, score double"))


def keep_good(docs: DataFrame, net: Network, least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``least``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(batch_scores(net, batch["text"]) >= least))

    return docs.mapInArrow(keep, docs.schema)
