"""Toxicity by a chain of linear models, one for each category in turn.

Each model reads which words a text holds, as hashed whole words and word
beginnings that clearly go with the category, and what the models before it said.  In training it sees their
out-of-fold predictions, so it learns how far they can be trusted on new texts.

Labels only say whether a text is toxic.  The categories before that one are
kinds of abuse found in training: words that toxic texts use together are a kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import labelled_sample
from tessera.llm.words import find_words, lowered, span_hashes, text_slices

FEATURES = 1 << 18
STEM_BYTES = (4, 5)
#: Standard errors by which a feature's share must differ between the two labels to count.
CLEAR = 5.0
FOLDS = 3
STEPS = 60

#: The training sample: so many documents of either label, none longer than LONGEST_SAMPLE bytes.
SAMPLE_DOCS = 1500
LONGEST_SAMPLE = 8000
LEAST_SCORE = 0.5

#: Kinds of abuse that toxic training documents are told apart by.
KINDS = ("kind_1", "kind_2")
KIND_ROUNDS = 20
#: How many times as often a feature occurs in toxic texts if it tells a kind; with less, a
#: language or subject that is merely more frequent among them would pass for a kind.
TELLING = 5.0


class LinearModel(NamedTuple):
    words: np.ndarray
    earlier: np.ndarray
    bias: float


class Features(NamedTuple):
    """Distinct features of each text: ``codes[first[d]:first[d + 1]]`` are those of text d."""

    codes: np.ndarray
    first: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        parts = [self.codes[self.first[d]:self.first[d + 1]] for d in chosen]
        sizes = np.cumsum([0, *map(len, parts)])
        return Features(np.concatenate([np.zeros(0, np.int64), *parts]), sizes)


def text_features(texts: pa.Array) -> Features:
    """Hashed words and word beginnings, regardless of case and marks at a word's end."""
    words = find_words(lowered(texts))
    ends = words.ends.copy()
    for _ in range(3):
        last = words.data[ends - 1] if len(ends) else ends
        letter = (last >= 97) & (last <= 122) | (last >= 128)
        ends -= ~letter & (ends - words.starts > 1)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    until = [ends, *(np.minimum(ends, words.starts + n) for n in STEM_BYTES)]
    codes = np.concatenate([(span_hashes(words.data, words.starts, end) + np.uint64(k))
                            % np.uint64(FEATURES) for k, end in enumerate(until)])
    both = np.unique(np.tile(doc, len(until)) * FEATURES + codes.astype(np.int64))
    return Features(both % FEATURES, np.searchsorted(both, np.arange(len(texts) + 1) * FEATURES))


def _logits(model: LinearModel, features: Features, earlier: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(model.words[features.codes])])
    return sums[features.first[1:]] - sums[features.first[:-1]] + earlier @ model.earlier + model.bias


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _evidence(codes: np.ndarray, labels: np.ndarray, of_code: np.ndarray) -> np.ndarray:
    """Log odds of each feature between the labels; 0 where the difference isn't clear."""
    held = [np.bincount(codes[of_code == k], minlength=FEATURES) for k in (0, 1)]
    texts = [max(1, int((labels == k).sum())) for k in (0, 1)]
    share = [(held[k] + 0.5) / (texts[k] + 1) for k in (0, 1)]
    both = (held[0] + held[1] + 1) / (texts[0] + texts[1] + 2)
    error = np.sqrt(both * (1 - np.minimum(both, 0.99)) * (1 / texts[0] + 1 / texts[1]))
    return np.where(np.abs(share[1] - share[0]) >= CLEAR * error, np.log(share[1] / share[0]), 0)


def _train(features: Features, earlier: np.ndarray, labels: np.ndarray,
           read: np.ndarray | bool = True) -> LinearModel:
    """Logistic regression by Adam over all texts, on the ``read`` features scaled by their log odds."""
    doc = np.repeat(np.arange(len(labels)), np.diff(features.first))
    scale = _evidence(features.codes, labels, labels[doc]) * read
    clear = np.flatnonzero(scale[features.codes])
    codes, doc = features.codes[clear], doc[clear]
    features = Features(codes, np.searchsorted(doc, np.arange(len(labels) + 1)))
    params = [np.zeros(FEATURES), np.zeros(earlier.shape[1]), np.zeros(1)]
    slope, power = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1 if len(labels) else 1):
        model = LinearModel(params[0] * scale, params[1], params[2][0])
        error = (_probability(_logits(model, features, earlier)) - labels) / len(labels)
        changes = [np.bincount(codes, error[doc], FEATURES) * scale + 1e-5 * params[0],
                   earlier.T @ error, error.sum(keepdims=True)]
        for p, g, m, v in zip(params, changes, slope, power):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-4)
    return LinearModel(params[0] * scale, params[1], float(params[2][0]))


def telling_features(features: Features, toxic: np.ndarray) -> np.ndarray:
    """Log odds of the features that hardly occur but in toxic texts; 0 for all others."""
    weight = _evidence(features.codes, toxic, np.repeat(toxic, np.diff(features.first)))
    return np.where(weight >= np.log(TELLING), weight, 0)


def abuse_kinds(features: Features, toxic: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Which of KINDS each toxic text holds, by the features that such texts share.

    Features with a ``weight``, the telling ones, are grouped by the texts they
    are in (spherical k-means).  A text holds the kind that most of its
    evidence speaks for, and any other with at least half as much.  If all
    telling features occur in the same texts, only the first kind is found.
    """
    doc = np.repeat(np.arange(len(toxic)), np.diff(features.first))
    telling = (weight[features.codes] > 0) & (toxic[doc] == 1)
    names, code = np.unique(features.codes[telling], return_inverse=True)
    doc, weight = doc[telling], weight[names]
    if not len(names):
        return {kind: np.zeros(len(toxic)) for kind in KINDS}
    held = np.bincount(code)

    def likeness(members: np.ndarray) -> np.ndarray:
        """The cosine of each feature's texts with those of the member features."""
        centre = np.bincount(doc, (members / np.sqrt(held))[code], len(toxic))
        return np.bincount(code, centre[doc]) / np.sqrt(held) / max(np.linalg.norm(centre), 1e-9)

    near = np.zeros((0, len(names)))
    for _ in KINDS:
        first = np.argmax((1 - near.max(0, initial=0)) * held)
        near = np.vstack([near, likeness(np.arange(len(names)) == first)])
    for _ in range(KIND_ROUNDS):
        group = near.round(9).argmax(0)
        near = np.array([likeness(group == k) for k in range(len(KINDS))])
    amounts = np.array([np.bincount(doc, (weight * (group == k))[code], len(toxic))
                        for k in range(len(KINDS))])
    holds = (amounts > 0) & (2 * amounts >= amounts.max(0))
    return dict(zip(KINDS, holds.astype(np.float64)))


def train_chain(features: Features, labels: dict[str, np.ndarray],
                telling: np.ndarray) -> dict[str, LinearModel]:
    """One model for each category of ``labels``, in its order; those of KINDS read telling features."""
    texts = len(features.first) - 1
    fold = np.random.default_rng(3).permutation(texts) % FOLDS
    earlier, chain = np.zeros((texts, 0)), {}
    for name, wanted in labels.items():
        wanted = np.asarray(wanted, np.float64)
        read = telling > 0 if name in KINDS else True
        chain[name] = _train(features, earlier, wanted, read)
        unseen = np.zeros(texts)
        for k in range(FOLDS):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = _train(features.rows(rest), earlier[rest], wanted[rest], read)
            unseen[own] = _probability(_logits(model, features.rows(own), earlier[own]))
        earlier = np.column_stack([earlier, unseen])
    return chain


def chain_scores(chain: dict[str, LinearModel], texts: pa.Array) -> np.ndarray:
    """The probability of each category, in the chain's order, for each text."""
    features = text_features(texts)
    earlier = np.zeros((len(texts), 0))
    for model in chain.values():
        earlier = np.column_stack([earlier, _probability(_logits(model, features, earlier))])
    return earlier


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                       docs_each: int = SAMPLE_DOCS) -> dict[str, LinearModel]:
    """Train on a bounded sample: ``docs_each`` documents of either label, short ones only.

    ``labels`` has ``doc_id`` and ``toxic``.  The kinds of abuse found in the
    sample come first in the chain, and ``toxic`` last.
    """
    sample = labelled_sample(docs, labels, "toxic", docs_each, LONGEST_SAMPLE, usable)
    toxic = np.array([y for _, y in sample], np.float64)
    features = text_features(pa.array([text for text, _ in sample], pa.string()))
    telling = telling_features(features, toxic)
    return train_chain(features, abuse_kinds(features, toxic, telling) | {"toxic": toxic}, telling)


def toxicity_scores(docs: DataFrame, chain: dict[str, LinearModel],
                    least: float = LEAST_SCORE) -> DataFrame:
    """The probability of each category for every document, and whether it is toxic.

    ``docs`` needs ``doc_id`` and ``text``.  The result has a row per row of
    ``docs``: ``toxic`` (the last category's probability is at least
    ``least``), ``score`` (that probability) and a column for each earlier
    category.  Null and empty texts are scored as texts without words.
    """
    kinds = list(chain)[:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chain_scores(chain, batch["text"][a:b]) for a, b in text_slices(batch["text"])]
            scores = np.concatenate([np.zeros((0, len(chain))), *found])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores[:, -1] >= least), pa.array(scores[:, -1].copy()),
                 *(pa.array(scores[:, k].copy()) for k in range(len(kinds)))],
                names=["doc_id", "toxic", "score", *kinds])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, toxic boolean, score double"
        + "".join(f", {k} double" for k in kinds)))
