"""Token ids of whole text columns with a word-based tokenizer.

The tokenizer drops white space and never joins text across it, so a text's
ids are those of its words in a row.  Each worker encodes a word once and then
looks it up, which is several times faster than encoding every text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

#: Words a worker remembers before it starts anew.  Few words are frequent, so more save little time.
MOST_WORDS = 100_000
TOKENIZER_FILE = "word_bpe_49k.json"

MARKS = ".,;:!?*%$&#|"


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    seen = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return [chr(b) if seen[b] else chr(256 + seen[:b].count(False)) for b in range(256)]


LETTERS = _byte_letters()


def _same_case(text: bytes) -> bytes:
    """A to Z in lower case, as the tokenizer has them, unless a control token may be there."""
    return text if b"<|" in text else text.lower()


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class WordEncoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.pieces: dict[str, list[int]] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _ids(self, word: str) -> list[int]:
        """The ids of one word.

        Letters followed by marks other than an apostrophe are two pieces to the
        tokenizer, so both are looked up; plain letters go straight to its
        vocabulary model.  Everything else takes the tokenizer's full way.
        """
        if (ids := self.pieces.get(word)) is not None:
            return ids
        stem = word.rstrip(MARKS)
        if stem and len(stem) < len(word) and stem.isalpha():
            return self._ids(stem) + self._ids(word[len(stem):])
        letters = stem.lower() if stem.isascii() else "".join(map(str.lower, stem))
        if stem.isalpha() and letters.isalpha() and is_normalized("NFC", stem):
            if not letters.isascii():
                letters = "".join(map(LETTERS.__getitem__, letters.encode("utf-8")))
            ids = [t.id for t in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self.pieces[word] = ids
        return ids

    def _learn(self) -> None:
        """Encode the words numbered since the last call."""
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.ends) + 1))[::-1]
        if not new:
            return
        found = [self._ids(w.decode("utf-8")) for w in new]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and how many words each text has."""
        if len(self.numbers) > MOST_WORDS:
            self.forget()
        number = self.numbers.__getitem__
        rows = [list(map(number, _same_case((t or "").encode("utf-8")).split()))
                for t in texts.to_pylist()]
        self._learn()
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        return np.fromiter(chain.from_iterable(rows), np.int64, int(counts.sum())), counts

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        words, counts = self._numbered(texts)
        sums = np.concatenate([[0], np.cumsum(np.diff(self.ends)[words])])
        ends = np.cumsum(counts)
        return sums[ends] - sums[ends - counts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        words, counts = self._numbered(texts)
        sizes = np.diff(self.ends)[words]
        after = np.cumsum(sizes)
        total = int(after[-1]) if len(after) else 0
        places = np.repeat(self.ends[words] - (after - sizes), sizes) + np.arange(total)
        sums = np.concatenate([[0], after])
        ends = np.cumsum(counts)
        return self.ids[places], sums[ends] - sums[ends - counts]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder, kept from task to task."""
    return WordEncoder(path)
