"""Word pieces of a public vocabulary, and the ways to put words together from them.

Words are walked as a trie: a prefix that many words share is one node, so whatever is computed
for it (a probability, a best score) is computed once. The trie is built and walked one byte
deeper at a time over all words together, in numpy.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from fhirline.llm.words import _BASE, _BYTE_CODE, Words, mix
from fhirline.llm.worker_memory import kept

#: What begins every word in the vocabulary's pieces, in place of the space before it.
WORD_START = "▁".encode()
_INVERSE = pow(_BASE, -1, 2**64)


def default_vocabulary() -> str:
    """Path of the sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[bytes]:
    """The vocabulary's ordinary pieces in its own order: no control, unknown or single-byte ones."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i).encode() for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceTable:
    """Finds pieces by the hash of their bytes."""

    def __init__(self, pieces: list[bytes]):
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids, self.count = hashes[order], order, len(pieces)
        self.lengths = sorted({len(p) for p in pieces})
        self.may_be = np.zeros(1 << 20, bool)
        self.may_be[self.keys >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        total = sum(int(_BYTE_CODE[b]) * pow(_BASE, i, 2**64) for i, b in enumerate(piece)) % 2**64
        return int(mix(np.array([total], np.uint64))[0])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their ids."""
        hits = np.flatnonzero(self.may_be[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, hashes[hits]), len(self.keys) - 1)
        right = self.keys[at] == hashes[hits]
        return hits[right], self.ids[at[right]]


@dataclass
class Step:
    """All distinct prefixes of one length, the nodes of one level of the trie."""

    nodes: int
    #: (bytes back, nodes, the prefix each leaves when its last piece is taken off, pieces)
    endings: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
    words: np.ndarray  # the words that end here
    at: np.ndarray  # and their nodes


def walk(words: list[bytes], table: PieceTable) -> Iterator[Step]:
    """The levels of the trie of `words`, from prefixes of one byte on.

    Level d tells which pieces end each prefix of d bytes. A character that is no piece of its own
    counts as the piece `table.count`.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    alive, node = np.arange(len(words)), np.zeros(len(words), np.int64)
    sums: deque[np.ndarray] = deque([np.zeros(1, np.uint64)], maxlen=table.lengths[-1] + 4)
    parents: deque[np.ndarray] = deque(maxlen=table.lengths[-1] + 4)
    power, inverses = 1, deque([1], maxlen=table.lengths[-1] + 4)
    depth = 0
    while len(alive):
        letters = data[starts[alive] + depth]
        keys, sample, node = np.unique(node * 256 + letters, return_index=True, return_inverse=True)
        parent, last = keys // 256, keys % 256
        ahead = starts[alive[sample]] + depth + 1
        inside = depth + 1 < lengths[alive[sample]]
        whole = np.ones(len(keys), bool)  # the prefix ends with a whole character
        whole[inside] = data[ahead[inside]] & 0xC0 != 0x80
        own = sums[-1][parent] + _BYTE_CODE[last] * np.uint64(power)
        parents.append(parent)
        depth += 1
        endings, left, char = [], np.arange(len(keys)), np.zeros(len(keys), np.int64)
        known = ~whole
        for back in range(1, min(depth, max(table.lengths[-1], 4)) + 1):
            left = parents[-back][left]
            if back <= 4:  # how many bytes the last character has
                first = data[starts[alive[sample]] + depth - back] & 0xC0 != 0x80
                char[(char == 0) & first] = back
            if back in table.lengths:
                hashes = mix((own - sums[-back][left]) * np.uint64(inverses[-back]))
                hits, pieces = table.find(hashes)
                right = whole[hits]
                hits, pieces = hits[right], pieces[right]
                known[hits[char[hits] == back]] = True
                if len(hits):
                    endings.append((back, hits, left[hits], pieces))
            if back <= 4 and len(odd := np.flatnonzero(~known & (char == back))):
                endings.append((back, odd, left[odd], np.full(len(odd), table.count)))
        sums.append(own)
        power = power * _BASE % 2**64
        inverses.append(inverses[-1] * _INVERSE % 2**64)
        ended = lengths[alive] == depth
        yield Step(len(keys), endings, alive[ended], node[ended])
        alive, node = alive[~ended], node[~ended]


class WordMemory:
    """What was computed for words seen before, kept in the worker process from batch to batch.

    It forgets everything once it holds `limit` words, so its memory is bounded.
    """

    def __init__(self, width: int, dtype: str, limit: int = 1_000_000):
        self.limit, self.keys = limit, np.empty(0, np.uint64)
        self.values = np.empty((0, width), dtype)

    def values_of(self, words: Words, compute) -> tuple[np.ndarray, np.ndarray]:
        """(values, row of each word): `compute(list of distinct new words)` gives missing values."""
        distinct, sample, row = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        there = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        there[inside] = self.keys[at[inside]] == distinct[inside]
        values = np.empty((len(distinct), self.values.shape[1]), self.values.dtype)
        values[there] = self.values[at[there]]
        new = np.flatnonzero(~there)
        if len(new):
            values[new] = compute([words.text(i) for i in sample[new]])
            if len(self.keys) + len(new) > self.limit:
                self.keys, self.values = self.keys[:0], self.values[:0]
                at[new] = 0
            if len(new) <= self.limit:
                self.values = np.insert(self.values, at[new], values[new], axis=0)
                self.keys = np.insert(self.keys, at[new], distinct[new])
        return values, row


def word_memory(name: str, width: int, dtype: str) -> WordMemory:
    """This worker's memory for the values called `name`."""
    return kept(name, lambda: WordMemory(width, dtype, 1_000_000 // width))


def zipf_scores(count: int) -> np.ndarray:
    """Log-probabilities of pieces listed from the most to the least frequent, by Zipf's law."""
    shares = 1 / (np.arange(count) + 2.7)
    return np.log(shares / shares.sum())


def marked(words: Iterable[bytes]) -> list[bytes]:
    return [WORD_START + w for w in words]
