"""A small convolutional network over the bytes of whole texts, in numpy.

Each byte is looked up as a short vector. Learned filters look at overlapping chunks of CHUNK bytes, one
every STEP bytes, so that every byte of a text is seen; each filter's strongest answer anywhere in the
text is kept, and a weighted sum of these gives one probability.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

CHUNK, STEP, DEPTH, FILTERS = 16, 4, 8, 32
#: Chunks hold this many steps, and so many steps of zeros part two texts.
SPAN = CHUNK // STEP


@dataclass
class Network:
    """Weights of a network; all are float32 arrays."""

    letters: np.ndarray  # (byte, depth)
    filters: np.ndarray  # (byte in the chunk and depth, filter)
    bias: np.ndarray  # (filter)
    weights: np.ndarray  # (filter)
    offset: np.ndarray  # (1)

    @classmethod
    def start(cls, seed: int, offset: float) -> Network:
        rng = np.random.default_rng(seed)
        arrays = (rng.normal(0, 0.5, (256, DEPTH)), rng.normal(0, (CHUNK * DEPTH) ** -0.5, (CHUNK * DEPTH, FILTERS)),
                  np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.array([offset]))
        return cls(*(a.astype(np.float32) for a in arrays))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, first, last): texts at whole steps with zeros between, and the steps where their chunks begin."""
    sizes = np.array([max(1, -(-len(t) // STEP)) for t in texts])
    last = np.cumsum(sizes + SPAN)  # past the zeros that follow a text
    data = b"".join(t.ljust(int(n) * STEP + CHUNK, b"\0") for t, n in zip(texts, sizes))
    return np.frombuffer(data, np.uint8), last - sizes - SPAN, last - SPAN


def answers(net: Network, data: np.ndarray) -> np.ndarray:
    """Every filter's answer to the chunk that begins at each step; the last SPAN - 1 steps begin none."""
    steps = net.letters[data].reshape(-1, STEP * DEPTH)
    # The part of a chunk in each of its steps is one product; shifted sums put the chunks together.
    parts = steps @ net.filters.reshape(SPAN, STEP * DEPTH, FILTERS).transpose(1, 0, 2).reshape(STEP * DEPTH, -1)
    chunks = len(steps) - SPAN + 1
    return sum(parts[i:i + chunks, i * FILTERS:(i + 1) * FILTERS] for i in range(SPAN)) + net.bias


def probability(net: Network, strongest: np.ndarray) -> np.ndarray:
    """The probability for texts with these strongest answers."""
    return 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ net.weights + net.offset)))


def strongest_answers(net: Network, text: bytes, strip: int = 1 << 14) -> np.ndarray:
    """Each filter's strongest answer in one text of any length, a strip at a time; strips overlap by a chunk."""
    best = np.full(FILTERS, -np.inf, np.float32)
    for at in range(0, max(len(text), 1), strip):
        data, _, last = laid_out([text[at:at + strip + CHUNK - STEP]])
        best = np.maximum(best, answers(net, data)[:min(int(last[0]), strip // STEP)].max(axis=0))
    return best


def score(net: Network, texts: list[bytes], strip: int = 1 << 14) -> np.ndarray:
    """One probability for each text."""
    best, waiting, size = np.empty((len(texts), FILTERS), np.float32), [], 0
    for i, text in enumerate(texts):
        if len(text) > strip:
            best[i] = strongest_answers(net, text, strip)
            continue
        waiting.append(i)
        size += len(text) + CHUNK
        if size >= strip:
            best[waiting] = _together(net, [texts[j] for j in waiting])
            waiting, size = [], 0
    if waiting:
        best[waiting] = _together(net, [texts[j] for j in waiting])
    return probability(net, best)


def _together(net: Network, texts: list[bytes]) -> np.ndarray:
    data, first, last = laid_out(texts)
    return np.maximum.reduceat(answers(net, data), np.stack([first, last], axis=1).reshape(-1), axis=0)[::2]


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 12, batch: int = 16, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit a network to 0/1 labels with Adam; only the strongest chunk of each filter passes a gradient on."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = Network.start(seed, float(np.log(share / (1 - share))))
    rng, arrays, step = np.random.default_rng(seed), net.arrays(), 0
    moments = [(np.zeros_like(a), np.zeros_like(a)) for a in arrays]
    for turn in range(rounds if len(texts) else 0):
        for chosen in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            step += 1
            gradients = _gradients(net, [texts[i] for i in chosen], labels[chosen])
            for array, gradient, (mean, square) in zip(arrays, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                size = rate * (1 - turn / rounds) / (1 - 0.9 ** step)
                array -= size * mean / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return net


def _gradients(net: Network, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    data, first, last = laid_out(texts)
    given = answers(net, data)
    where = np.stack([given[a:b].argmax(axis=0) + a for a, b in zip(first, last)])  # (text, filter)
    best = given[where, np.arange(FILTERS)]
    error = ((probability(net, best) - labels) / len(texts)).astype(np.float32)
    back = error[:, None] * net.weights * (best > 0)
    chunk = data[(where * STEP)[:, :, None] + np.arange(CHUNK)]  # (text, filter, byte)
    seen = net.letters[chunk].reshape(len(texts), FILTERS, -1)
    letters = np.zeros_like(net.letters)
    np.add.at(letters, chunk, (back[:, :, None] * net.filters.T).reshape(*chunk.shape, DEPTH))
    return [letters, np.einsum("tf,tfc->cf", back, seen), back.sum(axis=0), error @ np.maximum(best, 0), error.sum(keepdims=True)]
