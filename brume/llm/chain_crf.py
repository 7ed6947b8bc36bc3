"""A two-state linear-chain conditional random field over words, in numpy.

State 1 marks the words to find. A word's features are itself and its beginnings; a
transition matrix ties neighbours. All sums run over log ratios of state 1 to state 0,
so one number per word is passed along the chain in either direction.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Sequence

import numpy as np

#: Size of the hashed feature table.
SLOTS = 1 << 18
PREFIXES = (4, 5, 6, 7, 8)
_MOST = 1 + len(PREFIXES)
REMEMBERED = 400_000
#: Chains are cut into blocks that run side by side.
_BLOCK = 1024
#: Words that training sums over at once.
_PIECE = 1 << 18


def features(word: str) -> list[int]:
    """Hashed slots of a word: the whole word and its beginnings, in lower case."""
    word = word.lower()
    parts = {word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)}
    return [zlib.crc32(p.encode("utf-8", "replace")) % SLOTS for p in parts]


def _pass(emission: np.ndarray, first: np.ndarray, trans: np.ndarray, forward: bool) -> np.ndarray:
    """Log ratios that reach each word from before (``forward``) or behind it, without its own.

    ``first`` marks the words whose chain begins there, in the direction of the pass. A ratio
    forgets its past at the rate ``keep``, so each block starts that many words earlier as
    make the rest vanish in double precision.
    """
    a = np.exp(trans if forward else trans.T)
    root = np.sqrt(a[0, 0] * a[1, 1]), np.sqrt(a[0, 1] * a[1, 0])
    keep = abs(root[0] - root[1]) / (root[0] + root[1])
    warm = int(np.ceil(38 / -np.log(min(max(keep, 1e-9), 0.97))))
    size = len(emission)
    blocks = -(-size // _BLOCK)
    at = np.arange(blocks) * _BLOCK
    out = np.zeros(blocks * _BLOCK)
    padded = np.concatenate([np.zeros(warm), emission, np.zeros(_BLOCK)])
    begins = np.concatenate([np.ones(warm, bool), first, np.ones(_BLOCK, bool)])
    before = np.zeros(blocks)
    for step in range(-warm, _BLOCK):
        place = at + step + warm
        arriving = np.where(begins[place], 0.0, before)
        if step >= 0:
            out[at + step] = arriving
        odds = np.exp(np.clip(arriving + padded[place], -60, 60))
        before = np.log((a[0, 1] + a[1, 1] * odds) / (a[0, 0] + a[1, 0] * odds))
    return out[:size]


def marginals(emission: np.ndarray, lengths: Sequence[int], trans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's probability of state 1 by forward-backward, and the two passes' ratios."""
    if not len(emission):
        return emission, emission, emission
    ends = np.cumsum(np.asarray(lengths)[np.asarray(lengths) > 0])
    first = np.zeros(len(emission), bool)
    first[np.r_[0, ends[:-1]]] = True
    last = np.zeros(len(emission), bool)
    last[ends - 1] = True
    ahead = _pass(emission, first, trans, True)
    behind = _pass(emission[::-1], last[::-1], trans, False)[::-1]
    return 1 / (1 + np.exp(-np.clip(ahead + emission + behind, -60, 60))), ahead, behind


class Vocabulary(dict):
    """Numbers words by first sight and keeps the slots of each, ``_MOST`` to a word."""

    def __init__(self):
        super().__init__()
        self._slots = array("i")

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        found = features(word)
        self._slots.extend(found + [SLOTS] * (_MOST - len(found)))
        return number

    def slots(self) -> np.ndarray:
        """One row per word; slot ``SLOTS`` stands for no feature."""
        return np.array(self._slots, np.int32).reshape(-1, _MOST)


def _pieces(chains: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole chains joined up to about ``_PIECE`` words: word numbers, marks, and chain lengths."""
    lengths = np.array([len(c) for c in chains])
    piece = np.cumsum(lengths) // _PIECE
    cuts = [np.flatnonzero(piece == n) for n in np.unique(piece)]
    joined = [(np.concatenate([chains[i] for i in own]), np.concatenate([marked[i] for i in own]), lengths[own]) for own in cuts]
    return [(ids, marks, own[own > 0]) for ids, marks, own in joined if len(ids)]


def _followers(lengths: np.ndarray) -> np.ndarray:
    """Positions of all words but the first of each chain."""
    return np.delete(np.arange(lengths.sum()), np.r_[0, np.cumsum(lengths)[:-1]])


def word_emissions(slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log ratio of each word of a vocabulary; ``weights`` end with the bias."""
    return weights[-1] + np.append(weights[:-1], 0.0)[slots].sum(axis=1)


def train(
    chains: Sequence[np.ndarray], marked: Sequence[np.ndarray], slots: np.ndarray, rounds: int = 25, ridge: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions that maximise the penalised likelihood of the marks.

    ``chains`` hold word numbers, ``slots`` the features of each number. Steps follow the
    gradient, scaled by each feature's share of the curvature. Sums run over one piece of
    the chains after another, so that memory hardly grows with them.
    """
    pieces, size, flat = _pieces(chains, marked), len(slots), slots.ravel()

    def by_slot(values: np.ndarray) -> np.ndarray:
        return np.bincount(flat, np.repeat(values, _MOST), SLOTS + 1)[:SLOTS]

    seen = by_slot(sum(np.bincount(ids, minlength=size) for ids, _, _ in pieces)) > 0
    weights, trans = np.zeros(SLOTS), np.zeros((2, 2))
    bias = np.log((sum(m.sum() for _, m, _ in pieces) + 1) / (sum(len(m) for _, m, _ in pieces) + 2))
    hits = np.zeros((2, 2))
    for _, marks, lengths in pieces:
        inside = _followers(lengths)
        hits += np.bincount(2 * marks[inside - 1] + marks[inside], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        scores = word_emissions(slots, np.append(weights, bias))
        miss, curve, expected = np.zeros(size), np.zeros(size), np.zeros(4)
        for ids, marks, lengths in pieces:
            emission = scores[ids]
            p, ahead, behind = marginals(emission, lengths, trans)
            miss += np.bincount(ids, marks - p, size)
            curve += np.bincount(ids, np.maximum(p * (1 - p), 0.02), size)
            inside = _followers(lengths)
            before, after = (ahead + emission)[inside - 1], (emission + behind)[inside]
            pairs = np.exp(np.clip(np.stack([0 * before, after, before, before + after]) + trans.reshape(4, 1), -60, 60))
            expected += (pairs / pairs.sum(0)).sum(1)
        gradient = by_slot(miss) - ridge * weights
        weights += gradient / (_MOST * by_slot(curve) + ridge) * seen
        step = np.log((hits + 5) / (expected.reshape(2, 2) + 5))
        trans = np.clip(trans + 0.3 * (step - step[0, 0]), -3, 3)
    weights[features("")] = 0
    return np.append(weights, bias), trans


class Emissions(dict):
    """Word to its log ratio, computed on first sight."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.bias, self.weights = float(weights[-1]), weights[:-1]

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = self.bias + float(sum(self.weights[s] for s in features(word)))
        return value
