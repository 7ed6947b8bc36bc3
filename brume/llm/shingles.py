"""Hashed word shingles of texts, and signatures that similar shingle sets must share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

REMEMBERED = 400_000
#: Size classes of sets grow by this factor.
_GROWTH = 1.5
#: Odd multipliers, from the golden ratio and its like, that spread hashes over 64 bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xD6E8FEB86659FD93)
#: Tries with other groupings before even sparse groups are used.
_SEEDS = 8


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * _STIR
    values = (values ^ (values >> np.uint64(29))) * _SPREAD
    return values ^ (values >> np.uint64(32))


class Shingler(dict):
    """Distinct hashed shingles of ``width`` words; remembers the hashes of words.

    Only A-Z are lower-cased, and words end at ASCII white space. A text with fewer words
    is one shingle, one without words has none.
    """

    def __init__(self, width: int):
        super().__init__()
        self.width = width

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "replace").lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        if not width:
            return hashes
        count = len(words) - width + 1
        total = np.full(count, width, np.uint64)
        for i in range(width):
            total = (total + hashes[i : i + count]) * _SPREAD
            total ^= total >> np.uint64(31)
        return np.unique(total)


@dataclass(frozen=True)
class Signatures:
    """Signatures by the pigeonhole principle, for Jaccard similarities of ``percent`` or more.

    Two similar sets differ in few elements. Dealt by hash into more groups than that, some
    groups hold the same elements in both sets, and a group's content is its signature.
    Groups with fewer than two elements say little, so they are left out where a set has
    enough others; a set that has not is dealt again by another hash. Of two similar sets,
    the one that needs fewer tries finds a full group that the other has too. Of the full
    groups, in their order, a set needs one more than can differ: the first that two similar
    sets share comes behind groups that differ, in both.
    """

    percent: int

    def differences(self, total: int) -> int:
        """Most elements in which two similar sets of ``total`` elements together can differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def size_classes(self, size: int) -> list[tuple[int, int]]:
        """Number and upper size of the classes in which a set meets similar ones of its size or more."""
        number, low, found = 0, 1, []
        while 100 * size >= self.percent * low:
            high = max(low + 1, int(low * _GROWTH))
            if size < high:
                found.append((number, high - 1))
            number, low = number + 1, high
        return found

    def of(self, items: np.ndarray) -> np.ndarray:
        """The signatures of one set of hashes."""
        out = []
        for number, largest in self.size_classes(len(items)):
            apart = self.differences(len(items) + min(largest, 100 * len(items) // self.percent))
            if not apart:
                continue  # only equal sets are similar
            most = self.differences(2 * largest)
            groups = most + most // 4 + 2
            for seed in range(_SEEDS + 1):
                key = np.uint64((seed * 1000 + number + 1) * 0x632BE59BD9B4E019 % (1 << 64))
                stirred = mix(items ^ key)
                group = (stirred >> np.uint64(20)) % np.uint64(groups)
                order = np.argsort(group)
                starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
                counts = np.diff(np.r_[starts, len(items)])
                full = counts > 1
                enough = full.sum() > apart
                if enough:  # the rest would never be the first that two similar sets share
                    full[np.flatnonzero(full)[apart + 1 :]] = False
                label = group[order][starts]
                content = np.add.reduceat(stirred[order], starts)
                if seed == _SEEDS:
                    full[:] = True
                    empty = np.setdiff1d(np.arange(groups, dtype=np.uint64), label)
                    out.append(mix(empty * _SPREAD + key))
                out.append(mix(content[full] + label[full] * _SPREAD + key))
                if enough:
                    break
        return np.concatenate(out) if out else items[:0]
