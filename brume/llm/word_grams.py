"""Word n-grams of texts in any script, as numbers that are counted and looked up in bulk."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np

ORDER = 3
#: Stand before the first and after the last word of a text.
START, END = 0, 1
#: Characters and texts worked on at once.
_CHUNK = 4_000_000
_TEXTS = 50_000
#: Words whose numbers are kept between chunks.
_KNOWN = 500_000
#: Scripts written without spaces: Thai to Burmese, Khmer, kana, and Han.
_UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿\U00020000-\U0003ffff"
#: Words; digits, punctuation marks and characters of unspaced scripts count as words of their own.
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W\d_{_UNSPACED}]+|\S")


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        number = self[word] = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        return number


def gram_keys(words: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for each n-gram, given the numbers of its first words, second words, and so on."""
    key = np.full(len(words[0]), len(words), np.uint64)
    for column in words:
        key = (key ^ column.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
        key *= np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(29)
    return key


class Sequences:
    """Numbers the words of texts; made once per task."""

    def __init__(self):
        self.numbers = _Numbers()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of all texts between ``ORDER - 1`` starts and an end, and the words of each text."""
        if len(self.numbers) > _KNOWN:
            self.numbers.clear()
        parts, lengths = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = _WORD.findall(text)
            lengths[i] = len(words)
            parts += [np.full(ORDER - 1, START), np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)), [END]]
        return np.concatenate(parts).astype(np.int64, copy=False) if parts else np.zeros(0, np.int64), lengths


def chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of bounded size that cover all texts."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= _CHUNK or end - start == _TEXTS or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def grams_at(sequence: np.ndarray, last: np.ndarray, order: int) -> list[np.ndarray]:
    """The n-grams that end at the positions ``last``, one array for each of their words."""
    return [sequence[last - back] for back in range(order - 1, -1, -1)]
