"""Removes passages that occur earlier in the corpus, by windows of words that double in length.

1. Windows of half the length come first. Each full window is represented by the half-length
   window in it with the smallest hash, so equal windows have equal representatives, and only
   about one half-length window in six is exchanged.
2. Those that are repeated, alone, are extended to twice the length. Their texts are read again
   and all full windows that they represent are compared by 128-bit digests.
3. Every word covered by a window that occurs earlier is removed.

What repeats within the texts that a task reads is settled there. A passage that is part of
very many documents thus reaches the exchange about once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brume.llm.shingles import mix
from brume.llm.staging import materialize

WINDOW = 20
#: Characters of text that a task works on at once.
PORTION = 8_000_000
#: Words whose hashes a task remembers before starting over; longer ones are hashed each time.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 40
_SECOND = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = value
        return value


def span_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive words, made of the hashes of its two halves."""
    if length == 1:
        return words
    half = (length + 1) // 2
    halves = span_hashes(words, half)
    count = max(0, len(words) - length + 1)
    return mix(mix(halves[:count]) + halves[length - half :][:count])


class Windows:
    """All windows of some texts: which text and word they start at, and their representatives."""

    def __init__(self, words: list[list[bytes]], length: int, known: _Hashes):
        if len(known) > REMEMBERED:
            known.clear()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.hashes = np.fromiter((known[w] for text in words for w in text), np.uint64, int(sizes.sum()))
        self.length, half = length, (length + 1) // 2
        begins = np.cumsum(sizes) - sizes
        text = np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(text)) - begins[text]
        self.at = np.flatnonzero(start + length <= sizes[text])
        self.text, self.start = text[self.at], start[self.at]
        halves = span_hashes(self.hashes, half)
        if len(self.at):
            near = np.lib.stride_tricks.sliding_window_view(halves, length - half + 1)
            self.place = self.at + near[self.at].argmin(axis=1)
            self.representative = halves[self.place].view(np.int64)
        else:
            self.place, self.representative = self.at, self.at

    def digests(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit hashes of the chosen windows."""
        return tuple(
            span_hashes(words, self.length)[self.at[chosen]].view(np.int64) for words in (self.hashes, mix(self.hashes ^ _SECOND))
        )


def _portions(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``PORTION`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + PORTION)))
            yield batch.slice(start, end - start)
            start = end


def _words(texts: pa.Array) -> list[list[bytes]]:
    return [(t or "").encode("utf-8", "replace").split() for t in texts.to_pylist()]


def _lists(owner: np.ndarray, values: np.ndarray, owners: int) -> pa.ListArray:
    """The ``values`` of each owner; both are sorted by owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(owners + 1)), pa.int32()), pa.array(values))


def _repeated_halves(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``twin`` and ``halves``: per document its representatives that occur more than once."""

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in _portions(batches, 2):
            windows = Windows(_words(batch.column(2)), length, known)
            place, first = np.unique(windows.place, return_index=True)
            text, half = windows.text[first], windows.representative[first]
            _, number, times = np.unique(half, return_inverse=True, return_counts=True)
            again = times[number] > 1
            found = []
            for rows in (again, ~again):
                owner, value = text[rows], half[rows]
                order = np.lexsort((value, owner))
                owner, value = owner[order], value[order]
                new = np.r_[True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])][: len(value)]
                found.append(_lists(owner[new], value[new], batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], names=["id", "twin", "again", "once"])

    found = materialize(
        texts.select("id", "twin", "text").mapInArrow(represent, "id long, twin int, again array<long>, once array<long>"), "halves"
    )
    every = found.select(F.explode(F.concat("again", "once")).alias("half"))
    repeated = every.groupBy("half").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("half")
    # A half that is repeated where it was read needs no look-up, so no value is looked up very often.
    met = found.select("id", "twin", F.explode("once").alias("half")).join(repeated, "half")
    settled = found.where(F.size("again") > 0).select("id", "twin", F.col("again").alias("halves"))
    lists = met.groupBy("id", "twin").agg(F.collect_list("half").alias("halves")).unionByName(settled)
    return lists.groupBy("id", "twin").agg(F.flatten(F.collect_list("halves")).alias("halves"))


def _repeated_windows(candidates: DataFrame, length: int) -> DataFrame:
    """``id``, ``twin`` and ``windows``: runs (first and last start) of windows that occur earlier."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in _portions(batches, 2):
            windows = Windows(_words(batch.column(2)), length, known)
            halves = batch.column(3)
            owner = np.repeat(np.arange(batch.num_rows), halves.value_lengths().to_numpy())
            alive = np.unique(_tagged(owner, halves.flatten().to_numpy()))
            chosen = np.flatnonzero(np.isin(_tagged(windows.text, windows.representative), alive))
            one, two = windows.digests(chosen)
            ids, twins = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            text, start = windows.text[chosen], windows.start[chosen]
            order = np.lexsort((start, text, twins[text], ids[text], two, one))
            one, two, text, start = one[order], two[order], text[order], start[order]
            new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])][: len(one)]
            # Equal rows of one document have the same place in the corpus; neither is the earlier one.
            first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else new
            same = (ids[text] == ids[text[first]]) & (twins[text] == twins[text[first]]) & (start == start[first])
            later = np.flatnonzero(~same)
            later = later[np.lexsort((start[later], text[later]))]
            run = np.r_[True, (np.diff(start[later]) != 1) | (np.diff(text[later]) != 0)][: len(later)]
            begin, end = later[run], later[np.r_[run[1:], True][: len(later)]]
            # Settled runs go along under keys of their own.
            key = mix((ids[text[begin]] + start[begin]).astype(np.uint64)).view(np.int64)
            rows = np.r_[np.flatnonzero(new), begin]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[one[new], key]), pa.array(np.r_[two[new], key]),
                    pa.array(ids[text[rows]]), pa.array(twins[text[rows]]), pa.array(start[rows].astype(np.int32)),
                    pa.array(np.r_[np.full(new.sum(), -1), start[end]].astype(np.int32)),
                ],
                names=["one", "two", "id", "twin", "start", "last"],
            )

    compared = candidates.select("id", "twin", "text", "halves").mapInArrow(
        compare, "one long, two long, id long, twin int, start int, last int"
    )
    earlier = F.rank().over(Window.partitionBy("one", "two").orderBy("id", "twin", "start"))
    found = compared.withColumn("place", earlier).where("place > 1 OR last >= 0")
    run = F.struct("start", F.greatest("start", "last").alias("last"))
    return found.groupBy("id", "twin").agg(F.collect_set(run).alias("windows"))


def _tagged(owner: np.ndarray, half: np.ndarray) -> np.ndarray:
    return mix(half.view(np.uint64) + mix(owner.astype(np.uint64)))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Removes the words of each document that are part of a passage met earlier.

    A window is ``window`` consecutive words of one document (parted by ASCII white space). It
    occurs earlier if the same words also start in a document with a smaller ``doc_id``, or
    further up in the same one. All windows are judged on the input. Columns: ``doc_id``,
    ``n_words``, ``n_removed``, ``kept_sha256`` (the digest of the words that stay, joined by
    one space) and, unless ``with_text`` is false, those words as ``text``.

    A null or blank text has no words. A null ``doc_id`` comes after all others. Of rows that
    share a ``doc_id``, equal ones get equal results (none is earlier than the other), and the
    others follow each other in an order that their texts decide.
    """
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.hash("text").alias("twin"), "text"
    )
    candidates = texts.join(materialize(_repeated_halves(texts, window), "repeated-halves"), ["id", "twin"])
    repeated = materialize(_repeated_windows(candidates, window), "repeated-windows")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, 1):
            rows = []
            for words, runs in zip(_words(batch.column(1)), batch.column(2).to_pylist()):
                edge = np.zeros(len(words) + 1, np.int64)
                for run in runs or ():
                    edge[run["start"]] += 1
                    edge[run["last"] + window] -= 1
                covered = np.cumsum(edge)[:-1] > 0
                kept = b" ".join([w for w, gone in zip(words, covered) if not gone] if runs else words)
                rows.append((len(words), int(covered.sum()), sha256(kept).hexdigest(), *([kept.decode()] if with_text else ())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256", *(["text"] if with_text else [])]
    fields = "n_words long, n_removed long, kept_sha256 string" + (", text string" if with_text else "")
    return (
        texts.join(repeated, ["id", "twin"], "left")
        .select("doc_id", "text", "windows")
        .mapInArrow(strip, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}")
    )
