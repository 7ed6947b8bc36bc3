"""Aligns the tokens of two tokenizers over the same text, and counts which tokens meet.

One tokenizer is a byte-level BPE (a ``tokenizers`` file), the other a SentencePiece model.
Their spans give the coarse cuts: character offsets on one side, the spans of the library's
proto on the other. Where several tokens share a character (its bytes are split, or spelled
by byte fallback), the cuts between them follow from the tokens' decoded bytes.

No token of either vocabulary reaches from one word over a single space into the next, so a
text is aligned word by word, and a word met before is looked up. New words are joined by
single spaces and aligned together, as one text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brume.llm.staging import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words remembered per worker before starting over; longer ones are aligned each time.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 40
#: Characters of text whose words are looked up together, and in a block of documents that share a list of pairs.
PORTION = 500_000
BLOCK = 4_000_000
#: A single space between two words.
_GAP = re.compile(r"(?<=\S) (?=\S)")
#: What a token that reaches over such a gap holds.
_INNER = re.compile(r"\S ")
#: New words aligned together. Where tokens don't spell their joint text, they are halved, and so few are aligned one by one.
_MANY, _FEW = 4000, 16
#: Multiplier that puts two token ids into one number.
_SIDE = 1 << 32


class Aligned(NamedTuple):
    """The tokens of one word: their numbers, their groups as text, and the linked pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def _byte_alphabet() -> dict[str, int]:
    """Character to byte in byte-level vocabularies: printable bytes stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns words; made once per Python worker from the content of both model files."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = _byte_alphabet()
        vocabulary = json.loads(byte_tokenizer)["model"]["vocab"]
        self.a_bytes = {i: bytes(alphabet[c] for c in t) for t, i in vocabulary.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.parted = not any(_INNER.search(t.decode("utf-8", "replace")) for t in chain(self.a_bytes.values(), self.b_bytes))
        self.split = _GAP.split if self.parted else lambda text: [text]
        self.fallback = {i for i in range(len(pieces)) if self.b.is_byte(i)}
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.is_fallback = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        #: How each id stands in the text of groups: inside its side of a group, and at the side's end.
        self.marks = [f"{i}{c}" for n, end in ((len(self.a_sizes), "|"), (len(pieces), ";")) for i in range(n) for c in (",", end)]
        self.mark_sizes = np.array(list(map(len, self.marks)))
        self.known: dict[str, Aligned | None] = {}

    def _a_ends(self, text: str, ids: list[int], spans: list[tuple[int, int]]) -> list[int]:
        """Byte ends of the byte-level tokens, from their character offsets."""
        if text.isascii():
            return [end for _, end in spans]
        wide, ends, at = [0, *accumulate(len(c.encode()) for c in text)], [], 0
        for token, (_, end), (after, _) in zip(ids, spans, [*spans[1:], (len(text), 0)]):
            # When the next token holds a part of the same character, decoded bytes tell where this one ends.
            at = at + len(self.a_bytes[token]) if after < end else wide[end]
            ends.append(at)
        return ends

    def _b_ends(self, ids: list[int], spans: list[tuple[int, int]]) -> list[int]:
        """Byte ends of the pieces, from their spans; the space that the model adds comes first.

        The last of the fallback bytes that spell a character has the character's whole span, the others none.
        """
        ends = [end + 1 for _, end in spans]
        if not self.fallback.isdisjoint(ids):
            for i, (token, (begin, end)) in enumerate(zip(ids, spans)):
                if token in self.fallback and begin == end:
                    ends[i] = (ends[i - 1] if i else 0) + 1
        return ends

    def _align(self, word: str, a: list[int], a_spans: list, b: list[int], b_spans: list) -> Aligned | None:
        """None when the tokens of either side don't spell the word."""
        text = b" " + word.encode()
        if b"".join([self.a_bytes[t] for t in a]) != text or b"".join([self.b_bytes[t] for t in b]) != text:
            return None
        a_ends, b_ends = self._a_ends(" " + word, a, a_spans), self._b_ends(b, b_spans)
        i = j = n_groups = 0
        links, left, right, groups = array("q"), str(a[0]), str(b[0]), ""
        while True:
            links.append(a[i] * _SIDE + b[j])
            ahead = a_ends[i] - b_ends[j]
            i, j = i + (ahead <= 0), j + (ahead >= 0)
            if ahead < 0:
                left = f"{left},{a[i]}"
            elif ahead > 0:
                right = f"{right},{b[j]}"
            else:
                groups = f"{groups};{left}|{right}" if n_groups else f"{left}|{right}"
                n_groups += 1
                if i == len(a):
                    return Aligned(len(a), len(b), n_groups, groups, links.tobytes())
                left, right = str(a[i]), str(b[j])

    def _align_joined(self, words: list[str]) -> list[Aligned] | None:
        """The alignments of words that are tokenized as one text; None when tokens don't spell it or reach over a word's end."""
        text = " ".join(["", *words])
        a, b = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="offset_mapping", return_bytes=True)
        raw, a_ids, b_ids = text.encode(), a.ids, b["ids"]
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != raw or b"".join(map(self.b_bytes.__getitem__, b_ids)) != raw:
            return None
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        # Spans give the ends, and decoded bytes those inside a character, as for a single word.
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        wide = np.r_[0, np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))]
        begin, end = np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2).T
        a_ends = np.where(np.r_[begin[1:], len(text)] < end, np.cumsum(self.a_sizes[a_ids]), wide[end])
        begin, end = np.fromiter(chain.from_iterable(b["offsets"]), np.int64, 2 * len(b_ids)).reshape(-1, 2).T
        b_ends = np.where(self.is_fallback[b_ids] & (begin == end), np.cumsum(self.b_sizes[b_ids]), end + 1)

        # Between two neighbouring ends of either side lies one linked pair; ends of both sides cut groups.
        ends = np.sort(np.r_[a_ends, b_ends])
        ends = ends[np.r_[True, ends[1:] != ends[:-1]]]
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = (a_ids[i] * _SIDE + b_ids[j]).tobytes()
        cuts = ends[a_ends[i] == b_ends[j]]
        word_ends = wide[np.cumsum([len(w) + 1 for w in words])]
        last = np.searchsorted(cuts, word_ends)
        if last[-1] == len(cuts) or (cuts[last] != word_ends).any():
            return None

        # The text of all groups: each group's tokens of A, then those of B.
        a_cut, b_cut = (np.searchsorted(side, cuts, "right") for side in (a_ends, b_ends))
        a_group, b_group = (np.searchsorted(cuts, side) for side in (a_ends, b_ends))
        marks = np.empty(len(a_ids) + len(b_ids), np.int64)
        marks[np.arange(len(a_ids)) + np.r_[0, b_cut][a_group]] = 2 * a_ids + (cuts[a_group] == a_ends)
        marks[np.arange(len(b_ids)) + a_cut[b_group]] = 2 * (len(self.a_sizes) + b_ids) + (cuts[b_group] == b_ends)
        groups = "".join(map(self.marks.__getitem__, marks.tolist()))

        n_a, n_b = a_cut[last], b_cut[last]
        group_ends = np.cumsum(self.mark_sizes[marks])[n_a + n_b - 1].tolist()
        link_ends = (8 * np.searchsorted(ends, word_ends, "right")).tolist()
        counts = (np.diff(c, prepend=0).tolist() for c in (n_a, n_b, last + 1))
        return [
            Aligned(*n, groups[g : g_end - 1], links[k:k_end])
            for *n, g, g_end, k, k_end in zip(*counts, [0, *group_ends], group_ends, [0, *link_ends], link_ends)
        ]

    def _align_new(self, words: list[str]) -> Iterator[tuple[str, Aligned | None]]:
        """Each word with its alignment. Words that tokens don't spell are found by halving."""
        if len(words) > _FEW:
            found = self._align_joined(words)
            if found is None:
                half = len(words) // 2
                yield from chain(self._align_new(words[:half]), self._align_new(words[half:]))
            else:
                yield from zip(words, found)
        elif words:
            spelled = self.a.encode_batch([" " + w for w in words], add_special_tokens=False)
            pieced = self.b.encode(words, return_type="offset_mapping", return_bytes=True, num_threads=1)
            for w, a, b in zip(words, spelled, pieced):
                yield w, self._align(w, a.ids, a.offsets, b["ids"], b["offsets"])

    def words(self, texts: list[str]) -> list[list[Aligned | None]]:
        """The alignments of texts, word by word. New words of all texts are tokenized together."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        parts = [self.split(t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(parts)) if w not in known]
        # Beside another space, a word's own space at an end would be cut otherwise than in its text.
        joined = [w for w in new if self.parted and not (w[0].isspace() or w[-1].isspace() or SPACE in w)]
        for start in range(0, len(joined), _MANY):
            known.update(self._align_new(joined[start : start + _MANY]))
        apart = [w for w in new if w not in known]
        for start in range(0, len(apart), _FEW):
            known.update(self._align_new(apart[start : start + _FEW]))
        found = [[known[w] for w in words] for words in parts]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return found


def default_models() -> tuple[str, str]:
    """The byte-level tokenizer and the SentencePiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL)


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """A Python worker keeps the aligner, and the words it knows, from task to task."""
    return Aligner(byte_tokenizer, piece_model)


def _portions(texts: list[str], limit: int) -> Iterator[slice]:
    """Slices of about ``limit`` characters that cover all texts."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= limit or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_COUNT_NAMES = [field.split()[0] for field in _COUNTS.split(", ")]


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _token_rows(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Per document its counts and the digest of its groups, and which id pairs it links how often.

    Documents are taken in blocks. One more row for each block lists its distinct ``pairs``, with
    how often they occur in it; a document names them by their ``places`` in that list.
    """
    nothing = (0, 0, 0, 0, "", b"")

    def rows(texts: list[str]) -> Iterator[tuple]:
        aligner = _aligner(byte_tokenizer, piece_model)
        for words in chain.from_iterable(aligner.words(texts[part]) for part in _portions(texts, PORTION)):
            if not words or None in words:
                yield nothing
                continue
            n_a, n_b, n_groups, groups, links = zip(*words)
            links = b"".join(links)
            yield sum(n_a), sum(n_b), sum(n_groups), len(links) // 8, sha256(";".join(groups).encode()).hexdigest(), links

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in _portions(texts, BLOCK):
                *counts, links = zip(*rows(texts[part]))
                pairs, place = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
                of = np.repeat(np.arange(len(links)), counts[3])
                cells, times = np.unique(of * len(pairs) + place, return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(links) + 1) * len(pairs))
                places = cells % max(len(pairs), 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(links), block)), batch.column(0)[part.start : part.stop], *map(pa.array, counts),
                        _lists(ends, places.astype(np.int32)), _lists(ends, times.astype(np.int32)),
                        pa.nulls(len(links), pa.list_(pa.int64())),
                    ],
                    names=names,
                )
                totals = np.bincount(place, minlength=len(pairs)).astype(np.int32)
                whole = [0, len(pairs)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]), pa.nulls(1, batch.column(0).type), *(pa.nulls(1, pa.array(c).type) for c in counts),
                        pa.nulls(1, pa.list_(pa.int32())), _lists(whole, totals), _lists(whole, pairs),
                    ],
                    names=names,
                )
                block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_id {kind}, {_COUNTS}, places array<int>, times array<int>, pairs array<long>"
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the corpus-wide counts of their pairs added up."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = (counts[c].to_numpy()[order] for c in ("count", "best"))
    places, times = (docs[c].combine_chunks() for c in ("places", "times"))
    ends = np.r_[0, np.cumsum(pc.list_value_length(places).to_numpy())]
    places, times = (lists.flatten().to_numpy().astype(np.int64) for lists in (places, times))
    for name, value in (("n_best", times * best[places]), ("count_sum", times * count[places])):
        sums = np.r_[0, np.cumsum(value)].astype(np.int64)[ends]
        docs = docs.append_column(name, pa.array(np.diff(sums)))
    return docs.select(["doc_id", *_COUNT_NAMES[:-1], "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """One row per document: how the two tokenizers cut its text, and how usual its token pairs are.

    Both read a space and the text (A: the byte-level tokenizer, B: the SentencePiece model).
    Byte offsets where tokens of both end cut them into groups, and tokens whose bytes overlap
    are linked. Columns: ``doc_id``; ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2`` (empty without tokens); ``count_sum``,
    the corpus-wide counts of its links' id pairs, added up; and ``n_best``, its links whose
    pair is the most frequent of their B id (ties included).

    A null or empty text has no tokens, and neither has one that the tokens of A or B don't
    spell (the model reads ``▁`` as a space). Rows that repeat a ``doc_id`` count each for
    themselves. Both model files are read where the job is defined.
    """
    with open(byte_tokenizer_path, encoding="utf-8") as file:
        byte_tokenizer = file.read()
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()
    tokens = materialize(_token_rows(docs, byte_tokenizer, piece_model), "tokens")
    listed = tokens.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "of"))
    listed = listed.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times"))
    counted = listed.groupBy("pair").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy((F.col("pair") % _SIDE)))
    counts = materialize(counted.withColumn("best", (F.col("count") == highest).cast("long")), "pair-counts")
    found = listed.join(counts, "pair").select(F.col("block").alias("in_block"), "place", "count", "best")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return tokens.where("pairs IS NULL").drop("pairs").groupBy("block").cogroup(found.groupBy("in_block")).applyInArrow(
        _score, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
