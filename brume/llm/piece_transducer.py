"""SentencePiece encoding as a shortest path through a weighted transducer.

A model file is compiled into three machines: the normaliser (spaces become ``▁``, a dummy
``▁`` goes first), the pieces, and a byte fallback for characters without a piece. They are
composed with one input at a time: a state is a position, an arc is a piece that reads the
text between two positions, and weights add up along a path while the least total wins (the
tropical semiring).

- Unigram models weigh each piece by its negative log probability.
- BPE models are not additive. Their segmentation is the one path on which no two
  neighbouring pieces would have been merged otherwise, so an arc behind another costs
  nothing if the pair is stable and is forbidden (infinite weight) if not. Each prefix has
  one finite path, so a depth-first search finds the shortest one.

The result is that of the SentencePiece library. No piece reaches over the start of a word,
and in most models none holds both letters and punctuation, so texts are encoded run by run,
and a run met before is looked up.
"""

from __future__ import annotations

import re
from array import array

SPACE = "▁"
UNIGRAM, BPE = 1, 2
#: Words, and pairs of pieces, remembered per worker before starting over.
REMEMBERED = 400_000
#: Weight of the byte fallback in unigram models, beyond the rarest piece.
_FALLBACK = 10.0


class _Words(dict):
    """Word to encoded bytes, computed on first sight."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = array("i", self.encode(word)).tobytes()
        return found


class PieceTransducer:
    """Encodes and decodes with the pieces of one SentencePiece model (its file's bytes)."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = proto.SentencePiece
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models have pieces to compose")
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models with identity normalisation are supported")
        self.dummy = SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.bpe = proto.trainer_spec.model_type == BPE
        self.ids: dict[str, int] = {}
        self.weights: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        for i, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[3:5], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.ids[piece.piece] = i
                self.weights[piece.piece] = -piece.score
                self.surface.append(piece.piece.replace(SPACE, " ").encode())
            else:
                self.surface.append(b"")
        self.longest = max(map(len, self.ids), default=1)
        #: The pieces as an automaton: character to next state; final states hold the key "".
        self.arcs: dict = {}
        for piece in self.ids:
            state = self.arcs
            for char in piece:
                state = state.setdefault(char, {})
            state[""] = {}
        self.word = self._word_pattern()
        self.rarest = max(self.weights.values(), default=0.0)
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.words = _Words(self._encode_bpe if self.bpe else self._encode_unigram)

    def _word_pattern(self) -> re.Pattern:
        """Matches the longest runs that no piece reaches over."""
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return re.compile(r".+", re.S)
        # Latin letters and digits part from other marks, where the pieces allow it.
        letter, mark = r"[0-9A-Za-z\u00c0-\u024f]", rf"[^\w{SPACE}]"
        if any(re.search(f"{letter}{mark}|{mark}{letter}", p) for p in self.ids):
            return re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        parted = rf"{letter}++(?={mark}|{SPACE}|\Z)|{mark}++(?={letter}|{SPACE}|\Z)"
        return re.compile(rf"{SPACE}*(?:{parted}|[^{SPACE}]+)|{SPACE}+")

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes this one, if merging neighbours, best first and leftmost on ties, leads there."""
        if piece in self.halves:
            return self.halves[piece]
        parts = list(piece)
        while len(parts) > 2:
            best = min(
                ((self.weights[m], i) for i in range(len(parts) - 1) if (m := parts[i] + parts[i + 1]) in self.ids),
                default=None,
            )
            if best is None:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        found = self.halves[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return found

    def _is_stable(self, left: str, right: str) -> bool:
        """Whether merging leaves exactly these two pieces of their joint text.

        Goes back from the finished pieces, undoing the later merge each time: the pieces that
        meet at the border must not have had a better merge with each other before that.
        """
        if len(self.stable) >= REMEMBERED:
            self.stable.clear()
        key = left, right
        weights, limit, tie = self.weights, float("inf"), False
        good = all(len(p) < 2 or self._halves(p) for p in key)
        while good and left:
            joint = weights.get(left + right)
            if joint is not None and (joint < limit or tie and joint == limit):
                good = False
            elif len(left) > 1 and (len(right) < 2 or weights[left] > weights[right]):
                limit, tie, left = weights[left], False, self._halves(left)[1]
            elif len(right) > 1:
                limit, tie, right = weights[right], True, self._halves(right)[0]
            else:
                break
        self.stable[key] = good
        return good

    def _spell(self, char: str) -> list[int]:
        piece = self.ids.get(char)
        return [self.byte_ids[b] for b in char.encode("utf-8", "replace")] if piece is None else [piece]

    def _encode_bpe(self, word: str) -> list[int]:
        """Follows the longest allowed arc, and steps back from positions without a way on.

        The way to a position is unique, so a position that led nowhere stays closed.
        """
        ids, stable, arcs = self.ids, self.stable, self.arcs
        path, closed, at, before, size, ends = [], set(), 0, "", len(word), None
        waiting = []  # arcs not tried yet, by depth
        while at < size:
            if ends is None:
                ends, node, end = [at + 1], arcs.get(word[at]), at + 1
                while node is not None and end < size:
                    node, end = node.get(word[end]), end + 1
                    if node is not None and "" in node:
                        ends.append(end)
            while ends:
                end = ends.pop()
                piece = word[at:end]
                known = stable.get((before, piece))
                if (self._is_stable(before, piece) if known is None else known) and end not in closed:
                    path.append(piece)
                    waiting.append(ends)
                    at, before, ends = end, piece, None
                    break
            else:
                closed.add(at)
                at -= len(path.pop())
                before, ends = path[-1] if path else "", waiting.pop()
        return [i for piece in path for i in ([ids[piece]] if piece in ids else self._spell(piece))]

    def _encode_unigram(self, word: str) -> list[int]:
        best, last = [0.0], [""]
        for end in range(1, len(word) + 1):
            cost, piece = best[end - 1] + self.rarest + _FALLBACK, word[end - 1]
            for start in range(max(0, end - self.longest), end):
                weight = self.weights.get(word[start:end])
                if weight is not None and best[start] + weight < cost:
                    cost, piece = best[start] + weight, word[start:end]
            best.append(cost)
            last.append(piece)
        return self._trace(word, last)

    def _trace(self, word: str, last: list[str]) -> list[int]:
        """Follows the last pieces back from the end of the word."""
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return [i for piece in reversed(path) for i in ([self.ids[piece]] if piece in self.ids else self._spell(piece))]

    def encode(self, text: str) -> bytes:
        """The piece ids of a text, as packed 32-bit numbers; none for an empty text."""
        if not text:
            return b""
        normal = self.dummy + text.replace(" ", SPACE)
        return b"".join(map(self.words.__getitem__, self.word.findall(normal)))

    def decode(self, ids: bytes) -> str:
        """The text of packed piece ids. ``▁`` itself comes back as a space."""
        text = b"".join(map(self.surface.__getitem__, memoryview(ids).cast("i"))).decode("utf-8", "replace")
        return text[1:] if self.dummy and text.startswith(" ") else text
