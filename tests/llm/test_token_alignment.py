from bisect import bisect_right
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from brume.llm.token_alignment import Aligner, align_tokens, default_models

TEXTS = [
    None, "", " ", "plain words, don't  stop.", "é€ 🙂漢 a b\tc\r\n\n d", "<|endoftext|> </s><s> <0x41>", "a▁b", "x" * 3000,
    "naïve café 漢字かな مرحبا 👩‍👩‍👧 ﻿", "again and again and again", " leading and trailing ", "\x1c\x85 odd spaces 　here",
]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def byte_letters():
    """The characters that stand for bytes in the vocabulary, taken from spelled characters of every length."""
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    points = [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)]
    return {c: bytes([b]) for p in points for c, b in zip(spell(chr(p))[0][0], chr(p).encode())}


def brute_force(texts):
    """Whole texts encoded at once; byte ends by adding up the tokens' decoded bytes."""
    bytes_path, pieces_path = default_models()
    a, b = Tokenizer.from_file(bytes_path), sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    a.encode_special_tokens = True
    letters = byte_letters()
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        left = a.encode(" " + (text or ""), add_special_tokens=False)
        left_ids, right = left.ids, b.encode(text or "")
        spelled = [b"".join(letters[c] for c in t) for t in left.tokens]
        pieces = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in right)]
        if not text or b"".join(spelled) != whole or b"".join(pieces) != whole:
            found.append(None)
            continue
        ends = [list(accumulate(map(len, side))) for side in (spelled, pieces)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, links, start = [], [], 0
        for cut in cuts:
            spans = [slice(bisect_right(side, start), bisect_right(side, cut)) for side in ends]
            inside = [list(zip(ids[span], side[span])) for ids, side, span in zip((left_ids, right), ends, spans)]
            groups.append("|".join(",".join(str(i) for i, _ in side) for side in inside))
            begins = [[start, *(e for _, e in side[:-1])] for side in inside]
            links += [(i, j) for (i, e), s in zip(inside[0], begins[0]) for (j, f), t in zip(inside[1], begins[1]) if s < f and t < e]
            start = cut
        found.append((len(left_ids), len(right), len(groups), links, sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for f in found if f for link in f[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [
        (*f[:3], len(f[3]), sum(counts[k] == best[k[1]] for k in f[3]), sum(counts[k] for k in f[3]), f[4]) if f else (0,) * 6 + ("",)
        for f in found
    ]


def aligned(docs):
    rows = align_tokens(docs, *default_models()).collect()
    return sorted((r["doc_id"] is None, r["doc_id"], *(r[c] for c in COLUMNS)) for r in rows)


def test_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'clash' AS pairs", "0 AS row")
    assert aligned(docs) == [(False, i, *row) for i, row in enumerate(brute_force(TEXTS))]
    assert align_tokens(docs.limit(0), *default_models()).count() == 0


def test_repeated_and_null_ids_count_each_for_themselves(spark):
    rows = [(1, "one two"), (1, "one two"), (1, "three"), (None, "one"), (None, None)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *default_models()).collect()
    want = brute_force([t for _, t in rows])
    assert sorted(tuple(r[c] for c in COLUMNS) for r in found) == sorted(want)


def test_new_words_are_aligned_together():
    tokenizer, pieces = default_models()
    with open(tokenizer, encoding="utf-8") as a, open(pieces, "rb") as b:
        aligner = Aligner(a.read(), b.read())
    alone = []
    align = aligner._align
    aligner._align = lambda word, *tokens: alone.append(word) or align(word, *tokens)
    # Made-up words in several scripts; one holds a mark that the model reads as a space.
    words = [f"{w}{i}" for i in range(100) for w in ("naïve", "漢字", "🙂x", "it's,", "a\tb")]
    together = aligner.words([" ".join([*words, "a▁b"])])[0]
    assert alone == ["a▁b"] and together[-1] is None
    aligner.known.clear()
    assert [aligner.words([w])[0][0] for w in words] == together[:-1] and len(alone) == len(words) + 1


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = sorted(map(tuple, docs.select("doc_id", "text").collect()))
    want = brute_force([t for _, t in rows])
    assert aligned(docs) == [(False, i, *row) for (i, _), row in zip(rows, want)]
