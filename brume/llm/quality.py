"""Text quality by an interpolated modified Kneser-Ney model of trusted text.

The model runs over words, and grows with the trusted texts. Its log probabilities are
kept as sums: each n-gram has a value, what it adds to the estimate by shorter n-grams, and
a text's log probability is the sum over all its n-grams. So the n-grams of the documents
are counted where they are read, meet the model shard by shard, and only sums come back.

A model knows the texts it learned from too well. Trusted texts are therefore scored without
the n-grams that no other trusted text has, and with the others counted once less, as if
they were new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.staging import materialize
from brume.llm.word_grams import ORDER, START, Sequences, chunks, gram_keys, grams_at

#: Documents stay up to this quantile of the trusted texts' perplexity in their language,
#: plus a margin for what the trusted texts don't show.
QUANTILE = 0.99
MARGIN = 1.05
#: In each language's limit, that of all languages weighs as much as so many trusted texts.
COMMON_TEXTS = 100
#: The mean over few words varies by chance, so the limit of a text of n words is higher by
#: the factor exp(SHORT / sqrt(n)).
SHORT = 3.0
#: The least share of a context's chances that is left to words not seen after it.
_LEAST_LEFT = 1e-6
_WORDS = [f"w{i}" for i in range(ORDER)]
#: Entries of the model that are packed at once, and documents whose sums a task holds back.
_PACKED = 1 << 20
_HELD = 1 << 21
_PARCEL = "shard int, first long, keys binary, amounts binary, less binary, seen binary, spread binary, rows binary, size int, doc_id array<long>, lang array<string>, words array<long>"
_PARCEL_TYPES = [pa.int32(), pa.int64(), *[pa.binary()] * 6, pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64())]
_PARCEL_SCHEMA = pa.schema(list(zip([c.split()[0] for c in _PARCEL.split(", ")], _PARCEL_TYPES)))
_NAMED = [pa.field("doc_id", pa.int64()), pa.field("lang", pa.string()), pa.field("words", pa.int64())]
_SUMS_SCHEMA = pa.schema([("row", pa.int64()), ("total", pa.float64()), ("own", pa.float64()), *_NAMED])


def count_grams(texts: DataFrame) -> DataFrame:
    """The words (``w0``, ``w1``, ...) and ``count`` of all n-grams of the highest order in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t]
            for part in chunks(texts):
                sequence, _ = sequences(texts[part])
                grams = grams_at(sequence, np.flatnonzero(sequence != START), ORDER)
                _, first, counts = np.unique(gram_keys(grams), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(w[first]) for w in grams), pa.array(counts)], names=[*_WORDS, "count"])

    counted = texts.select("text").mapInArrow(count, ", ".join(f"{w} long" for w in _WORDS) + ", count long")
    return counted.groupBy(*_WORDS).agg(F.sum("count").alias("count"))


def _discounts(grams: DataFrame) -> list[float]:
    """The three discounts, from how many n-grams are seen once to four times."""
    n = grams.agg(*(F.count_if(F.col("count") == i).alias(str(i)) for i in range(1, 5))).first()
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.0), float(i)) if n[i - 1] else 0.5 for i in (1, 2, 3)]


def train_model(texts: DataFrame) -> tuple[DataFrame, float]:
    """``w0``, ``w1``, ..., ``value``, ``less`` and ``seen`` of n-grams, and the log probability of a word that none of them covers.

    ``less`` is the value if the n-gram were counted once less; ``seen`` is how often it occurs.
    Shorter n-grams have null in their first columns. An n-gram can have two rows, whose
    values add up: one as a word after its context, one as the context of the next word.
    """
    levels = [materialize(count_grams(texts).withColumn("seen", F.col("count")), "grams")]
    for order in range(ORDER - 1, 0, -1):
        # Below the highest order, an n-gram counts once for each word seen before it.
        levels.append(materialize(levels[-1].groupBy(*_WORDS[-order:]).agg(F.count(F.lit(1)).alias("count"), F.sum("seen").alias("seen")), "grams"))
    unseen, shorter, entries = 0.0, None, []
    for order, grams in enumerate(reversed(levels), 1):
        low, mid, high = _discounts(grams)
        words, count = _WORDS[-order:], F.col("count")
        cut = F.when(count == 1, low).when(count == 2, mid).otherwise(high)
        fewer = F.when(count <= 2, 1 - low).when(count == 3, 2 - mid).otherwise(count - 1 - high)

        def shares(total, own=count - cut, less=fewer):
            return (own / total).alias("share"), (less / total).alias("share_less")

        left = F.greatest(F.sum(cut) / F.sum(count), F.lit(_LEAST_LEFT))
        if order == 1:
            total = grams.agg(F.sum(count).alias("total"), left.alias("left"), F.count(F.lit(1)).alias("known")).first()
            if not total["known"]:
                return grams.selectExpr(*(f"CAST(NULL AS long) AS {w}" for w in _WORDS[:-1]), _WORDS[-1], "0D AS value", "0D AS less", "seen"), 0.0
            rest = total["left"] / (total["known"] + 1)
            unseen = float(np.log(rest))
            chances = grams.select(*words, "seen", *(F.lit(rest).alias(c) for c in ("rest", "rest_less")), *shares(F.lit(total["total"])))
        else:
            contexts = grams.groupBy(*words[:-1]).agg(F.sum(count).alias("total"), left.alias("left"))
            # As the context of a next word, an n-gram stands in the last columns.
            moved = [F.col(w).alias(to) for w, to in zip(words[:-1], words[1:])]
            entries.append(contexts.select(*moved, F.ln("left").alias("value"), F.ln("left").alias("less"), F.lit(0).cast("long").alias("seen")))
            chances = grams.join(contexts, words[:-1]).join(shorter, words[1:]).select(
                *words, "seen", (F.col("left") * F.col("chance")).alias("rest"), (F.col("left") * F.col("chance_less")).alias("rest_less"),
                *shares(F.col("total")),
            )
        chances = chances.select(
            *words, "seen",
            (F.col("rest") + F.col("share")).alias("chance"), F.ln(1 + F.col("share") / F.col("rest")).alias("value"),
            (F.col("rest_less") + F.col("share_less")).alias("chance_less"), F.ln(1 + F.col("share_less") / F.col("rest_less")).alias("less"),
        )
        if order < ORDER:
            chances = materialize(chances, "chances")
        shorter = chances.select(*words, "chance", "chance_less")
        entries.append(chances.select(*words, "value", "less", "seen"))
    model = entries[0]
    for more in entries[1:]:
        model = model.unionByName(more, allowMissingColumns=True)
    return model.select(*_WORDS, "value", "less", "seen"), unseen


def _parcels(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _PARCEL_SCHEMA)


def _shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted ``keys`` begins, and the end."""
    starts = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
    return np.r_[np.searchsorted(keys, starts), len(keys)]


def _pack_model(model: DataFrame, shards: int) -> DataFrame:
    """The model's n-grams as sorted keys and their values, one row for many n-grams of a shard."""

    def packed(keys: list[np.ndarray], values: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        key = np.concatenate(keys)
        by_key = np.argsort(key)
        key, value = key[by_key], np.concatenate(values)[by_key]
        seen = np.minimum(np.concatenate(counts)[by_key], (1 << 32) - 1).astype(np.uint32)
        bounds = _shard_bounds(key, shards)
        return _parcels([
            {"shard": i, "keys": key[a:b].tobytes(), "amounts": value[a:b, 0].tobytes(), "less": value[a:b, 1].tobytes(), "seen": seen[a:b].tobytes()}
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b
        ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, counts, size = [], [], [], 0
        for batch in batches:
            missing = np.stack([c.is_null().to_numpy(zero_copy_only=False) for c in batch.columns[:ORDER]]).sum(axis=0)
            words = [c.fill_null(0).to_numpy() for c in batch.columns[:ORDER]]
            value = np.stack([batch.column(i).to_numpy() for i in (ORDER, ORDER + 1)], axis=1).astype(np.float32)
            seen = batch.column(ORDER + 2).to_numpy()
            for n in np.unique(missing):
                here = missing == n
                keys.append(gram_keys([w[here] for w in words[n:]]))
                values.append(value[here])
                counts.append(seen[here])
            size += batch.num_rows
            if size >= _PACKED:
                yield packed(keys, values, counts)
                keys, values, counts, size = [], [], [], 0
        if size:
            yield packed(keys, values, counts)

    return model.mapInArrow(pack, _PARCEL)


def _pack_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The counted n-grams of many documents at once, one row for each shard, and one row that names the documents."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = Sequences(), TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for part in chunks(texts):
                sequence, lengths = sequences(texts[part])
                size = len(lengths)
                row = np.repeat(np.arange(size, dtype=np.uint16), lengths + ORDER)
                word = np.flatnonzero(sequence != START)
                # The starts before a text are the context of its first word.
                starts = np.cumsum(lengths + ORDER) - lengths - 2
                ends = [np.r_[word, starts] if n < ORDER else word for n in range(1, ORDER + 1)]
                key = np.concatenate([gram_keys(grams_at(sequence, e, n)) for n, e in enumerate(ends, 1)])
                owner = np.concatenate([row[e] for e in ends])
                order = np.lexsort((owner, key))
                key, owner = key[order], owner[order]
                new_key = np.r_[True, key[1:] != key[:-1]]
                pair = np.flatnonzero(new_key | np.r_[True, owner[1:] != owner[:-1]])
                times = np.diff(np.r_[pair, len(key)]).astype(np.uint32)
                owner, at = owner[pair], np.flatnonzero(new_key[pair])
                key, spread = key[pair][at], np.diff(np.r_[at, len(pair)]).astype(np.uint32)
                at = np.r_[at, len(pair)]
                bounds = _shard_bounds(key, shards)
                yield _parcels([
                    {
                        "shard": i, "first": first, "size": size, "keys": key[a:b].tobytes(), "spread": spread[a:b].tobytes(),
                        "amounts": times[at[a] : at[b]].tobytes(), "rows": owner[at[a] : at[b]].tobytes(),
                    }
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b
                ])
                ids, langs = (batch.column(i).slice(part.start, size).to_pylist() for i in (0, 1))
                yield _parcels([{"shard": first % shards, "first": first, "doc_id": ids, "lang": langs, "words": lengths.tolist()}])
                first += size

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(pack, _PARCEL)


class _Shard:
    """The model's part of one shard, gathered from its parcels."""

    def __init__(self, parcels: list[dict]):
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.zeros(0, kind), *(np.frombuffer(p[name], kind) for p in parcels)])

        self.keys, at = np.unique(joined("keys", np.uint64), return_inverse=True)
        self.values = np.bincount(at, joined("amounts", np.float32), len(self.keys))
        self.less = np.bincount(at, joined("less", np.float32), len(self.keys))
        self.seen = np.bincount(at, joined("seen", np.uint32), len(self.keys))

    def sums(self, parcel: dict) -> np.ndarray:
        """Per document, the sum of its n-grams' values, and how much of it is owed to the document itself."""
        wanted, spread = np.frombuffer(parcel["keys"], np.uint64), np.frombuffer(parcel["spread"], np.uint32)
        times, rows = np.frombuffer(parcel["amounts"], np.uint32), np.frombuffer(parcel["rows"], np.uint16)
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        at = np.repeat(np.where(self.keys[at] == wanted, at, -1), spread)
        known = at >= 0
        at, times, rows = at[known], times[known], rows[known]
        as_new = np.where((self.seen[at] <= times) & (self.seen[at] > 0), 0.0, self.less[at])
        return np.stack([np.bincount(rows, v * times, parcel["size"]) for v in (self.values[at], self.values[at] - as_new)])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the values of each document's n-grams; a shard's model comes before its documents."""
    number, parcels, shard = None, [], None
    sums: dict[int, np.ndarray] = {}

    def flush() -> pa.RecordBatch:
        rows = np.concatenate([first + np.arange(s.shape[1]) for first, s in sums.items()])
        total, own = np.concatenate(list(sums.values()), axis=1)
        sums.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(total), pa.array(own), *(pa.nulls(len(rows), f.type) for f in _NAMED)], schema=_SUMS_SCHEMA
        )

    for batch in batches:
        for i in range(batch.num_rows):
            parcel = batch.slice(i, 1).to_pylist()[0]
            if parcel["shard"] != number:
                number, parcels, shard = parcel["shard"], [], None
            first = parcel["first"]
            if first is None:
                parcels.append(parcel)
            elif parcel["words"] is not None:
                size = len(parcel["words"])
                named = [pa.array(parcel[f.name], f.type) for f in _NAMED]
                yield pa.RecordBatch.from_arrays([pa.array(first + np.arange(size)), *[pa.array(np.zeros(size))] * 2, *named], schema=_SUMS_SCHEMA)
            else:
                if shard is None:
                    shard, parcels = _Shard(parcels), []
                if len(shard.keys):
                    sums[first] = sums.get(first, 0) + shard.sums(parcel)
                if sum(s.shape[1] for s in sums.values()) >= _HELD:
                    yield flush()
    if sums:
        yield flush()


def score_perplexity(docs: DataFrame, model: DataFrame, unseen: float) -> DataFrame:
    """``doc_id``, ``lang``, ``words`` and ``perplexity`` by word; null for a text without words.

    ``perplexity_as_new`` is for texts that the model learned from: without what it knows
    from the text itself.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parcels = _pack_model(model, shards).unionByName(_pack_documents(docs, shards))
    met = parcels.repartition("shard").sortWithinPartitions("shard", F.col("first").asc_nulls_first())
    sums = met.mapInArrow(_look_up, "row long, total double, own double, doc_id long, lang string, words long")
    scored = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("total", "own")), *(F.max(f.name).alias(f.name) for f in _NAMED))

    def perplexity(total):
        # The end of a text is foreseen like a word.
        return F.when(F.col("words") > 0, F.exp(-total / (F.col("words") + 1) - unseen))

    return scored.select(
        "doc_id", "lang", "words", perplexity(F.col("total")).alias("perplexity"),
        perplexity(F.col("total") - F.col("own")).alias("perplexity_as_new"),
    )


def _slack():
    return F.exp(SHORT / F.sqrt(F.greatest("words", F.lit(1))))


def language_limits(known: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> tuple[DataFrame, float | None]:
    """``lang`` and its ``own`` limit from trusted texts' ``perplexity`` and ``words``, and the limit of all languages.

    The fewer trusted texts a language has, the closer its limit is to the common one.
    """
    cut = F.percentile_approx(F.col("perplexity") / _slack(), F.lit(quantile), F.lit(10_000)) * margin
    common = known.agg(cut.alias("common")).first()["common"]
    texts = F.count(F.lit(1))
    own = (cut * texts + F.lit(common).cast("double") * COMMON_TEXTS) / (texts + COMMON_TEXTS)
    return known.groupBy("lang").agg(own.alias("own")), common


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """``doc_id``, ``perplexity``, the ``limit`` of its language, and ``kept``.

    ``trusted`` lists the ids (``doc_id``) of texts to learn from. Null and empty texts have
    no perplexity and aren't kept. Where no text is trusted there is no limit, and every
    text with words is kept.
    """
    ids = trusted.select("doc_id").distinct()
    model, unseen = train_model(docs.select("doc_id", "text").join(ids.hint("shuffle_hash"), "doc_id"))
    scored = score_perplexity(docs, model, unseen).join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    scored = materialize(scored.withColumn("perplexity", F.when(F.col("trusted"), F.col("perplexity_as_new")).otherwise(F.col("perplexity"))), "perplexity")
    limits, common = language_limits(scored.where("trusted AND perplexity IS NOT NULL"), quantile, margin)
    limit = F.coalesce("own", F.lit(common).cast("double")) * _slack()
    return scored.join(materialize(limits, "limits"), "lang", "left").select(
        "doc_id", "perplexity", limit.alias("limit"),
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= limit, F.lit(True))).alias("kept"),
    )
