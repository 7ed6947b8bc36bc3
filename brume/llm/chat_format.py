"""Conversations as training text, with the parts to learn marked; and back again."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm.chat_template import compile_template, unescape

#: Marks each turn and trains on what the assistant says.
TEMPLATE = (
    "{% for message in messages %}"
    "<|start|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "<|end|>"
    "{% endfor %}"
)
#: A formatted conversation is cut between pieces once a part has this many characters.
PART_CHARS = 1_000_000
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, end_of_turn: str = "<|end|>") -> DataFrame:
    """Formats each conversation by ``template``.

    Rows are ordered by ``turn`` (null last), then role and text, so repeated turns have a
    defined order. Null roles and texts count as empty. Columns: ``conv_id``, ``part``,
    ``text`` and ``trained``, the [start, end) code points to learn. A conversation has one
    part, or several where it is very long; a part ends with a whole turn.

    The turns of a conversation are streamed in order through one task, since they are one
    text. Memory stays bounded by ``PART_CHARS`` and the longest turn.
    """
    compile_template(template)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
            part, size, texts, marks = 0, 0, [], []
            for text, trained in render(messages=({"role": r, "text": t} for _, r, t in rows)):
                if trained and text:
                    marks.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
                if size >= PART_CHARS and text.endswith(end_of_turn) and not trained:
                    yield pd.DataFrame({"conv_id": [conv_id], "part": [part], "text": ["".join(texts)], "trained": [marks]})
                    part, size, texts, marks = part + 1, 0, [], []
            if texts or not part:
                yield pd.DataFrame({"conv_id": [conv_id], "part": [part], "text": ["".join(texts)], "trained": [marks]})

    ordered = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        ordered.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
        .select("conv_id", "role", "text")
        .mapInPandas(write, "conv_id long, part int, text string, trained array<struct<start:int,end:int>>")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Recovers turns and trained texts from formatted conversations, as counts and digests.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn in order;
    ``loss_sha256`` the trained texts in order, without escapes. Lengths count code points.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conv_id, parts in groupby(_rows(batches), key=lambda r: r[0]):
            turns, loss, count, trained_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, trained in parts:
                chars += len(text)
                for role, said in _TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    count += 1
                for mark in trained:
                    learned = unescape(text[mark["start"] : mark["end"]])
                    loss.update(learned.encode())
                    trained_chars += len(learned)
            yield pd.DataFrame(
                [(conv_id, count, turns.hexdigest(), trained_chars, loss.hexdigest(), chars)],
                columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "text", "trained")
        .mapInPandas(
            read,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
