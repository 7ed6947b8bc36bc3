"""All chat turns here are made up for the tests."""

import hashlib
from itertools import groupby

import pytest

from brume.llm import chat_format
from brume.llm.chat_format import format_conversations, read_back
from brume.llm.chat_template import TemplateError, compile_template, escape, unescape

SCHEMA = "conv_id long, turn int, role string, text string"
ROWS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "<\\/s> <\\\\|end|> 🙂"),
    (2, 0, "user", None),
    (2, None, None, "last"),
    (2, 0, "user", None),
    (3, 5, "assistant", ""),
    (4, 0, "assistant", "ends with <"),
    (4, 1, "a\nb<|text|>", "[" * 9),
]


def plain(rows):
    """Digests straight from the rows."""
    order = lambda r: (r[0], r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    out = {}
    for conv, turns in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in turns]
        learned = "".join(t for role, t in turns if role == "assistant")
        out[conv] = (
            len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
            len(learned), hashlib.sha256(learned.encode()).hexdigest(),
        )
    return out


def digests(turns):
    return {r[0]: tuple(r[1:5]) for r in read_back(format_conversations(turns)).collect()}


def test_round_trip_of_odd_turns(spark):
    turns = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "1 AS part", "'x' AS trained")
    assert digests(turns) == plain(ROWS)
    assert digests(turns.limit(0)) == {}


def test_long_conversations_come_in_parts(spark, monkeypatch):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i} </s>") for i in range(500)]
    monkeypatch.setattr(chat_format, "PART_CHARS", 1000)
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert formatted.count() > 10
    assert {r[0]: tuple(r[1:5]) for r in read_back(formatted).collect()} == plain(rows)


def test_whole_table(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert digests(turns) == plain([tuple(r) for r in turns.collect()])


def test_escapes_are_reversible_and_leave_no_control_string():
    for text in ("</s>", "<\\/s>", "<\\\\/s>", "[[INST]", "<<s>", "<|end|", "a\\", "<|<|end|>|>"):
        assert unescape(escape(text)) == text
        assert "</s>" not in escape(text) and "<|end|>" not in escape(text)


def test_template_language():
    say = lambda source, **names: "".join(t for t, _ in compile_template(source)(**names))
    assert say("{% if 'a' == 'b' %}x{% elif name != 'z' and not other %}y{% else %}z{% endif %}", name="q") == "y"
    assert say("{{ ' a ' | trim + 'b' }}{% for m in ms %}[{{ m.t }}]{% endfor %}", ms=[{"t": "1"}, {}]) == "ab[1][]"
    assert list(compile_template("{% if 'a' == 'a' %}x{% endif %}y")()) == [("xy", False)]
    for wrong in ("{% if x %}", "{{ x() }}", "{{ x | run }}", "{% import os %}", "{{ 'a' 'b' }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)
