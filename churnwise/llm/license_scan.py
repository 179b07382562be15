"""License notices and identifier tags in texts, and what their expressions allow.

One Aho-Corasick automaton finds notice phrases and ``SPDX-License-Identifier`` tags
over the words of a text. A shunting-yard parser evaluates the expression after a tag:
``and`` keeps the strictest licence, ``or`` the freest, ``with`` eases its left side.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Notice phrases (words in lower case) and the licence family each names.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
# How freely works of a family may be reused, from 0 (not at all) to 1 (without terms).
FREEDOM = {"reserved": 0.0, "agpl": 0.2, "gpl": 0.3, "lgpl": 0.5, "mpl": 0.6, "cc-by": 0.8,
           "apache": 0.9, "bsd": 0.95, "mit": 0.95, "isc": 0.95, "cc0": 1.0, "unlicense": 1.0}
UNKNOWN_FREEDOM = 0.1
EXCEPTION_GAIN = 0.2

_LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_EXPRESSION_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, expressions array<string>")


@functools.cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **MORE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def family(identifier: str) -> str:
    """The known family of an identifier such as ``Apache-2.0``, else its lower-case form."""
    name = identifier.lower()
    return next((known for known in sorted(FREEDOM, key=len, reverse=True) if name.startswith(known)), name)


def read_expression(text: str) -> list[str]:
    """Tokens of the longest well-formed start of ``text``; operators in lower case."""
    tokens, depth, operand_next, end, at = [], 0, True, 0, 0
    while found := _EXPRESSION_TOKEN.match(text, at):
        token, at = found[1], found.end()
        operator = token.lower() in _PRECEDENCE
        if token == ")" and (operand_next or not depth) or operand_next == (operator or token == ")"):
            break
        if not operand_next and not operator and token != ")":
            break
        depth += (token == "(") - (token == ")")
        operand_next = operator or token == "("
        tokens.append(token.lower() if operator else token)
        if not operand_next and not depth:
            end = len(tokens)
    return tokens[:end]


def evaluate(tokens: list[str]) -> float:
    """Freedom of a well-formed expression, by the shunting-yard algorithm."""
    values: list[float] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right),
                       "with": min(1.0, left + EXCEPTION_GAIN)}[operator])

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                apply()
            waiting.append(token)
        else:
            values.append(FREEDOM.get(family(token), UNKNOWN_FREEDOM))
    while waiting:
        apply()
    return values[0]


def scan_text(text: str | None) -> tuple:
    """Everything of a result row but the id."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.translate(_LOWER_WORDS).split()
    # One character per byte, so phrases match without decoding.
    joined = " " + b" ".join(words).decode("latin-1") + " "
    base, labels, freedoms, expressions = [], set(), [], []
    base_labels, word, counted = set(), 0, 0
    offsets: list[int] = []
    for last, phrase in automaton().iter(joined):
        start = last - len(phrase) - 1
        # Matches come by their ends; a phrase can start before the one found last.
        word += joined.count(" ", counted, start) if start >= counted else -joined.count(" ", start, counted)
        counted = start
        if phrase in BASE_PHRASES:
            base.append(word)
            base_labels.add(BASE_PHRASES[phrase])
        if phrase != TAG:
            labels.add(label := BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase])
            freedoms.append(FREEDOM[label])
            continue
        offsets = offsets or [found.end() for found in _WORD.finditer(raw)]
        after = raw[offsets[word + 2]:].partition(b"\n")[0].decode("utf-8", "replace")
        if tokens := read_expression(after.removeprefix(":")):
            expressions.append(" ".join(tokens))
            freedoms.append(evaluate(tokens))
            operands = [t for before, t in zip(["", *tokens], tokens) if before != "with"]
            labels |= {family(t) for t in operands if t not in _PRECEDENCE and t not in "()"}
    return (len(words), len(base), min(base, default=None), max(base, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(freedoms, default=1.0), expressions)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Scan each row of ``documents`` (doc_id, text), whole texts, one result row each.

    Words are runs of letters, digits and characters above ASCII, with A-Z in lower
    case. ``n_base``, ``first_word`` and ``last_word`` count and place the base phrases;
    ``labels`` has the families of all phrases and expressions. ``score`` is the freedom
    to reuse the text: that of its strictest notice, 1 without any. Null texts are
    empty; repeated rows are scanned like any others and other columns are ignored.
    """
    names = [field.strip().split()[0] for field in RESULT.split(", ")]
    kinds = dict(doc_id=pa.int64(), n_words=pa.int64(), n_base=pa.int64(), first_word=pa.int64(),
                 last_word=pa.int64(), base_labels=pa.string(), labels=pa.string(), score=pa.float64(),
                 expressions=pa.list_(pa.string()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(scan_text(text.as_py()) for text in batch.column("text")))) or [()] * 8
            yield pa.record_batch([batch.column("doc_id")] + [
                pa.array(column, kinds[name]) for name, column in zip(names[1:], columns)], names=names)

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, RESULT)
