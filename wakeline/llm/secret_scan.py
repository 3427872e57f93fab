"""Finding secrets: known token shapes, and literals assigned to telling names.

Texts are read as source or configuration: every ``name = literal`` or
``name: literal`` becomes a pair, names used as values are replaced by the
literals they hold, and each literal is scored by the names it reaches. So
``x = "…"; db_password = x`` reports the first literal. Well-known shapes
(access keys, long hexadecimal strings, plain password assignments) are
reported wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import functions as F

from wakeline.llm.personal_data import SPANS

ACCEPTED = 0.7
KINDS = ("assign", "access", "hex", "literal")

ASSIGNED = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")

# What parts of a name say about the value it holds.
NAME_SCORES = {
    "password": 0.9, "passwd": 0.9, "pwd": 0.8, "passphrase": 0.9, "secret": 0.9, "token": 0.7, "apikey": 0.8,
    "credential": 0.8, "credentials": 0.8, "private": 0.5, "auth": 0.5, "key": 0.5, "signature": 0.4, "salt": 0.4,
}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[-_ ]|xxxx|\*\*\*|<[^<>\n]*>|\$\{|%\(|^(?:none|null|true|false)$",
                         re.IGNORECASE)
OPERATOR = re.compile(r":=|=>|==|[!<>]=|[:=]")
VALUE = re.compile(r"[ \t]*(?:\"((?:[^\"\\\n]|\\.)*+)\"|'((?:[^'\\\n]|\\.)*+)'|([^\s\"',;(){}\[\]]++))")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-.$")


@dataclass(frozen=True)
class Literal:
    start: int
    end: int
    text: str


def assignments(text: str) -> Iterator[tuple[str, Literal, bool]]:
    """All (name, literal, quoted) of ``text``, read in one pass."""
    free = 0
    for operator in OPERATOR.finditer(text):
        if operator[0] not in (":", "=", ":=", "=>") or operator.start() < free:
            continue
        end = operator.start()
        while end > free and text[end - 1] in " \t\"']":
            end -= 1
        start = end
        while start > free and text[start - 1] in NAME_CHARS:
            start -= 1
        free = operator.end()
        value = VALUE.match(text, free) if start < end else None
        if value:
            group = value.lastindex
            yield text[start:end], Literal(*value.span(group), value[group]), group < 3
            free = value.end() if group < 3 else free


def name_score(name: str) -> float:
    """How strongly a name speaks of a secret, by its strongest part."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((NAME_SCORES.get(p, 0.0) for p in parts + joined), default=0.0)


def literal_score(text: str) -> float:
    """How much a literal looks like a secret rather than a word or placeholder."""
    if len(text) < 6 or PLACEHOLDER.search(text) or " " in text.strip():
        return 0.0
    entropy = -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
    mixed = sum(bool(re.search(p, text)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (0.5 + 0.25 * min(mixed, 2))


def assigned_secrets(text: str) -> Iterator[tuple[int, int, float]]:
    """Literals that reach a sensitive name, directly or through other names."""
    held: dict[str, Literal] = {}
    best: dict[Literal, float] = {}
    for name, literal, quoted in assignments(text):
        source = literal if quoted else held.get(literal.text, literal)
        held[name] = source
        if (telling := name_score(name)) > 0:
            best[source] = max(best.get(source, 0.0), telling * 0.6 + literal_score(source.text) * 0.4)
    for literal, score in best.items():
        if score >= ACCEPTED and literal_score(literal.text) > 0:
            yield literal.start, literal.end, score


def secret_spans(text: str | None) -> list[dict]:
    """The secrets in one text, by start and then by order of kinds."""
    if not text:
        return []
    found = [("assign", *m.span(), 0.9, True) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), 1.0, True) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), 0.7, True) for m in HEXADECIMAL.finditer(text)]
    reported = {end for kind, _, end, *_ in found if kind == "assign"}
    found += [("literal", start, end, score, False) for start, end, score in assigned_secrets(text)
              if end not in reported]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "score", "certain"), s)) for s in found]


@F.pandas_udf(SPANS)
def find_secrets(texts: pd.Series) -> pd.Series:
    """Spans of secrets in each whole text, in code points, end exclusive.

    Spans of one kind never overlap; spans of different kinds may. A null or
    empty text has none.
    """
    return texts.map(secret_spans, na_action=None)
