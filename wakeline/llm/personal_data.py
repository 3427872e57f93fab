"""Finding personal data: patterns propose, checksums confirm, context weighs.

Every kind of personal data has a pattern that proposes spans, a validator
that confirms them (Luhn for payment cards, mod 97 for bank accounts, value
ranges and digit counts elsewhere) and a score. Words nearby that speak of the
kind raise the score. Four kinds are certain enough to stand on their own;
spans of the others need a score of at least ``ACCEPTED``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED = 0.7
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.4
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType()),
    T.StructField("certain", T.BooleanType())]))


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(text: str) -> bool:
    """Whether the digits of ``text`` end in their Luhn check digit."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits(text)))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def mod97(text: str) -> bool:
    """Whether an international bank account number has remainder 1 by 97."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def is_social_number(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their @ so that long words cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


# Characters in a bank account number, by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}")
IBAN_ANY = re.compile(r"[A-Z0-9]{4}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
IBAN_OF_LENGTH = {n: re.compile(r"[A-Z0-9]{4}(?: ?[A-Z0-9]{4}){%d}" % (n // 4 - 1)
                                + r"(?: ?[A-Z0-9]{%d})" % (n % 4) * (n % 4 > 0) + r"\b")
                  for n in set(IBAN_LENGTHS.values())}


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, each as long as its country has them.

    So a word in capitals after a number isn't taken for a part of it. Where the
    country has no registered length, the longest possible number counts.
    """
    free = 0
    for start in IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(start[0][:2])
        number = IBAN_OF_LENGTH.get(length, IBAN_ANY).match(text, start.start()) if start.start() >= free else None
        if number and mod97(number[0]):
            yield number.span()
            free = number.end()


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


@dataclass(frozen=True)
class Detector:
    """One kind of personal data; ``certain`` kinds are kept at any score."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: re.Pattern
    certain: bool = False


def words(*stems: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(stems) + ")", re.IGNORECASE)


DETECTORS = (
    Detector("email", emails, lambda s: True, 0.9, words("mail", "e-mail", "contact", "correo"), certain=True),
    Detector("ip", matches(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
             lambda s: all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in s.split("."))),
             0.6, words("ip", "host", "server", "address"), certain=True),
    Detector("card", matches(r"[0-9](?:[ -]?[0-9]){11,}"), lambda s: len(digits(s)) <= 19 and luhn(s),
             0.6, words("card", "visa", "master", "credit", "karte", "carte", "tarjeta"), certain=True),
    Detector("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda s: 9 <= len(digits(s)) <= 15,
             0.6, words("phone", "tel", "call", "mobile", "fax"), certain=True),
    Detector("iban", ibans, lambda s: True, 0.9, words("iban", "account", "konto", "compte", "cuenta")),
    Detector("social", matches(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"), is_social_number,
             0.4, words("ssn", "social", "insurance")),
    Detector("local_phone", matches(r"(?<![0-9+.-])\(?0[0-9]{1,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}\b"),
             lambda s: 9 <= len(digits(s)) <= 12, 0.4, words("phone", "tel", "call", "mobile", "fax")),
)
KINDS = tuple(d.kind for d in DETECTORS)


def personal_spans(text: str | None) -> list[dict]:
    """The personal data in one text, by start and then by order of kinds."""
    found = []
    for detector in DETECTORS if text else ():
        for start, end in detector.propose(text):
            if not detector.confirm(text[start:end]):
                continue
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = min(1.0, detector.score + CONTEXT_GAIN * bool(detector.context.search(near)))
            if detector.certain or score >= ACCEPTED:
                found.append({"kind": detector.kind, "start": start, "end": end, "score": score,
                              "certain": detector.certain})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


@F.pandas_udf(SPANS)
def find_personal_data(texts: pd.Series) -> pd.Series:
    """Spans of personal data in each whole text, in code points, end exclusive.

    Spans of one kind never overlap; spans of different kinds may. A null or
    empty text has none.
    """
    return texts.map(personal_spans, na_action=None)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
