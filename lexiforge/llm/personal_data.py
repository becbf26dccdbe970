"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds its anchors: at-signs, plus signs,
digits, address schemes and words that announce an identifier.  A small parser
for each kind then reads the boundaries around its anchors and checks them.
Text without anchors costs nothing more.

Kinds with a fixed meaning: ``email``, ``ip``, ``card`` (Luhn-checked) and
``phone``.  Further ones: ``login`` (user part of an address with a scheme,
such as ``ftp://name:word@host``), ``iban`` (by its check digits) and ``ssn``
(nine digits announced as a social security number).
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from .batches import as_strings, pieces
from .secret_ledger import SPANS, SPANS_ARROW

KINDS = ("email", "ip", "card", "phone", "login", "iban", "ssn")
LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s/@]*)?@")
IBAN = re.compile(r"[\x20:#]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
# The number of characters that each country prescribes.
IBAN_LENGTHS = {
    country: int(n)
    for n, countries in (
        line.split(":")
        for line in (
            "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV", "22:BG BH CR DE GB GE IE ME RS VA",
            "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM",
            "28:AL AZ BY CY DO GT HU LB NI PL SV", "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
        )
    )
    for country in countries.split()
}
SOCIAL = re.compile(r"[\x20:#]*([0-9]{3}([\x20-]?)[0-9]{2}\2[0-9]{4})(?![0-9])")
CUES = {"@": "at", "+": "plus", "://": "scheme", "IBAN": "iban", "iban": "iban", "SSN": "ssn", "ssn": "ssn"} | {str(d): "digit" for d in range(10)}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for cue, kind in CUES.items():
        anchors.add_word(cue, kind)
    anchors.make_automaton()
    return anchors


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if c in "0123456789"]


def passes_luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def passes_iban(text: str) -> bool:
    account = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def iban_length(text: str) -> int:
    """How much of ``text`` is an account number; 0 if none begins it.

    Words in capitals and numbers may follow an account number, so each end of
    a word is tried, the last one first.
    """
    wanted, stop = IBAN_LENGTHS.get(text[:2]), len(text)
    while stop > 0:
        n = stop - text.count(" ", 0, stop)
        if n < 15:
            break
        if wanted in (None, n) and passes_iban(text[:stop]):
            return stop
        stop = text.rfind(" ", 0, stop)
    return 0


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, stop) by kind as listed in ``KINDS``, then start; positions count characters."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, stop: int, valid: bool = True) -> None:
        free[kind] = stop
        if valid:
            found[kind].append((start, stop))

    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last >= free["ip"]:
                if m := ADDRESS.match(text, last):
                    add("ip", *m.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
                else:
                    free["ip"] = end_of_digits(text, last)
            if last >= free["card"]:
                if m := CARD.match(text, last):
                    digits = digits_of(m[0])
                    add("card", *m.span(), 13 <= len(digits) <= 19 and passes_luhn(digits))
                else:
                    free["card"] = last + 1
        elif anchor == "at":
            start = last
            while start > free["email"] and text[start - 1] in LOCAL_SIGNS:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                add("email", start, m.end())
        elif anchor == "plus":
            if last >= free["phone"] and (m := PHONE.match(text, last)):
                add("phone", *m.span(), 9 <= len(digits_of(m[0])) <= 15)
        elif anchor == "scheme":
            if m := LOGIN.match(text, last + 1):
                add("login", m.start(), m.end() - 1)
        elif anchor == "iban":
            if (m := IBAN.match(text, last + 1)) and (n := iban_length(m[1])):
                add("iban", m.start(1), m.start(1) + n)
        elif m := SOCIAL.match(text, last + 1):
            add("ssn", *m.span(1))
    return [(kind, start, stop) for kind in KINDS for start, stop in found[kind]]


def end_of_digits(text: str, start: int) -> int:
    while start < len(text) and text[start] in "0123456789":
        start += 1
    return start


def _find(texts: pa.Array) -> pa.Array:
    found = (find_personal_data(t) for piece in pieces(texts) for t in as_strings(piece))
    return pa.array([[dict(zip(("kind", "start", "stop"), f)) for f in fs] for fs in found], SPANS_ARROW)


def personal_data(text: str | Column) -> Column:
    """The spans of personal data in each text: an array of (kind, start, stop).  Null texts have none."""
    return arrow_udf(_find, SPANS)(text)
