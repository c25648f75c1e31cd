"""Personal data in text: patterns propose spans, validators confirm them, context scores them.

Kinds: ``email``, ``ip``, ``card`` (Luhn checksum), ``phone`` and ``iban`` (mod-97 checksum).
Spans are counted in code points, the end exclusive.  Per kind, spans are leftmost and do
not overlap; a proposal that its validator rejects is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from tabml.llm.batches import attach

KINDS = ("email", "ip", "card", "phone", "iban")

SPANS = StructType([StructField("spans", ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("score", DoubleType())])))])

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so each run is tried once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
# Characters of an account number, by the country code it begins with.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
IBAN_REST = {length: re.compile(rf"(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in IBAN_LENGTHS.values()}
# With an unlisted country code, the longest run is the account number.
IBAN_REST[None] = re.compile(r"(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

# Words that, within CONTEXT_CHARS before or after a span, make its kind more likely.
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|login|client)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|cvv|karte|tarjeta|carte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|call|tel|mobile|fax|telefon|teléfono|téléphone)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer|konto|cuenta|compte)\b"),
}
CONTEXT_CHARS = 40
# Likelihood of a confirmed span without context; a nearby context word closes half the gap to 1.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8}


def luhn(number: str) -> bool:
    """Whether a string of digits passes the Luhn checksum."""
    total = 0
    for i, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved to the end and letters
    read as 10..35, leaves 1 when divided by 97."""
    rest = 0
    for char in account[4:] + account[:4]:
        value = int(char, 36)
        rest = (rest * (100 if value > 9 else 10) + value) % 97
    return rest == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards: the local part reaches back as far as its characters do, so no
    character is read more than twice."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        host = MAIL_HOST.match(text, at + 1) if local else None
        if host:
            yield at - local, host.end()
            free = host.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """From each country code and check digits on, as far as the country's account numbers reach,
    so that a bank code, an amount or another account may follow."""
    free = 0
    for head in IBAN_HEAD.finditer(text):
        rest = IBAN_REST[IBAN_LENGTHS.get(head[0][:2])].match(text, head.end()) if head.start() >= free else None
        if rest and mod97((head[0] + rest[0]).replace(" ", "")):
            yield head.start(), rest.end()
            free = rest.end()


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def _digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails,
    "ip": _matches(ADDRESS, lambda m: all(len(n := x.lstrip("0")) < 4 and int(n or 0) <= 255 for x in m.split("."))),
    "card": _matches(DIGIT_GROUPS, lambda m: 13 <= len(d := _digits(m)) <= 19 and luhn(d)),
    "phone": _matches(PHONE, lambda m: 9 <= len(_digits(m)) <= 15),
    "iban": _ibans,
}


def find_spans(text: str | None) -> list[dict]:
    """All confirmed spans of one text, by kind in the order of ``KINDS``, then by start."""
    found = []
    for kind in KINDS if text else ():
        for start, end in FINDERS[kind](text):
            near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score = PRIOR[kind] + (1 - PRIOR[kind]) / 2 * bool(CONTEXT[kind].search(near))
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def personal_data(df: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``df`` with ``into.spans``: the kind, start, end and score of each span in ``text``.

    Null and empty texts have no spans.  Texts of any length are read whole, in time
    proportional to their length.
    """
    return attach(df, [text], into, SPANS, lambda: lambda texts: [{"spans": find_spans(t)} for t in texts])


def masked_text(text: str | None) -> str | None:
    """A text with every span replaced by its kind in angle brackets; of overlapping spans the one
    that starts first (the longest, if several do) gives the name."""
    parts, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], "<", span["kind"], ">"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]]) if parts else text


def masked(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with personal data in ``text`` replaced (see :func:`masked_text`); null stays null."""
    replaced = StructType([StructField("text", StringType())])
    found = attach(df, [text], "_masked", replaced, lambda: lambda texts: [{"text": masked_text(t)} for t in texts])
    return found.withColumn(text, F.col("_masked.text")).select(*df.columns)
