"""Personal data in texts: anchors first, then local parsers that expand and validate.

One Aho-Corasick pass finds anchors: at-signs, ``://`` schemes, dots and plus signs before
digits, pairs of digits, and the cue ``IBAN``. A small parser around each anchor finds the
bounds of the item and validates it.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (13 to 19 digits passing Luhn),
``phone`` (``+`` and 9 to 15 digits), ``login`` (``user:password@`` of a URL) and ``iban``
(after its cue, passing the mod-97 test).
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import automaton, table

KINDS = ("email", "ip", "card", "phone", "login", "iban")
BASE_KINDS = KINDS[:4]
DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
IBAN = re.compile(r"IBAN:?\x20?([A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?)(?![0-9A-Z])")

SCHEMA = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


@functools.cache
def anchors():
    return automaton(["@", "://", "IBAN", *(sign + d for sign in ".+" for d in DIGITS),
                      *(a + gap + b for a in DIGITS for gap in ("", " ", "-") for b in DIGITS)])


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def begin_of(text: str, end: int, least: int, allowed) -> int:
    """Start of the run of allowed characters that ends before ``end``, not before ``least``."""
    while end > least and text[end - 1] in allowed:
        end -= 1
    return end


def find_personal_data(text: str | None, words) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; offsets count code points, end exclusive."""
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, word in words.iter(text):
        at = last - len(word) + 1
        if word == "@":
            start = begin_of(text, at, done["email"], LOCAL_PART)
            if start < at and (m := DOMAIN.match(text, at + 1)):
                keep("email", start, m.end(), True)
        elif word == "://":
            if m := LOGIN.match(text, at):
                keep("login", *m.span(1), True)
        elif word == "IBAN":
            if m := IBAN.match(text, at):
                keep("iban", *m.span(1), mod97(m[1].replace(" ", "")))
        elif word[0] == ".":
            start = begin_of(text, at, done["ip"], DIGITS) if at >= done["ip"] else at
            if start < at and (m := IP.match(text, start)):
                keep("ip", start, m.end(), all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups()))
        elif word[0] == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                keep("phone", at, m.end(), 9 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif at >= done["card"] and (m := CARD.match(text, at)):
            digits = m[0].replace(" ", "").replace("-", "")
            keep("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def as_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, counts per kind, a digest of the four basic
    kinds and all spans. A null or empty text has no spans; other columns are ignored."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = anchors()
        for batch in batches:
            found = [find_personal_data(text, words) for text in batch.iloc[:, 1]]
            out = {id_col: batch.iloc[:, 0]}
            for kind in BASE_KINDS:
                out[f"n_{kind}"] = [sum(s[0] == kind for s in spans) for spans in found]
            out["base_sha256"] = [
                hashlib.sha256(as_text([s for s in spans if s[0] in BASE_KINDS]).encode()).hexdigest()
                for spans in found]
            out["spans"] = [as_text(spans) for spans in found]
            yield pd.DataFrame(out)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(scan, f"{id_col} {kind}, {SCHEMA}")


def redacted_text(text: str | None, words) -> str | None:
    """``text`` with each found item replaced by its kind in angle brackets.

    Of items that overlap, the one that starts first (then the longest) names the whole.
    """
    spans = sorted(find_personal_data(text, words), key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    pieces, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            pieces += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*pieces, text[end:]])


def redact(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced in ``text_col``; all rows and columns stay.

    ``length_col``, where present, is brought up to date. Null texts stay null.
    """
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = anchors()
        for texts in batches:
            yield texts.map(lambda text: redacted_text(text, words), na_action="ignore")

    out = docs.withColumn(text_col, F.pandas_udf(replace, "string")(F.col(text_col)))
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        changed = F.length(text_col).cast(kind)
        out = out.withColumn(length_col, F.coalesce(changed, F.col(length_col)))
    return out


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every whole text of ``documents``."""
    return scan_personal_data(table(spark, source_dir, "documents"))
