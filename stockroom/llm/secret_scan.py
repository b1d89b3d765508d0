"""Secrets in texts: keyword hits first, anchored patterns only there, then checksums.

One Aho-Corasick pass finds the places where a secret can begin. An anchored regular
expression reads the candidate at each place, so no pattern ever scans the whole text.
Tokens that embed a checksum are reported only if it is right.

Kinds: ``assign`` (a named value such as ``token = ...`` of 12 or more characters),
``access`` (``AKIA`` keys of 18 or more characters), ``hex`` (runs of 16 or more
lower-case hexadecimal digits) and ``checked`` (``ghp_``-style and ``npm_`` tokens whose last
six characters are the base-62 CRC-32 of the thirty before them).
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.common import automaton, table

KINDS = ("assign", "access", "hex", "checked")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
HEX_DIGITS = "0123456789abcdef"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

SCHEMA = ("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


@functools.cache
def keywords():
    """The automaton over lower-cased text; a hex run of 16 holds 13 four-digit words."""
    return automaton([*ASSIGN_WORDS, "akia", *CHECKED_PREFIXES,
                      *map("".join, itertools.product(HEX_DIGITS, repeat=4))])


def base62_crc(body: str) -> str:
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def find_secrets(text: str | None, words) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind; offsets count code points, end exclusive."""
    if not text:
        return []
    lowered = text.replace("İ", "i").lower()  # the one letter whose lower case is longer
    spans, assign_hits, done = [], [], dict.fromkeys(KINDS, 0)
    for last, word in words.iter(lowered):
        start = last - len(word) + 1
        if word in ASSIGN_WORDS:
            assign_hits.append(start)
        elif word == "akia":
            if start >= done["access"] and (m := ACCESS.match(text, start)):
                done["access"] = m.end()
                if m.end() - start >= 18:
                    spans.append(("access", start, m.end()))
        elif word in CHECKED_PREFIXES:
            m = CHECKED.match(text, start)
            if m and base62_crc(m[1]) == m[2]:
                spans.append(("checked", start, m.end()))
        elif start >= done["hex"] and (m := HEX.match(text, start)):
            done["hex"] = m.end()
            if m.end() - start >= 16:
                spans.append(("hex", start, m.end()))
    for start in sorted(assign_hits):
        if start >= done["assign"] and (m := ASSIGN.match(text, start)):
            done["assign"] = m.end()
            if len(m[1]) >= 12:
                spans.append(("assign", start, m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def as_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, counts per kind, a digest of the three basic
    kinds and all spans. A null or empty text has no spans; other columns are ignored."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = keywords()
        for batch in batches:
            found = [find_secrets(text, words) for text in batch.iloc[:, 1]]
            out = {id_col: batch.iloc[:, 0]}
            for kind in KINDS[:3]:
                out[f"n_{kind}"] = [sum(s[0] == kind for s in spans) for spans in found]
            out["base_sha256"] = [
                hashlib.sha256(as_text([s for s in spans if s[0] != "checked"]).encode()).hexdigest()
                for spans in found]
            out["spans"] = [as_text(spans) for spans in found]
            yield pd.DataFrame(out)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInPandas(scan, f"{id_col} {kind}, {SCHEMA}")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return scan_secrets(table(spark, source_dir, "documents"))
