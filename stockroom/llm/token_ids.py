"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A tokenizer cuts a text at white space before it merges anything, so the ids of a text are
those of its space-delimited pieces put together. Pieces repeat far more than texts do: the
tokenizers library merges each distinct one, and a bounded memo makes the rest look-ups.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path

import regex
from tokenizers import Tokenizer

#: Pieces remembered per worker, and the longest that is.
MEMO_SIZE, MEMO_CHARS = 600_000, 64

#: Unicode's white space, which the library cuts at. Python's also has \x1c to \x1f.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BARE_PIECE = re.compile(f"[^{SPACE}]+")
BARE_START = re.compile(r"\S")
SEPARATORS = re.compile("[\x1c-\x1f]")

#: How byte-level tokenizers cut texts unless their file says otherwise.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Memo(dict):
    """Computes a missing value; starts anew when full, so memory is bounded."""

    def __init__(self, compute: Callable[[str], object], size: int = MEMO_SIZE):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, piece: str):
        value = self.compute(piece)
        if len(piece) <= MEMO_CHARS:
            if len(self) >= self.size:
                self.clear()
            self[piece] = value
        return value


def bare_pieces(text: str) -> list[str]:
    """The runs of ``text`` between white space."""
    return BARE_PIECE.findall(text) if SEPARATORS.search(text) else text.split()


def cuts_at_spaces(config: dict) -> tuple[bool, bool]:
    """Whether a tokenizer can work piece by piece, and whether pieces keep their spaces."""
    before, normalizer = config["pre_tokenizer"] or {}, config["normalizer"]
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before["add_prefix_space"]:
        return normalizer is None, True
    steps = [s["type"] for s in before.get("pretokenizers", [])]
    normal = [s["type"] for s in (normalizer or {}).get("normalizers", [])]
    drops = steps == ["Split", "ByteLevel"] and before["pretokenizers"][0]["behavior"] == "Removed"
    return drops and normal == ["NFC", "Replace", "Lowercase"], False


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself where it
    prints, else the next free one from code point 256."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printed else next(free)) for b in range(256)]


class PieceCutter:
    """Cuts a space-delimited piece of text into a tokenizer's words and special tokens."""

    def __init__(self, config: dict):
        by_piece, self.spaced = cuts_at_spaces(config)
        if config["model"]["type"] != "BPE" or not by_piece:
            raise ValueError("a byte-pair tokenizer that cuts at white space is needed")
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.odd_special = any("<" not in t for t in self.special)
        self.any_special = regex.compile("(" + ("|".join(map(regex.escape, self.special)) or "(?!)") + ")")
        self.word = regex.compile(BYTE_LEVEL_WORDS if self.spaced
                                  else config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def __call__(self, piece: str) -> Iterator[tuple[str, bool]]:
        """Each word, and whether it is a special token."""
        for part in self.any_special.split(piece) if "<" in piece or self.odd_special else (piece,):
            if part in self.special:
                yield part, True
                continue
            if not self.spaced:
                # Letter by letter: a final sigma is lower-cased like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.word.findall(part):
                yield word, False

    def over_pieces(self, of_piece: Memo) -> Callable[[str], Iterator]:
        """A function from a text to the remembered values of its pieces, in order."""
        after_space = Memo(lambda piece: of_piece.compute(" " + piece) if BARE_START.match(piece) else None)

        def values(text: str) -> Iterator:
            if not self.spaced:
                return map(of_piece.__getitem__, bare_pieces(text))
            first, *rest = text.split(" ")
            found = list(map(after_space.__getitem__, rest))
            if None in found:  # more than one white space together somewhere
                return map(of_piece.__getitem__, SPACED_PIECE.findall(text))
            return itertools.chain((of_piece[first],), found)

        return values


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers."""
    cut, model, symbol = PieceCutter(json.loads(definition)), Tokenizer.from_str(definition).model, byte_symbols()

    def encode_word(word: str) -> bytes:
        if word.isascii() and word.isprintable():  # all but the space stand for themselves
            symbols = word.replace(" ", symbol[32])
        else:
            symbols = "".join([symbol[b] for b in word.encode()])
        ids = [t.id for t in model.tokenize(symbols)]
        return struct.pack(f"<{len(ids)}I", *ids)

    words = Memo(encode_word)

    def encode_piece(piece: str) -> bytes:
        if cut.spaced and not cut.odd_special and piece.removeprefix(" ").isalpha():
            return words[piece]  # letters alone are one word
        return b"".join([struct.pack("<I", cut.special[word]) if special else words[word] for word, special in cut(piece)])

    values = cut.over_pieces(Memo(encode_piece))
    return lambda text: b"".join(values(text))


def tokenizer_definition(path: str) -> str:
    """A tokenizer file's text; tasks get the text, as they may not see the driver's files."""
    return Path(path).read_text(encoding="utf-8")
