"""Probability of texts by context mixing, learned from a whole corpus.

Four predictors guess each word: its count in the corpus, what followed the word before, what
followed the two words before, and what the document itself held so far. Their guesses are mixed
with weights that depend on how often the contexts were seen.

Documents are dealt into segments of bounded size. The words of all segments, and their runs of two
and three words, meet in shards, where their counts add up over the corpus, and each segment gets
the counts of its own back. The weights are learned in all segments and added up as well.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.operators.components import materialized

#: Bytes of text that are read together, and bytes of text whose runs of words meet in one shard.
SEGMENT_BYTES, SHARD_BYTES = 8 << 20, 16 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Steps of trust, by powers of two, in the word before, the two words before and the document so far.
TRUST = (16, 8, 6)
CELLS = TRUST[0] * TRUST[1] * TRUST[2]
PREDICTORS = 4
#: Times that a segment improves the weights, and parts of a word in which its share of them is counted.
ROUNDS, PARTS = 4, 1000


class CodeTree:
    """Huffman paths of classes: for each class its bits, and the node where each bit is chosen."""

    def __init__(self, totals: np.ndarray):
        heap = [(int(total), leaf) for leaf, total in enumerate(totals) if total]
        heap = heap if len(heap) > 1 else [(1, 0), (1, 1)]
        heapq.heapify(heap)
        parent, weight, node = {}, dict((leaf, total) for total, leaf in heap), len(totals)
        while len(heap) > 1:
            (low, a), (high, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[a], parent[b] = (node, 0), (node, 1)
            weight[node] = low + high
            heapq.heappush(heap, (low + high, node))
            node += 1
        steps = []
        self.length, self.start = np.zeros(len(totals), "i4"), np.zeros(len(totals), "i4")
        for leaf in sorted(n for n in weight if n < len(totals)):
            self.start[leaf], at = len(steps), leaf
            while at in parent:
                at, bit = parent[at]
                steps.append((at - len(totals)) * 2 + bit)
            self.length[leaf] = len(steps) - self.start[leaf]
        self.steps = np.array(steps, "i4")
        ones = np.zeros(node - len(totals))
        for child, (above, bit) in parent.items():
            ones[above - len(totals)] += weight[child] * bit
        share = ones / np.array([weight[n] for n in range(len(totals), node)])
        self.share = share.astype("f4")
        self.odds = np.log(share / (1 - share)).astype("f4")

    def decisions(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every bit of every word: which word, the node, and the bit."""
        length = self.length[classes]
        word = np.repeat(np.arange(len(classes), dtype="i4"), length)
        first = self.start[classes] - np.cumsum(length) + length
        step = self.steps[first[word] + np.arange(len(word), dtype="i4")]
        return word, step >> 1, step & 1


class Corpus(NamedTuple):
    """Words that are learned from: distinct ones, all, and those seen once."""

    known: int
    total: int
    once: int


def text_words(texts: Iterable[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct lower-cased words, the end of a text (empty) among them; word numbers; words and bytes of each text."""
    numbers: dict[bytes, int] = {}
    number, found, sizes, lengths = numbers.setdefault, [], [], []
    for text in texts:
        raw = (text or "").encode()
        words = raw.lower().split()  # of bytes: only A to Z, and only ASCII white space
        words.append(b"")
        found.append(np.fromiter([number(word, len(numbers)) for word in words], "i4", len(words)))
        sizes.append(len(words))
        lengths.append(len(raw))
    return list(numbers), np.concatenate(found), np.array(sizes), np.array(lengths)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))


class Segment:
    """Words of some documents, one after the other, and the hashes of the runs that end with them."""

    def __init__(self, docs: pa.Table):
        words, self.found, self.sizes, self.lengths = text_words(text.as_py() for text in docs["text"])
        self.hashes = word_hashes(words)
        self.end = words.index(b"")
        self.doc = np.repeat(np.arange(len(self.sizes), dtype="i4"), self.sizes)
        self.place = np.arange(len(self.found), dtype="i4") - (np.cumsum(self.sizes) - self.sizes).astype("i4")[self.doc]
        self.learned = ~docs["held_out"].to_numpy(zero_copy_only=False)[self.doc]
        self.pairs = self.longer(self.hashes[self.found])

    def before(self, values: np.ndarray, first) -> np.ndarray:
        """What ``values`` has for the word before; ``first`` at the beginning of a text."""
        return np.where(self.place == 0, first, np.roll(values, 1)).astype(values.dtype)

    def longer(self, runs: np.ndarray) -> np.ndarray:
        """Hashes of runs longer by a word; a text follows the end of another."""
        longer = (self.before(runs, self.hashes[self.end]) * MIX ^ self.hashes[self.found]) * MIX
        return longer ^ longer >> np.uint64(32)

    def triples(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of runs of three words that may occur elsewhere, as both of their pairs do."""
        at = np.flatnonzero((pairs > 0) & (self.before(pairs, 0) > 0))
        return at, self.longer(self.pairs)[at]

    def word_counts(self, counts: np.ndarray) -> np.ndarray:
        """Counts of the distinct words, from those in order of their hashes."""
        ordered = np.empty(len(self.hashes), "i8")
        ordered[np.argsort(self.hashes, kind="stable")] = counts
        return ordered

    def pair_counts(self, counts: np.ndarray) -> np.ndarray:
        return counts[np.unique(self.pairs, return_inverse=True)[1]]

    def triple_counts(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at, triples = self.triples(pairs)
        spread = np.zeros(len(pairs), counts.dtype)
        spread[at] = counts[np.unique(triples, return_inverse=True)[1]]
        return spread

    def seen_before(self, numbers: np.ndarray) -> np.ndarray:
        """How often each of ``numbers`` occurred earlier in its document."""
        key = self.doc * np.int64(len(self.hashes) + 1) + numbers
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        earlier = np.empty(len(key), "i4")
        earlier[order] = np.arange(len(key)) - np.repeat(new, np.diff(np.append(new, len(key))))
        return earlier

    def guesses(self, counts: dict[int, np.ndarray], corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's probability of each word, and the cell whose weights mix them.

        A word that is learned from is guessed from all others, without its own occurrence.
        """
        words = self.word_counts(counts[1])
        ends, words = words[self.end], words[self.found]
        pairs = self.pair_counts(counts[2]).astype("i8")
        triples = self.triple_counts(pairs, counts[3])
        own = self.learned.astype("i8")
        after_one = np.maximum(self.before(words, ends) - own, 0)
        after_two = np.maximum(self.before(pairs, 0) - own, 0)
        others = words - own
        new = (corpus.once + 1) / (corpus.total + 2)  # as likely as all words seen once (Good-Turing)
        guesses = np.empty((PREDICTORS, len(words)), "f4")
        guesses[0] = np.where(others > 0, (1 - new) * others / np.maximum(corpus.total - own, 1), new)
        guesses[1] = np.maximum(pairs - own, 0) / np.maximum(after_one, 1)
        guesses[2] = np.maximum(triples - own, 0) / np.maximum(after_two, 1)
        guesses[3] = self.seen_before(np.where(others > 0, self.found, len(self.hashes))) / np.maximum(self.place, 1)
        cell = np.zeros(len(words), "i8")
        for seen, steps in zip((after_one, after_two, self.place >> 2), TRUST):
            cell = cell * steps + np.minimum(np.frexp(seen.astype("f4"))[1], steps - 1)
        return guesses, cell


def mixing_weights(shares: np.ndarray) -> np.ndarray:
    """Weights of the predictors in each cell from the words that each has guessed; word counts always have some."""
    shares = shares.copy()
    shares[0] += 1
    return shares / shares.sum(0)


def guessed_shares(guesses: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """For each predictor and cell, how many words it has guessed, by expectation maximization."""
    weights = np.full((PREDICTORS, CELLS), 1 / PREDICTORS)
    for _ in range(ROUNDS):
        parts = weights.astype("f4")[:, cell] * guesses
        parts /= parts.sum(0)
        shares = np.stack([np.bincount(cell, part, CELLS) for part in parts])
        weights = mixing_weights(shares)
    return shares


RUNS = "segment long, length int, shard int, hashes binary, learned binary, seen binary"
COUNTS = "segment long, length int, shard int, counts binary, known long, total long, once long"


def packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype("u4").tobytes(), 1)


def unpacked(parts: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, parts)), "u4")


def runs_by_shard(segment: int, length: int, runs: np.ndarray, times: tuple[np.ndarray, np.ndarray], shard_bits: int) -> pa.Table:
    """Rows of RUNS for distinct sorted ``runs``; ``times``: how often each is learned from, and seen at all."""
    cuts = np.searchsorted(runs >> np.uint64(63 - shard_bits) >> np.uint64(1), np.arange((1 << shard_bits) + 1, dtype="u8"))
    held = [k for k in range(1 << shard_bits) if cuts[k] < cuts[k + 1]]
    learned, seen = times
    return pa.table({
        "segment": pa.array([segment] * len(held), pa.int64()), "length": pa.array([length] * len(held), pa.int32()),
        "shard": pa.array(held, pa.int32()), "hashes": pa.array([runs[cuts[k]:cuts[k + 1]].tobytes() for k in held], pa.binary()),
        **{name: pa.array([packed(values[cuts[k]:cuts[k + 1]]) for k in held], pa.binary())
           for name, values in (("learned", learned), ("seen", seen))}})


def distinct_runs(runs: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    distinct, at = np.unique(runs, return_inverse=True)
    return distinct, (np.bincount(at[learned], minlength=len(distinct)), np.bincount(at, minlength=len(distinct)))


def add_up(shard: pa.Table) -> pa.Table:
    """Rows of COUNTS: a segment's runs as often as the corpus has them, and a row without segment for the shard.

    A longer run that occurs only once anywhere counts as none, since it tells nothing about another word.
    """
    hashes = [np.frombuffer(h, "u8") for h in shard["hashes"].to_pylist()]
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(at, unpacked(shard["learned"].to_pylist())).astype("i8")
    length = shard["length"][0].as_py()
    summary = [int(n) for n in ((totals > 0).sum(), totals.sum(), (totals == 1).sum())]
    if length > 1:
        totals[np.bincount(at, unpacked(shard["seen"].to_pylist())) < 2] = 0
    parts = np.split(totals[at], np.cumsum([len(h) for h in hashes])[:-1])
    rows = len(parts)
    return pa.table({
        "segment": pa.array([*shard["segment"].to_pylist(), None], pa.int64()), "length": pa.array([length] * (rows + 1), pa.int32()),
        "shard": pa.array([shard["shard"][0].as_py()] * (rows + 1), pa.int32()),
        "counts": pa.array([*map(packed, parts), None], pa.binary()),
        **{name: pa.array([None] * rows + [n], pa.int64()) for name, n in zip(Corpus._fields, summary)}})


def counts_by_length(held: pa.Table) -> dict[int, np.ndarray]:
    """A segment's counts of words, pairs and triples, each in order of their hashes."""
    parts: dict[int, list[bytes]] = {1: [], 2: [], 3: []}
    held = held.sort_by([("length", "ascending"), ("shard", "ascending")])
    for length, counts in zip(held["length"].to_pylist(), held["counts"].to_pylist()):
        parts[length].append(counts)
    return {length: unpacked(found) for length, found in parts.items()}


def segment_scores(docs: pa.Table, counts: dict[int, np.ndarray], corpus: Corpus, weights: np.ndarray) -> pa.Table:
    segment = Segment(docs)
    guesses, cell = segment.guesses(counts, corpus)
    mixed = sum(w[cell] * g for w, g in zip(weights, guesses))
    count, texts = segment.word_counts(counts[1]), len(segment.sizes)
    base = np.log10((count + 1) / (corpus.total + corpus.known + 1))
    score = np.bincount(segment.doc, np.log10(mixed), texts)
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": segment.sizes,
        "n_known": np.bincount(segment.doc, count[segment.found] > 0, texts).astype("i8"), "train_tokens": np.full(texts, corpus.total),
        "base_score": np.bincount(segment.doc, base[segment.found], texts), "score": score,
        "bits_per_byte": pa.array([-s / np.log10(2) / n if n else None for s, n in zip(score, segment.lengths)], pa.float64())})


def text_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text of ``docs`` (doc_id, text), a row for each row.

    Words are parted by ASCII white space, with A to Z lower-cased, and the end of a text is a word too. Counts,
    contexts and weights are learned from all documents whose crc32 of the id, as text, does not leave 2 when divided
    by 7; those are held out. A word that is learned from is scored without its own occurrence. Words that no
    such text has count as one event and are not spelled out.

    Columns: doc_id, held_out, n_tokens, n_known (words that were learned), train_tokens (all that were learned),
    base_score (by word counts with one added to each), score, and bits_per_byte, which is null for an empty
    text. Null texts are empty, null ids are learned from, and repeated rows stay. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = -(-size // SEGMENT_BYTES) or 1
    shard_bits = (size // SHARD_BYTES).bit_length()
    number = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))

    def dealt():
        return docs.select(
            F.pmod(number, F.lit(segments)).alias("segment"), F.col("doc_id").alias("doc_id"), F.col("text").alias("text"),
            F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out")).groupBy("segment")

    def list_words_and_pairs(docs: pa.Table) -> pa.Table:
        segment, number = Segment(docs), docs["segment"][0].as_py()
        order = np.argsort(segment.hashes, kind="stable")
        times = tuple(np.bincount(found, minlength=len(order))[order] for found in (segment.found[segment.learned], segment.found))
        return pa.concat_tables([runs_by_shard(number, 1, segment.hashes[order], times, shard_bits),
                                 runs_by_shard(number, 2, *distinct_runs(segment.pairs, segment.learned), shard_bits)])

    def list_triples(docs: pa.Table, held: pa.Table) -> pa.Table:
        segment = Segment(docs)
        at, triples = segment.triples(segment.pair_counts(counts_by_length(held)[2]))
        return runs_by_shard(docs["segment"][0].as_py(), 3, *distinct_runs(triples, segment.learned[at]), shard_bits)

    def learn_weights(docs: pa.Table, held: pa.Table) -> pa.Table:
        segment = Segment(docs)
        guesses, cell = segment.guesses(counts_by_length(held), corpus)
        shares = np.rint(guessed_shares(guesses[:, segment.learned], cell[segment.learned]) * PARTS).astype("i8").ravel()
        return pa.table({"slot": shares.nonzero()[0].astype("i4"), "share": shares[shares > 0]})

    def score(docs: pa.Table, held: pa.Table) -> pa.Table:
        return segment_scores(docs, counts_by_length(held), corpus, weights)

    found = materialized(dealt().applyInArrow(list_words_and_pairs, RUNS).groupBy("length", "shard").applyInArrow(add_up, COUNTS))
    sums = found.filter("segment is null and length = 1").agg(*[F.coalesce(F.sum(name), F.lit(0)) for name in Corpus._fields]).first()
    corpus = Corpus(*sums)
    counts = found.filter("segment is not null").select("segment", "length", "shard", "counts")
    triples = materialized(dealt().cogroup(counts.filter("length = 2").groupBy("segment")).applyInArrow(list_triples, RUNS)
                           .groupBy("length", "shard").applyInArrow(add_up, COUNTS))
    counts = counts.union(triples.filter("segment is not null").select(counts.columns))
    shares = np.zeros(PREDICTORS * CELLS)
    learned = dealt().cogroup(counts.groupBy("segment")).applyInArrow(learn_weights, "slot int, share long")
    for slot, share in materialized(learned.groupBy("slot").agg(F.sum("share"))).collect():
        shares[slot] = share / PARTS
    weights = mixing_weights(shares.reshape(PREDICTORS, CELLS))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt().cogroup(counts.groupBy("segment")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double, bits_per_byte double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all ``documents``."""
    return text_scores(table(spark, source_dir, "documents"))
