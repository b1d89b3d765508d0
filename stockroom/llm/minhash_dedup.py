"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is its set of word shingles. Its signature has 40 symbols of 16 bits; two
documents agree on a symbol about as often as their sets overlap. The signature is split
into eight chunks of five symbols. If two signatures differ in at most 15 symbols, some
chunk differs in at most one (pigeonhole), so each chunk is indexed once for every symbol
that may be wrong, and the pair meets under one of those keys. At a similarity of 0.8, about
2 pairs in 100,000 meet under none.

Every link is confirmed on the full sets. A document is first compared with one centre of the
buckets it is in, which settles most large groups of copies. Where a bucket still holds
several groups, similar pairs across them are found by prefixes: with shingles sorted from
rare to common, two similar sets share one early enough for the rest to suffice. Parity bitmaps
then rule out pairs whose sets differ too much. Both tests are exact, so no link that joins two
groups is lost, and a group's pairs are never listed.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import free_name, table
from stockroom.llm.token_ids import Memo
from stockroom.operators.components import connected_components, materialized

CHUNKS, WIDTH, ERRORS = 8, 5, 1
KEPT_SYMBOLS = list(itertools.combinations(range(WIDTH), WIDTH - ERRORS))
#: Hash functions x -> x * FACTORS + SHIFTS (mod 2^64), the same in every task and run.
FACTORS, SHIFTS = np.random.default_rng(7).integers(1, 2**63, (2, CHUNKS * WIDTH), "u8") | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles hashed at once, so that a very long text needs little memory.
AT_ONCE = 50_000
#: Slots in which shingle frequencies are counted; they only order shingles.
FREQUENCIES = 2**16
#: 64-bit words of a set's parity bitmap.
BITMAP_WORDS = 4
#: Earlier shingles that each shingle of a prefix carries, to tell repeated meetings.
EARLIER = 4


def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def shingle_set(text: str | None, words: Memo, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles of a text.

    Words are what ASCII white space separates, with A to Z in lower case. A text of fewer
    words is one shingle; one without words has none.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(words.__getitem__, split), "u8", len(split))
    size = min(size, len(hashes))
    rolled = np.full(len(hashes) - size + 1, size, "u8")
    for i in range(size):
        rolled = (rolled ^ hashes[i:len(hashes) - size + 1 + i]) * MIX
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a set is indexed: for each chunk, one for each allowed error."""
    least = np.full(CHUNKS * WIDTH, np.iinfo("u8").max, "u8")
    for i in range(0, len(shingles), AT_ONCE):
        least = np.minimum(least, (shingles[i:i + AT_ONCE, None] * FACTORS + SHIFTS).min(0))
    symbols = (least & np.uint64(0xFFFF)).reshape(CHUNKS, WIDTH)
    keys = np.zeros((CHUNKS, len(KEPT_SYMBOLS)), "u8")
    for n, kept in enumerate(KEPT_SYMBOLS):
        for j in kept:
            keys[:, n] = keys[:, n] << np.uint64(16) | symbols[:, j]
    tags = np.arange(keys.size, dtype="u8").reshape(keys.shape)
    return ((keys ^ tags * MIX) * MIX).astype("i8").ravel()


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, node, keys); equal sets share a node, an empty one has none."""

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_hashes()
        for batch in batches:
            sets = [shingle_set(text, words, size) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": list(map(len, sets)),
                "node": pd.array([node_of(s) if len(s) else None for s in sets], "Int64"),
                "keys": [index_keys(s) if len(s) else None for s in sets]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        fingerprint, f"doc_id {kind}, text_hash long, n_shingles long, node long, keys array<long>")


def node_of(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on them.

    Shared shingles cancel out between two bitmaps, so these differ in at most as many bits
    as the sets differ in shingles.
    """
    slots = (shingles >> np.uint64(20)) % np.uint64(64 * BITMAP_WORDS)
    odd = np.bincount(slots.astype("i8"), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype("u1")).view("i8")


def sets_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) for each of ``nodes`` (node, doc_id), from the texts of those documents."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_hashes()
        for batch in batches:
            sets = [s for s in (shingle_set(text, words, size) for text in batch["text"]) if len(s)]
            yield pd.DataFrame({"node": list(map(node_of, sets)), "shingles": [s.tobytes() for s in sets]})

    ids = nodes.select(F.col("doc_id").alias("id")).distinct()
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    # An id may stand for several texts; those of other nodes go, and equal sets stay once.
    return texts.select("text").mapInPandas(read, "node long, shingles binary").join(
        nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"]):
                x, y = np.frombuffer(x, "u8"), np.frombuffer(y, "u8")
                both = np.concatenate([x, y])
                both.sort(kind="stable")  # two sorted runs: a merge
                common = int((both[1:] == both[:-1]).sum())
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[similar, ["a", "b"]]

    side = {s: sets.select(F.col("node").alias(s), F.col("shingles").alias(f"shingles_{s}")) for s in "ab"}
    long_enough = (F.least(*map(F.length, ("shingles_a", "shingles_b"))) * 100
                   >= F.greatest(*map(F.length, ("shingles_a", "shingles_b"))) * percent)
    return materialized(pairs.join(side["a"], "a").join(side["b"], "b").filter(long_enough)
                        .mapInPandas(compare, "a long, b long"))


def group_nodes(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of all ``nodes`` (node, doc_id, keys) that have links."""
    indexed = nodes.select("node", F.explode("keys").alias("key"))
    buckets = indexed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialized(indexed.join(buckets, "key"))
    met = members.select("node").distinct()
    sets = materialized(sets_of(docs, nodes.select("node", "doc_id").join(met, "node", "left_semi"), size))

    # The centre of a bucket is its document that meets most others, often the common original.
    meets = members.groupBy("node").agg(F.sum("n").alias("meets"))
    centres = members.join(meets, "node").groupBy("key").agg(F.max(F.struct("meets", "node")).alias("centre"))
    stars = (members.join(centres, "key").groupBy(F.col("node").alias("a"))
             .agg(F.max("centre").getField("node").alias("b")).filter("a <> b"))
    links = confirmed(stars, sets, percent)
    groups = connected_components(links)
    grouped = members.select("key", "node").join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    apart = materialized(grouped.join(mixed.select("key"), "key", "left_semi").select("node", "group").distinct())
    pairs = pairs_across_groups(apart, sets, percent)
    return connected_components(links.union(confirmed(pairs.distinct(), sets, percent)))


def shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """About how many of ``sets`` hold a shingle, by the last bits of its hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCIES, "i8")
        for batch in batches:
            for shingles in batch["shingles"]:
                total += np.bincount(np.frombuffer(shingles, "u8") & np.uint64(FREQUENCIES - 1), minlength=FREQUENCIES)
        yield pd.DataFrame({"slot": total.nonzero()[0], "n": total[total > 0]})

    found = sets.select("shingles").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(FREQUENCIES, "i8")
    frequencies[found["slot"]] = found["n"]
    return frequencies


def pairs_across_groups(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different groups of ``apart`` (node, group) that may be similar, some repeated."""
    apart = apart.join(apart.groupBy("group").agg(F.count("*").alias("members")), "group")
    sets = materialized(sets.join(apart, "node"))
    frequencies = sets.sparkSession.sparkContext.broadcast(shingle_frequencies(sets))
    bitmap = [f"bits{i}" for i in range(BITMAP_WORDS)]
    earlier = [f"earlier{i}" for i in range(EARLIER)]

    def prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, group, members, shingles in batch.itertuples(index=False):
                shingles = np.frombuffer(shingles, "u8")
                size = len(shingles)
                early = size - -(-percent * size // 100) + 1
                common = frequencies.value[shingles & np.uint64(FREQUENCIES - 1)]
                first = shingles[np.lexsort((shingles, common))[:early]].view("i8")
                padded = np.concatenate([np.full(EARLIER, node), first])  # a node equals no shingle
                more = dict(zip(bitmap, parity_bitmap(shingles)))
                more |= {name: padded[i:i + early] for i, name in enumerate(earlier)}
                yield pd.DataFrame({"shingle": first, "node": node, "group": group, "members": members,
                                    "size": size, "after": size - 1 - np.arange(early), **more})

    early = materialized(sets.select("node", "group", "members", "shingles").mapInPandas(
        prefix, "shingle long, node long, group long, members long, size long, after long, "
        + ", ".join(f"{name} long" for name in bitmap + earlier)))
    # Of two groups at least one is not the shingle's largest, so its members never meet each other.
    largest = (early.groupBy("shingle").agg(
        F.max_by("group", F.struct("members", "group")).alias("largest"), F.min("group").alias("low"),
        F.max("group").alias("high")).filter("low < high").select("shingle", "largest"))
    a, b = (early.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "group", "size", "after", *bitmap, *earlier)])
            for s in "ab")
    both = F.col("size_a") + F.col("size_b")
    differing = sum(F.bit_count(F.col(f"{bits}_a").bitwiseXOR(F.col(f"{bits}_b"))) for bits in bitmap)
    enough = (((F.least("after_a", "after_b") + 1) * (100 + percent) >= percent * both)
              & (differing * (100 + percent) <= (100 - percent) * both))
    # A pair that shares an earlier shingle has met there, under the same or easier conditions.
    met = functools.reduce(operator.or_, (F.col(f"{name}_a").isin(*[F.col(f"{n}_b") for n in earlier]) for name in earlier))
    return (a.join(largest, "shingle").filter("group_a <> largest").join(b, "shingle")
            .filter("group_a <> group_b and (group_b = largest or node_a > node_b)").filter(enough & ~met)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))


def near_duplicate_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component, component_id) for each row of ``docs``."""
    rows = materialized(fingerprints(docs, size))
    nodes = materialized(rows.filter("node is not null").groupBy("node")
                         .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")))
    groups = (nodes.select("node", "doc_id").join(group_nodes(docs, nodes, size, percent), "node", "left")
              .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.drop("keys").join(groups.drop("doc_id").join(least, "component"), "node", "left")


def near_duplicate_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (smallest
    doc_id reachable by links, itself included) and kept (whether it is that one).

    Documents are linked when their sets of ``size``-word shingles have a Jaccard similarity
    of ``percent`` or more. Null and empty texts are linked with nothing. Other columns are
    ignored.
    """
    component = F.coalesce("component_id", "doc_id")
    return near_duplicate_rows(docs, size, percent).select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id.

    Rows without words all stay. Columns stay as they are.
    """
    rows = materialized(near_duplicate_rows(docs, size, percent))
    chosen = (rows.filter("component is not null").groupBy("component")
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("one"))
              .select(F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash")))
    copies = rows.groupBy("doc_id", "text_hash").count().filter("count > 1")
    chosen = chosen.join(copies, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")),
                         "left").select("id", "hash", F.col("count").isNotNull().alias("repeated"))
    wordless = rows.filter("component is null").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.lit(False).alias("repeated")).distinct()

    id_name, hash_name = free_name(docs, "chosen_id"), free_name(docs, "chosen_hash")

    def rows_of(ids: DataFrame) -> DataFrame:
        ids = ids.select(F.col("id").alias(id_name), F.col("hash").alias(hash_name))
        return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(id_name)) & (F.xxhash64("text") == F.col(hash_name)), "left_semi")

    chosen = materialized(chosen.union(wordless))
    return rows_of(chosen.filter("not repeated")).union(
        rows_of(chosen.filter("repeated")).dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all ``documents``: four-word shingles, similarity 0.8."""
    return near_duplicate_documents(table(spark, source_dir, "documents"), size=4, percent=80)
