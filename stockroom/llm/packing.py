"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only lengths matter for packing, and there are at most ``capacity`` different ones. Spark
counts the pieces of each length; bin completion then plans on those counts, so the plan has
the same small size for any number of documents. Spark finally deals the pieces out: a
piece's rank among those of its length says which planned place it takes.

Bin completion: the largest piece left starts a sequence, and a branch-and-bound search over
its fillings looks for the least waste. Repeating that filling as often as the counts allow gives a
best-fit plan. Where it needs more sequences than the total length does, its last sequences are
planned anew: undominated fillings around the largest piece are tried in order of their waste, and a
branch ends once the waste so far rules out fewer sequences than the best plan has.
"""

from __future__ import annotations

import logging
import os
import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.llm.token_ids import encoder, tokenizer_definition
from stockroom.operators.components import materialized

END_ID = 0
#: Pieces of one length are ranked in so many shards, as one length may hold most of them.
SHARDS = 1024
#: Steps of one search before its best filling so far is taken.
SEARCH_STEPS = 5_000
#: Last sequences of a plan that are planned anew to save one, and steps before that is given up (and logged).
LATE_SEQUENCES, COMPLETION_STEPS = 24, 200_000


class SearchEnded(Exception):
    """A search took all its steps."""


def best_filling(room: int, counts: dict[int, int]) -> dict[int, int]:
    """Lengths (and how many of each) that together leave the least of ``room`` unused."""
    lengths = sorted((n for n in counts if n <= room), reverse=True)
    if not lengths:
        return {}
    ascending = [-n for n in lengths]
    mass = [0]
    for n in reversed(lengths):
        mass.append(mass[-1] + n * counts[n])
    mass.reverse()  # mass[i]: everything from the i-th length on
    best: tuple[int, tuple[tuple[int, int], ...]] = (0, ())
    steps = 0

    def search(i: int, left: int, chosen: tuple[tuple[int, int], ...]) -> None:
        nonlocal best, steps
        if room - left > best[0]:
            best = (room - left, chosen)
        i = max(i, bisect_left(ascending, -left))
        while i < len(lengths) and best[0] < room and steps < SEARCH_STEPS:
            if room - left + min(left, mass[i]) <= best[0]:
                return  # not even all that remains would waste less
            n = lengths[i]
            for times in range(min(counts[n], left // n), 0, -1):
                steps += 1
                search(i + 1, left - times * n, (*chosen, (n, times)))
                if best[0] == room or steps >= SEARCH_STEPS:
                    return
            if left < 2 * lengths[-1]:
                return  # only one more fits, so a shorter one is dominated
            i += 1

    search(0, room, ())
    return dict(best[1])


def without(counts: dict[int, int], filling: dict[int, int]) -> dict[int, int]:
    return {n: c - filling.get(n, 0) for n, c in counts.items() if c > filling.get(n, 0)}


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings (length: pieces) and how often each repeats, the fullest around the longest piece first."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        filling = best_filling(capacity - longest, without(left, {longest: 1}))
        filling = {longest: 1 + filling.pop(longest, 0), **filling}
        repeats = min(left[n] // k for n, k in filling.items())
        plan.append((filling, repeats))
        left = without(left, {n: k * repeats for n, k in filling.items()})
    return plan


def complete(counts: dict[int, int], capacity: int, spare: int) -> list[dict[int, int]] | None:
    """Fillings that take all pieces and leave at most ``spare`` unused in all; None if there are none."""
    failed: set[tuple[tuple[int, int], ...]] = set()
    steps = 0

    def fillings(lengths: list[int], left: dict[int, int], room: int, chosen: dict[int, int], most: int) -> Iterator[tuple[int, dict[int, int]]]:
        """Fillings that leave at most ``most`` of ``room``, unless a longer piece could replace one of theirs."""
        nonlocal steps
        steps += 1
        if steps > COMPLETION_STEPS:
            raise SearchEnded
        if not lengths:
            unused = [n for n, c in left.items() if c > chosen.get(n, 0)]
            if room <= most and not any(n <= room or any(0 < n - k <= room for k in chosen) for n in unused):
                yield room, chosen
            return
        n, *shorter = lengths
        for times in range(min(left[n], room // n), -1, -1):
            yield from fillings(shorter, left, room - times * n, {**chosen, n: times} if times else chosen, most)

    def fill(left: dict[int, int], spare: int) -> list[dict[int, int]] | None:
        if not left:
            return []
        state = tuple(sorted(left.items()))
        if state in failed:
            return None
        longest = max(left)
        rest = without(left, {longest: 1})
        ways = fillings(sorted(rest, reverse=True), rest, capacity - longest, {}, spare)
        for waste, filling in sorted(ways, key=lambda way: way[0]):
            later = fill(without(rest, filling), spare - waste)
            if later is not None:
                return [{longest: 1 + filling.get(longest, 0), **{n: k for n, k in filling.items() if n != longest}}, *later]
        failed.add(state)
        return None

    return fill(counts, spare)


def fewest_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``best_fit``, with its last sequences planned anew for as long as that saves one."""
    plan = best_fit(counts, capacity)
    total, needed = sum(n * c for n, c in counts.items()), sum(repeats for _, repeats in plan)
    while needed > -(-total // capacity):
        kept, late, sequences = list(plan), {}, 0
        while kept and sequences < LATE_SEQUENCES:
            filling, repeats = kept.pop()
            taken = min(repeats, LATE_SEQUENCES - sequences)
            if taken < repeats:
                kept.append((filling, repeats - taken))
            sequences += taken
            for n, k in filling.items():
                late[n] = late.get(n, 0) + k * taken
        spare = (sequences - 1) * capacity - sum(n * c for n, c in late.items())
        try:
            better = complete(late, capacity, spare) if spare >= 0 else None
        except SearchEnded:
            logging.getLogger(__name__).warning("packing: the search for fewer than %d sequences ended early", needed)
            better = None
        if better is None:
            break
        plan, needed = [*kept, *((filling, 1) for filling in better)], needed - 1
    return plan


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, end rank, first sequence, pieces of this
    length in each sequence, offset of the first)."""
    used, places, sequence = dict.fromkeys(counts, 0), [], 0
    for filling, repeats in fewest_sequences(counts, capacity):
        offset = 0
        for n, k in filling.items():
            places.append((n, used[n], used[n] + repeats * k, sequence, k, offset))
            used[n] += repeats * k
            offset += n * k
        sequence += repeats
    return places


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of tokenized documents: id, piece, start, length, ids_crc32 (and ids if asked).

    A document is its ids and an end id; only one longer than ``capacity`` is cut. A null or
    empty text is the end id alone. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(definition.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                ids = ids_of(text or "") + struct.pack("<I", END_ID)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, struct.unpack(f"<{len(part) // 4}I", part)) if with_ids else row)
            out = pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])
            out[id_col] = out[id_col].astype(batch.iloc[:, 0].dtype)
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInPandas(cut, schema + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless from 0 in each sequence.

    Needs ``length`` from 1 to ``capacity`` and ``piece``; equal rows each get a place.
    """
    spark = pieces.sparkSession
    pieces = materialized(pieces.withColumn("shard", F.pmod(F.xxhash64(id_col, "piece"), F.lit(SHARDS))))
    counts = materialized(pieces.groupBy("length", "shard").count())
    lengths = counts.groupBy("length").agg(F.sum("count").alias("n")).collect()  # at most capacity rows
    places = spark.createDataFrame(
        plan_sequences({r.length: r.n for r in lengths}, capacity),
        "length long, rank_from long, rank_to long, sequence_from long, each long, offset_from long")
    before = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (
        pieces
        .withColumn("row", F.row_number().over(
            Window.partitionBy("length", "shard").orderBy(id_col, "piece", "ids_crc32")))
        .join(counts.select("length", "shard", F.coalesce(before, F.lit(0)).alias("before")), ["length", "shard"])
        .withColumn("rank", F.col("before") + F.col("row") - 1)
    )
    # The plan has a few rows for each length at most, whatever the corpus.
    placed = ranked.join(F.broadcast(places), "length").filter("rank >= rank_from and rank < rank_to")
    nth = F.col("rank") - F.col("rank_from")
    return placed.select(
        *[c for c in pieces.columns if c != "shard"],
        (F.col("sequence_from") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("offset_from") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"))


def assemble(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return pack(cut_documents(table(spark, source_dir, "documents"), word_tokenizer()))
