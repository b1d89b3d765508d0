"""Hard negatives for contrastive training, by threshold joins with an inverted index.

A threshold join finds all rows whose inner product with an anchor reaches a threshold. Its
index holds only the leading dimensions of a row: those after them are left out once the norm
of that suffix is too small to reach the threshold alone. Scores add up over the indexed
dimensions, and a pair is dropped when even the remaining norms can't bring it to the threshold.
Each anchor has windows to fill (its nearest rows of its own label, then rows of other labels
that score a little less than each of those). The threshold starts high and falls until they
are full; the index then grows by further dimensions, and sums already made are kept.

Anchors and rows are dealt into blocks, so a task holds one block of each, and only the best
few of a block pair travel on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.components import materialized

#: Steps of an inner product: components are whole 256ths.
SCALE = 256
#: Rows in a block: as many as fit, so that blocks travel little, but few enough to keep all tasks busy.
LEAST_BLOCK, LARGEST_BLOCK = 2048, 65_536
#: Rows of a block that share the length of their indexed part, and sums that a task holds at once.
TILE, SUMS = 1024, 1 << 21
#: Falling thresholds, as shares of the largest product that the norms allow; the last holds no pair back.
LEVELS = (0.8, 0.6, 0.45, 0.3, 0.15, -math.inf)


class SuffixIndex:
    """Rows by dimension, in tiles, with the norm of what follows each dimension."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-(rows.astype("f8") ** 2).sum(axis=0), kind="stable")  # heavy dimensions first
        self.rows = rows[:, self.order]
        self.rest = self.suffix_norms(self.rows)
        self.longest = self.rest[:, 0].max()

    @staticmethod
    def suffix_norms(rows: np.ndarray) -> np.ndarray:
        """Column k: norm of a row's dimensions from k on; a last column of zeros."""
        squares = rows.astype("f8")[:, ::-1] ** 2
        return np.pad(np.sqrt(np.cumsum(squares, axis=1))[:, ::-1], ((0, 0), (0, 1))) * (1 + 1e-9)

    def reaching(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For falling thresholds, each query's threshold and all pairs (query, row, score) that reach it.

        ``send`` takes the numbers of the queries that are still searched for.
        """
        queries = queries[:, self.order]
        rest = self.suffix_norms(queries)
        sums = np.zeros((len(queries), len(self.rows)), self.rows.dtype)
        indexed = np.zeros(-(-len(self.rows) // TILE), int)
        active = np.arange(len(queries))
        for level in LEVELS:
            least = level * self.longest
            threshold = np.where(rest[:, 0] > 0, least * rest[:, 0], 0.0) if level > 0 else np.full(len(queries), -np.inf)
            found = []
            for tile, held in enumerate(indexed):
                at = slice(tile * TILE, (tile + 1) * TILE)
                # Dimensions whose suffix could reach the threshold alone belong in the index.
                needed = max(held, int((self.rest[at] >= least).any(axis=0).sum())) if level > 0 else self.rows.shape[1]
                needed = min(needed, self.rows.shape[1])
                sums[active, at] += queries[active, held:needed] @ self.rows[at, held:needed].T
                indexed[tile] = needed
                most = sums[active, at] + np.outer(rest[active, needed], self.rest[at, needed])
                query, row = np.nonzero(most >= threshold[active, None])
                query, row = active[query], row + tile * TILE
                score = sums[query, row]
                if needed < self.rows.shape[1]:
                    score = score + (queries[query, needed:] * self.rows[row, needed:]).sum(axis=1)
                good = score >= threshold[query]
                found.append((query[good], row[good], score[good]))
            active = yield threshold, *map(np.concatenate, zip(*found))
            if not len(active):
                return


def fill_windows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool, size: int) -> Iterator[tuple]:
    """(anchor, window, row, score) arrays: the first ``size`` rows of each anchor's windows.

    Window w of an anchor holds the rows that score from low[w] to high[w], highest first and then by
    id, of its own label (``same``) or of any other.
    """
    index = SuffixIndex(rows["x"])
    step = max(1, SUMS // len(rows["x"]))
    for first in range(0, len(anchors["id"]), step):
        part = {name: values[first:first + step] for name, values in anchors.items()}
        low, high = part["low"], part["high"]  # a row for each anchor, NaN for no window
        full = ~(low <= high)
        search = index.reaching(part["x"])
        reply = None
        while True:
            try:
                threshold, anchor, row, score = search.send(reply)
            except StopIteration:
                break
            own = part["label"][anchor] == rows["label"][row]
            fits = (own if same else ~own) & (part["id"][anchor] != rows["id"][row])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            order = np.lexsort((rows["id"][row], -score, anchor))
            anchor, row, score = anchor[order], row[order], score[order]
            for w in range(low.shape[1]):
                inside = ~full[anchor, w] & (score >= low[anchor, w]) & (score <= high[anchor, w])
                a, r, s = anchor[inside], row[inside], score[inside]
                nth = np.arange(len(a)) - np.searchsorted(a, a)
                filled = np.bincount(a, minlength=len(low)) >= size
                done = ~full[:, w] & (filled | (threshold <= low[:, w]))
                taken = (nth < size) & done[a]
                yield first + a[taken], np.full(taken.sum(), w), r[taken], s[taken]
                full[:, w] |= done
            reply = np.flatnonzero(~full.all(axis=1))


def blocks(n: int, partitions: int) -> int:
    return max(1, -(-n // LARGEST_BLOCK), min(-(-n // LEAST_BLOCK), partitions))


def best_in_windows(anchors: DataFrame, rows: DataFrame, same: bool, size: int, counts: tuple[int, int]) -> DataFrame:
    """(anchor_id, window, rank, id, score): rows that fill the anchors' windows.

    ``anchors`` has id, label, x, and for each window low and high; ``rows`` has id, label and x.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor_blocks, row_blocks = (blocks(n, partitions if k else 1) for k, n in enumerate(counts))

    def of(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def vectors(side: pa.Table) -> np.ndarray:
        return side["x"].combine_chunks().flatten().to_numpy().reshape(side.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sides = [{"id": side["id"].to_numpy(), "label": side["label"].to_numpy(), "x": vectors(side)} for side in (left, right)]
            for name in ("low", "high"):
                lists = left[name].to_pylist()
                sides[0][name] = np.array([v + [math.nan] * (max(map(len, lists)) - len(v)) for v in lists], "f8")
            # Sums of whole numbers are exact in a double up to 2 ** 53, and in Python's integers beyond.
            most = np.prod([np.linalg.norm(side["x"].astype("f8"), axis=1).max() for side in sides])
            for side in sides:
                side["x"] = side["x"].astype("f8" if most < 2 ** 53 else object)
            found = [(sides[0]["id"][a], w, sides[1]["id"][r], s) for a, w, r, s in fill_windows(*sides, same, size)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 4
        return pa.table([pa.array(c.astype("i8")) for c in columns], ["anchor_id", "window", "id", "score"])

    keys = ["dims", "anchor_block", "row_block"]
    left = anchors.select("*", F.size("x").alias("dims"), of(anchor_blocks).alias("anchor_block"), each(row_blocks).alias("row_block"))
    fresh = [F.col(c).alias(c) for c in rows.columns]  # both sides may come from the same columns
    right = rows.select(*fresh, F.size("x").alias("dims"), each(anchor_blocks).alias("anchor_block"), of(row_blocks).alias("row_block"))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return (left.groupBy(keys).cogroup(right.groupBy(keys))
            .applyInArrow(search, "anchor_id long, window long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label, ids and labels being whole numbers; anchors are the rows where ``is_anchor`` holds. A
    score is the inner product of two vectors whose components are cut to whole 256ths. An anchor's positives
    are the ``positives`` other rows of its label with the highest scores. The negatives of a positive are the
    ``negatives`` highest-scoring rows of other labels that score no more than it and at least
    ``least_percent`` of it. Equal scores go by smaller id.

    Rows without id, label or vector, and those with null or non-finite components, take no part; vectors
    of different lengths never meet. Repeated rows stay apart, but no row meets its own id. Other
    columns are ignored.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = materialized(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"),
                F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    counts = rows.agg(F.count_if("is_anchor"), F.count("*")).first()
    anchors, rows = rows.filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    everything = [F.array(F.lit(edge).cast("double")).alias(name) for name, edge in (("low", "-Infinity"), ("high", "Infinity"))]
    nearest = materialized(best_in_windows(anchors.select("*", *everything), rows, True, positives, tuple(counts))
                           .select("anchor_id", F.col("rank").alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("nth", "positive_score"))).alias("held"))
    score = F.transform("held", lambda h: h["positive_score"].cast("double"))
    least = F.transform("held", lambda h: F.ceil(h["positive_score"] * least_percent / 100).cast("double"))
    found = best_in_windows(anchors.join(windows, "id").select("id", "label", "x", least.alias("low"), score.alias("high")),
                            rows, False, negatives, tuple(counts))
    return found.withColumn("nth", F.col("window") + 1).join(nearest, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
