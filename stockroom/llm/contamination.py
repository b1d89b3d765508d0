"""Benchmark passages in documents, found with a positional inverted index.

Each window of ten benchmark words is looked for by its two rarest words, as counted over
all documents. Only those words' postings (document, position) are stored. Their positions,
shifted by the word's place in the window, are intersected; what is left is compared with
the text word by word, which gives exact matches. The same postings give proximity matches:
places where the two rarest words lie a few positions off.

Words are runs of ASCII letters and digits and of any characters beyond ASCII, with A to Z
in lower case. Everything here is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import free_name, table
from stockroom.operators.components import materialized

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Size of benchmark windows, as JSON, up to which they are sent to every task; more are joined by shuffle.
BROADCAST_BYTES = 64 << 20


def words_of(text: str | Column) -> Column:
    """The words of a text in order, in their own case. The first or last may be empty."""
    return F.split(text, BETWEEN_WORDS)


def lowered(word: str | Column) -> Column:
    """A to Z in lower case. ``lower`` does the same for ASCII, and faster."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def small(df: DataFrame) -> DataFrame:
    """``df`` (stored) marked for broadcast if its rows take few bytes, else as it is."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def benchmark_windows(items: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Distinct windows (window, words) of ``size`` words, and of all words of shorter items,
    and the items that hold them (window, item_id)."""
    words = F.filter(words_of(lowered(F.coalesce("text", F.lit("")))), lambda w: w != "")
    last = F.greatest(F.size("words") - size, F.lit(0))
    held = (items.select("item_id", words.alias("words")).filter(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select("item_id", F.slice("words", F.col("at") + 1, size).alias("words"))
            .withColumn("window", F.xxhash64("words")))
    return (materialized(held.select("window", "words").distinct()),
            held.filter("item_id is not null").select("window", "item_id").distinct())


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc, position, and the columns of ``terms``) for each word of ``docs`` in ``terms`` (word, ...)."""
    return (docs.select("doc", F.posexplode(words_of("text")).alias("position", "word"))
            .withColumn("word", lowered("word")).join(terms, "word"))


def index_benchmark(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two rarest words of each window (window, word, place, rarity), and their postings
    (doc, position, word). ``docs`` has doc and text."""
    places = materialized(windows.select("window", F.posexplode("words").alias("place", "word")))
    vocabulary = small(materialized(places.select("word").distinct()))
    counts = postings(docs, vocabulary).groupBy("word").count()
    order = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "word", "place")
    rarest = materialized(places.join(counts, "word", "left").withColumn("rarity", F.row_number().over(order))
                          .filter("rarity <= 2").drop("count"))
    terms = small(materialized(rarest.select("word").distinct()))
    return rarest, materialized(postings(docs, terms).select("doc", "position", "word").distinct())


def places_near(rarest: DataFrame, index: DataFrame, slack: int = 0) -> DataFrame:
    """(doc, window, start, off): where the two rarest words of a window occur, at most
    ``slack`` positions off their places. A one-word window needs that word only."""
    start = (F.col("position") - F.col("place")).alias("start")
    rare = small(rarest)
    first = index.join(rare.filter("rarity = 1"), "word").select("doc", "window", start)
    if slack:
        shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("off")
    else:
        shifts = F.lit(0).alias("off")
    second = (index.join(rare.filter("rarity = 2"), "word").select("doc", "window", start)
              .select("doc", "window", F.col("start").alias("found"), shifts)
              .select("doc", "window", (F.col("found") + F.col("off")).alias("start"), "off"))
    alone = rare.groupBy("window").agg(F.max("rarity").alias("n")).filter("n = 1").select("window")
    return first.join(second, ["doc", "window", "start"]).unionByName(
        first.join(alone, "window", "left_semi").withColumn("off", F.lit(0)))


def exact_matches(docs: DataFrame, windows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Those of ``candidates`` (doc, window, start) whose words are the window's: doc, window,
    start and size. A document's candidates are checked beside its words, read once. One that
    would start before the text cannot be whole."""
    wanted = (candidates.filter("start >= 0").join(small(windows), "window")
              .groupBy("doc").agg(F.collect_list(F.struct("window", "start", "words")).alias("wanted")))
    found = F.filter("wanted", lambda w: F.slice(F.col("found"), w["start"] + 1, F.size(w["words"])) == w["words"])
    return (docs.join(wanted, "doc").withColumn("found", words_of(lowered("text")))
            .select("doc", F.explode(found).alias("hit"))
            .select("doc", "hit.window", "hit.start", F.size("hit.words").alias("size")))


def with_keys(docs: DataFrame) -> DataFrame:
    """(doc, text) of distinct rows; ``doc`` is a key of the id and text, as ids may repeat."""
    return docs.select(row_key().alias("doc"), "text").filter("text is not null")


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words inside any
    window of a benchmark item), n_items, items_sha256 (of their sorted ids) and contaminated.

    ``items`` has item_id and text; one without words is never found. A null text has no
    words. Other columns are ignored.
    """
    texts = with_keys(docs)
    windows, holders = benchmark_windows(items, size)
    rarest, index = index_benchmark(texts, windows)
    candidates = places_near(rarest, index).select("doc", "window", "start").distinct()
    hits = materialized(exact_matches(texts, windows, candidates).distinct())

    earlier = Window.partitionBy("doc").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    n_hit = (hits.select("doc", "start", "size").distinct().select("doc", covered.alias("words"))
             .groupBy("doc").agg(F.sum("words").alias("n_hit")))
    found = (hits.select("doc", "window").distinct().join(small(materialized(holders)), "window")
             .select("doc", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("doc").agg(F.sort_array(F.collect_list("item")).alias("items")))

    words = words_of("text")
    n_words = F.size(words) - (F.get(words, F.lit(0)) == "").cast("int") - (
        (F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    rows = docs.select("doc_id", row_key().alias("doc"), F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(n_hit.join(found, "doc", "left"), "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def proximity_matches(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 3) -> DataFrame:
    """(doc_id, item_id, start, off): where the two rarest words of a benchmark window lie up
    to ``slack`` positions off their distance in it; ``off`` is 0 where they fit exactly."""
    texts = with_keys(docs)
    windows, holders = benchmark_windows(items, size)
    rarest, index = index_benchmark(texts, windows)
    ids = docs.select("doc_id", row_key().alias("doc")).distinct()
    return (places_near(rarest, index, slack).join(holders, "window")
            .join(ids, "doc").select("doc_id", "item_id", "start", "off").distinct())


def without_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item; columns stay."""
    texts = with_keys(docs)
    windows, _ = benchmark_windows(items, size)
    rarest, index = index_benchmark(texts, windows)
    candidates = places_near(rarest, index).select("doc", "window", "start").distinct()
    name = free_name(docs, "hit")
    hit = materialized(exact_matches(texts, windows, candidates).select(F.col("doc").alias(name)).distinct())
    return docs.join(hit, row_key() == F.col(name), "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in every whole text of ``documents``."""
    return contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
