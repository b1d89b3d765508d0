"""Quality of documents by an interpolated modified Kneser-Ney word model of trusted text.

Words and bigrams of labelled documents are counted and joined in Spark. Documents are dealt into
folds, and each is scored by the counts of the other folds only, so that a labelled document
is scored just as one without a label. Each document has two figures:

* its perplexity under the trusted model (text that reads like none of the trusted);
* its contrast: how much likelier its two most telling words are in rejected than in
  trusted text, on average. One chance word in a long text says little.

Limits come from the same figures of all labelled documents, for each language.

The model is fitted on at most ``SAMPLE_BYTES`` of trusted and as much of rejected text, shared equally
among languages, so its size is bounded and every task can hold it. Scores and limits cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import free_name, table
from stockroom.llm.token_ids import Memo, encoder
from stockroom.operators.components import materialized

#: Text that the model is fitted on, for trusted and for rejected documents each. A short text counts as SHORT_BYTES.
SAMPLE_BYTES, SHORT_BYTES = 8 << 20, 256
#: Documents are scored by the labelled documents of all folds but their own.
FOLDS = 4
#: Share of a language's trusted documents that pass its limit of perplexity.
QUANTILE = 0.998
#: A language's own limits weigh as many documents as it has labelled, trusted and toxic; the common ones weigh so many.
COMMON_TRUSTED, COMMON_TOXIC = 50, 5
#: A document's perplexity counts so many words of average text, so short ones vary less.
PRIOR_WORDS = 20
#: Documents whose words are looked up together, and words whose hashes a task remembers.
SCORED_DOCS, KNOWN_WORDS = 512, 100_000
#: In place of words: the begin and the end of a text.
START, END = 0, 1


def word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.rstrip(".,;:") or word) >> 1


def fold() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")


def labelled(labels: DataFrame) -> DataFrame:
    """(doc_id, trusted, toxic); a document with any bad label is not trusted."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return (labels.filter("doc_id is not null").groupBy("doc_id")
            .agg(F.min(good).alias("trusted"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
            .filter("trusted is not null"))


def each_fold(make) -> list:
    return [make(k) for k in range(FOLDS)]


def fitting_sample(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, trusted) of the labelled documents that the model is fitted on, drawn by hash from each language."""
    size = F.greatest(F.octet_length("text"), F.lit(SHORT_BYTES))
    sized = docs.filter("text is not null").select("doc_id", "lang", size.alias("size")).join(known.select("doc_id", "trusted"), "doc_id")
    totals = sized.groupBy("trusted", "lang").agg(F.sum("size").alias("total"))
    share = F.lit(SAMPLE_BYTES) / F.count("*").over(Window.partitionBy("trusted")) / F.col("total")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    rates = totals.select(F.col("trusted").alias("class"), F.col("lang").alias("language"), share.alias("share"))
    return (sized.join(rates, (F.col("trusted") == F.col("class")) & F.col("lang").eqNullSafe(F.col("language")))
            .filter(draw < F.col("share")).select("doc_id", "trusted"))


def bigram_counts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(trusted, a, b, n, n0, n1, ...) over the documents of ``sample``: occurrences, and those
    outside each fold. Words are hashes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder.cache_clear()  # a reused worker may still remember tokens of an earlier job
        hashes = Memo(word_hash, KNOWN_WORDS)
        for batch in batches:
            for (trusted, part), texts in batch.groupby(["trusted", "fold"])["text"]:
                rows = [[START, *map(hashes.__getitem__, text.lower().split()), END] for text in texts]
                pairs = pd.DataFrame({"a": np.concatenate([r[:-1] for r in rows]).astype("i8"),
                                      "b": np.concatenate([r[1:] for r in rows]).astype("i8")})
                counts = pairs.groupby(["a", "b"], sort=False).size().reset_index(name="n")
                yield counts.assign(trusted=trusted, fold=part)[["trusted", "fold", "a", "b", "n"]]

    outside = each_fold(lambda k: F.sum(F.when(F.col("fold") != k, F.col("n")).otherwise(0)).alias(f"n{k}"))
    return (docs.filter("text is not null").join(F.broadcast(sample), "doc_id").select("trusted", fold().alias("fold"), "text")
            .mapInPandas(count, "trusted boolean, fold int, a long, b long, n long")
            .groupBy("trusted", "a", "b").agg(F.sum("n").alias("n"), *outside))


def discounts(counts: DataFrame, n: str) -> list[float]:
    """Kneser-Ney discounts of counts of one, two, and three or more."""
    found = {r[0]: r[1] for r in counts.filter(F.col(n) <= 4).groupBy(n).count().collect()}
    of = [max(found.get(i, 0), 1) for i in range(1, 5)]
    y = of[0] / (of[0] + 2 * of[1])
    return [min(max(i - (i + 1) * y * of[i] / of[i - 1], 0.1), i) for i in range(1, 4)]


def less_discount(n: str, by: list[float]) -> Column:
    return F.when(F.col(n) == 0, 0.0).when(F.col(n) == 1, by[0]).when(F.col(n) == 2, by[1]).otherwise(by[2])


def word_probabilities(counts: DataFrame) -> tuple[DataFrame, list[float]]:
    """(word, p0, p1, ...) without each fold, and the probabilities of an unknown word."""
    words = materialized(counts.groupBy(F.col("b").alias("word")).agg(
        F.sum("n").alias("n"), F.count("*").alias("before"),  # distinct words before it
        *each_fold(lambda k: F.sum((F.col(f"n{k}") > 0).cast("long")).alias(f"before{k}"))))
    by = discounts(words, "before")
    sums = words.agg(*[c for k in range(FOLDS) for c in (
        F.sum(f"before{k}"), F.sum((F.col(f"before{k}") > 0).cast("long")), F.sum(less_discount(f"before{k}", by)))]).first()
    totals = each_fold(lambda k: float(sums[3 * k] or 1))
    unknown = each_fold(lambda k: (sums[3 * k + 2] or 1.0) / totals[k] / ((sums[3 * k + 1] or 0) + 1))
    return words.select("word", *each_fold(
        lambda k: ((F.col(f"before{k}") - less_discount(f"before{k}", by)) / totals[k] + unknown[k]).alias(f"p{k}"))), unknown


def model_terms(counts: DataFrame) -> tuple[DataFrame, DataFrame, list[float]]:
    """What a word (word, s0, c0, s1, c1, ...) and a bigram (a, b, s0, s1, ...) add to a text's surprise,
    and a word's contrast, without each fold; and the surprise of an unknown word.

    A word's surprise is what it differs by from an unknown word, and a bigram's what it differs by
    from its words.
    """
    trusted = counts.filter("trusted")
    good, unknown = word_probabilities(trusted)
    bad, unseen = word_probabilities(counts.filter("not trusted"))
    by = discounts(trusted, "n")
    follows = trusted.groupBy(F.col("a").alias("word")).agg(
        *each_fold(lambda k: F.sum(f"n{k}").alias(f"total{k}")),
        *each_fold(lambda k: F.sum(less_discount(f"n{k}", by)).alias(f"spare{k}")))
    back_off = each_fold(lambda k: F.when(F.col(f"total{k}") > 0, F.col(f"spare{k}") / F.col(f"total{k}")).otherwise(1.0))
    words = materialized(
        good.join(follows.select("word", *each_fold(lambda k: back_off[k].alias(f"w{k}")),
                                 *each_fold(lambda k: F.col(f"total{k}"))), "word", "full")
        .join(bad.select("word", *each_fold(lambda k: F.col(f"p{k}").alias(f"q{k}"))), "word", "full"))

    def p(k: int) -> Column:
        return F.when(F.col("word") == START, 1.0).otherwise(F.coalesce(f"p{k}", F.lit(unknown[k])))

    def contrast(k: int) -> Column:
        rejected = F.when((F.col("word") > END) & (F.col(f"q{k}") > unseen[k]), F.log(F.col(f"q{k}") / p(k)))
        return F.greatest(F.coalesce(rejected, F.lit(0.0)), F.lit(0.0))

    def surprise(k: int) -> Column:
        usual = F.when(F.col("word") == START, 1.0).otherwise(unknown[k])
        return -F.log(p(k) / usual * F.coalesce(f"w{k}", F.lit(1.0)))

    alone = words.select("word", *[c for k in range(FOLDS) for c in (
        surprise(k).cast("float").alias(f"s{k}"), contrast(k).cast("float").alias(f"c{k}"))])
    first = words.select(F.col("word").alias("a"), *each_fold(lambda k: (F.col(f"w{k}") * F.col(f"total{k}")).alias(f"spare{k}")))
    second = words.select(F.col("word").alias("b"), *each_fold(lambda k: p(k).alias(f"p{k}")))

    def gain(k: int) -> Column:
        own = (F.col(f"n{k}") - less_discount(f"n{k}", by)) / (F.col(f"spare{k}") * F.col(f"p{k}"))
        return -F.log1p(F.when(F.col(f"n{k}") > 0, own).otherwise(0.0))

    pairs = trusted.join(first, "a").join(second, "b").select("a", "b", *each_fold(lambda k: gain(k).cast("float").alias(f"s{k}")))
    return alone, pairs, [-float(np.log(u)) for u in unknown]


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a.astype("u8") * np.uint64(0x9E3779B97F4A7C15) + b.astype("u8")) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def look_up_table(terms: DataFrame, keys: list[str], values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of ``terms`` and their values, packed in tasks as a model is bounded but large."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = [batch[k].to_numpy() for k in keys]
            key = pair_key(*key) if len(key) > 1 else key[0].astype("u8")
            held = np.stack([batch[v].to_numpy() for v in values], axis=1).astype("f4")
            yield pa.RecordBatch.from_arrays([pa.array([key.tobytes()]), pa.array([held.tobytes()])], ["keys", "held"])

    packed = terms.mapInArrow(pack, "keys binary, held binary").toArrow()
    key = np.frombuffer(b"".join(packed["keys"].to_pylist()), "u8")
    held = np.frombuffer(b"".join(packed["held"].to_pylist()), "f4").reshape(-1, len(values))
    order = np.argsort(key)
    return key[order], held[order]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are in sorted ``keys``, and where those are."""
    distinct, back = np.unique(wanted, return_inverse=True)  # sorted look-ups stay close together
    at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
    known = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
    known = known[back]
    return known, at[back[known]]


def scored(docs: DataFrame, words: DataFrame, pairs: DataFrame, unknown: list[float]) -> DataFrame:
    """(doc_id, text_hash, lang, n_words, surprise, contrast) for each row of ``docs``."""
    model = docs.sparkSession.sparkContext.broadcast((
        look_up_table(words, ["word"], [f"{c}{k}" for c in "sc" for k in range(FOLDS)]),
        look_up_table(pairs, ["a", "b"], [f"s{k}" for k in range(FOLDS)])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # a reused worker may still remember tokens of an earlier job
        hashes = Memo(word_hash, KNOWN_WORDS)
        (word_keys, word_values), (pair_keys, pair_values) = model.value
        for batch in (whole.slice(at, SCORED_DOCS) for whole in batches for at in range(0, whole.num_rows, SCORED_DOCS)):
            texts = [np.array([START, *map(hashes.__getitem__, (text.as_py() or "").lower().split()), END], "i8")
                     for text in batch["text"]]
            sizes, words = np.array([len(t) for t in texts]), np.concatenate(texts)
            doc, part = np.repeat(np.arange(len(texts)), sizes), batch["fold"].to_numpy()
            known, at = find(word_keys, words.astype("u8"))
            of = doc[known]
            surprise = np.array(unknown)[part] * (sizes - 1) + np.bincount(of, word_values[at, part[of]], len(texts))
            telling = word_values[at, FOLDS + part[of]]
            of, telling = of[telling > 0], telling[telling > 0]
            order = np.lexsort((-telling, of))
            of, telling = of[order], telling[order]
            top = np.ones(len(of), bool)
            top[2:] = of[2:] != of[:-2]
            contrast = np.bincount(of[top], telling[top], len(texts)) / 2
            inside = np.flatnonzero(words[1:] != START)
            known, at = find(pair_keys, pair_key(words[inside], words[inside + 1]))
            of = doc[inside[known]]
            surprise += np.bincount(of, pair_values[at, part[of]], len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], batch["lang"], pa.array(sizes - 2), pa.array(np.where(sizes > 2, surprise, 0.0)), pa.array(contrast)],
                ["doc_id", "text_hash", "lang", "n_words", "surprise", "contrast"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "lang", F.coalesce(fold(), F.lit(0)).alias("fold"), "text")
    return rows.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, "
                                  f"lang {docs.schema['lang'].dataType.simpleString()}, n_words long, surprise double, contrast double")


def contrast_limits(known: DataFrame, by: list[str]) -> DataFrame:
    """(``by``, most_contrast, trusted, toxic): the limit that rejects the least share of
    trusted documents and accepts the least share of toxic ones, together."""
    steps = (known.groupBy(*by, F.round("contrast", 2).alias("step"))
             .agg(F.count_if("trusted").alias("good"), F.count_if("toxic").alias("bad")))
    every, so_far = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("step")
    share = [F.coalesce(F.try_divide(F.sum(c).over(so_far), F.sum(c).over(every)), F.lit(0.0)) for c in ("good", "bad")]
    limit = (F.col("step") + F.coalesce(F.lead("step").over(so_far), "step")) / 2
    return (steps.select(*by, limit.alias("limit"), (share[1] - share[0]).alias("cost"), "good", "bad").groupBy(*by)
            .agg(F.min_by("limit", F.struct("cost", "limit")).alias("most_contrast"),
                 F.sum("good").alias("trusted"), F.sum("bad").alias("toxic")))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    known = materialized(labelled(labels))
    counts = materialized(bigram_counts(docs, fitting_sample(docs, known)))
    scores = materialized(scored(docs, *model_terms(counts)))

    known = materialized(scores.filter("n_words > 0").join(known, "doc_id"))
    trusted = known.filter("trusted")
    usual = trusted.agg(F.sum("surprise") / F.sum("n_words")).first()[0]
    # The mean surprise of a word; its exponential is the perplexity.
    mean = (F.col("surprise") + F.lit(PRIOR_WORDS * (usual or 0.0))) / (F.col("n_words") + PRIOR_WORDS)
    most = F.percentile_approx(mean, QUANTILE, 10_000).alias("most_surprise")
    common = [trusted.agg(most).first()[0], contrast_limits(known, []).first()[0] if usual is not None else None]

    def limit(own: str, shared: float | None, weight: Column) -> Column:
        """A language's own limit, drawn towards the common one where few documents speak for it."""
        shared = F.lit(shared).cast("double")
        return F.coalesce(F.col(own) * weight + shared * (1 - weight), shared)

    of_language = (contrast_limits(known, ["lang"]).drop("trusted")
                   .join(trusted.groupBy(F.col("lang").alias("language")).agg(most, F.count("*").alias("n")), F.col("lang").eqNullSafe(F.col("language")), "left")
                   .select(F.col("lang").alias("spoken"),
                           limit("most_surprise", common[0], F.col("n") / (F.col("n") + COMMON_TRUSTED)).alias("most_surprise"),
                           limit("most_contrast", common[1], F.col("toxic") / (F.col("toxic") + COMMON_TOXIC)).alias("most_contrast")))
    rejected = ((mean > F.coalesce("most_surprise", F.lit(common[0]).cast("double")))
                | (F.col("contrast") > F.coalesce("most_contrast", F.lit(common[1]).cast("double"))))
    return scores.join(of_language, F.col("lang").eqNullSafe(F.col("spoken")), "left").select(
        "doc_id", "text_hash", "lang", "n_words", F.exp(mean).alias("perplexity"), "contrast",
        (~F.coalesce(rejected, F.lit(False))).alias("accepted"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, lang, text): doc_id, lang, n_words, perplexity,
    contrast and accepted.

    ``labels`` has doc_id, quality and toxic (1 or 0); trusted text is of quality 1 and not
    toxic. Null and empty texts are accepted, and so is everything if no text is trusted.
    Other columns are ignored.
    """
    return judged(docs, labels).drop("text_hash")


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected rows; columns stay."""
    id_name, hash_name = free_name(docs, "rejected_id"), free_name(docs, "rejected_hash")
    rejected = judged(docs, labels).filter("not accepted").select(
        F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name)).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col(id_name)) & (F.xxhash64("text") == F.col(hash_name)), "left_anti")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels``."""
    return quality_scores(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
