"""Operators over whole corpora, against brute force on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm import contamination, minhash_dedup, quality, vector_dedup
from stockroom.operators.components import connected_components


def words(pick, count, vocabulary=3000):
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def reachable(nodes, linked):
    """Smallest node that each node reaches."""
    least = {n: n for n in nodes}
    while True:
        new = {n: min([least[n], *(least[m] for m in linked[n])]) for n in nodes}
        if new == least:
            return least
        least = new


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    pick = random.Random(2)
    shuffled = [pair if pick.random() < 0.5 else pair[::-1] for pair in edges]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(shuffled, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(4)
    texts = []
    for _ in range(12):
        base = words(pick, 60)
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randint(0, 5)):
                copy[pick.randrange(60)] = pick.choice(words(pick, 1))
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "Two words", "two  words", "", None, "x " * 5000]
    sets = []
    for text in texts:
        split = (text or "").lower().split()
        sets.append({tuple(split[i:i + 4]) for i in range(max(1, len(split) - 3))} if split else set())
    linked = {i: [j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)}
    least = reachable(range(len(sets)), linked)
    docs = spark.createDataFrame([("x", i, t, 1) for i, t in enumerate(texts)], "node string, doc_id long, text string, keys int")
    rows = minhash_dedup.near_duplicate_documents(docs, size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), least[i], least[i] == i) for i in range(len(sets))}
    kept = minhash_dedup.without_near_duplicates(docs.union(docs.filter("doc_id = 0")), size=4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in least if least[i] == i)


def test_vector_links_equal_brute_force(spark):
    random_state = np.random.default_rng(6)
    rows = []
    for centre in random_state.normal(size=(20, 12)):
        rows += [(centre + random_state.normal(scale=0.2, size=12)).tolist() for _ in range(12)]
    rows += [rows[0], rows[0], [0.0] * 12, [float("nan")] * 12, None, [1.0, 2.0]]
    labels = [i % 2 for i in range(len(rows) - 1)] + [None]
    units = [np.array(r) / np.linalg.norm(r) if r and 0 < np.linalg.norm(r) < np.inf else None for r in rows]
    linked = {i: [j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b)
                  and labels[i] == labels[j] is not None and a @ b >= 0.93] for i, a in enumerate(units)}
    least = reachable(range(len(rows)), linked)
    vectors = spark.createDataFrame([(i, v, n) for i, (v, n) in enumerate(zip(rows, labels))],
                                    "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    assert got == {i: (len(linked[i]), least[i], least[i] == i) for i in range(len(rows))}


def test_contamination_equals_brute_force(spark):
    pick = random.Random(8)
    items = [" ".join(words(pick, n, 40)) for n in (25, 25, 12, 4, 1)] + ["...", None]
    texts = [None, "", items[0].upper(), "é " + items[3] + "!" + items[2][5:], items[4] * 2]
    texts += [" ".join([*words(pick, 30, 40), *items[pick.randrange(2)].split()[pick.randrange(9):], *words(pick, 9, 40)]) for _ in range(30)]
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {(tuple(w[i:i + 10]), item) for item, text in enumerate(items) if (w := split(text)) for i in range(max(1, len(w) - 9))}
    want = {}
    for doc, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for window, item in windows:
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
        want[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {r.doc_id: tuple(r[1:]) for r in contamination.contamination(docs, bench).collect()} == want
    clean = contamination.without_contamination(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [d for d in want if not want[d][4]]
    near = contamination.proximity_matches(docs, bench, slack=2).filter("off = 0").select("doc_id").distinct()
    assert {d for d in want if want[d][4]} <= {r.doc_id for r in near.collect()}
    assert contamination.contamination(docs, bench.limit(0)).filter("contaminated").count() == 0


def test_documents_that_begin_inside_a_passage(spark):
    passage = [f"w{i}" for i in range(12)]
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    texts = [" ".join(passage[1:8]), " ".join(passage[1:]), " ".join(passage[3:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_hit for r in contamination.contamination(docs, items).collect()}
    assert found == {0: 0, 1: 11, 2: 0}
    assert {r.doc_id for r in contamination.without_contamination(docs, items).collect()} == {0, 2}


def test_other_columns_and_repeated_rows_are_harmless(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    docs = spark.createDataFrame([(1, passage, 1, 2, 3, 4, 5)] * 40 + [(2, "quite other words than those", 1, 2, 3, 4, 5)],
                                 "doc_id long, text string, id int, hash int, hit int, chosen_id int, HIT_ int")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    found = contamination.contamination(docs, items).groupBy("doc_id", "n_hit").count().collect()
    assert {tuple(r) for r in found} == {(1, 12, 40), (2, 0, 1)}
    _, index = contamination.index_benchmark(contamination.with_keys(docs), contamination.benchmark_windows(items, 10)[0])
    assert index.count() <= 12
    for kept, ids in ((contamination.without_contamination(docs, items), [2]), (minhash_dedup.without_near_duplicates(docs), [1, 2])):
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == ids


def labelled_corpus(spark, count=600):
    """Made-up texts: every fourth document has an odd word that no trusted text has."""
    pick = random.Random(9)
    rows = []
    for i in range(count):
        text = words(pick, 80, 200)
        if i % 4 == 0:
            text[10], text[40] = "zonk", "zonk,"
        rows.append((i, " ".join(text), "en", "src", 9))
    docs = spark.createDataFrame([*rows, (None, None, None, None, None), (count, "", "fr", "src", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(count // 2)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_quality_on_documents_without_labels(spark):
    docs, labels = labelled_corpus(spark)
    accepted = {r.doc_id: r.accepted for r in quality.quality_scores(docs, labels).collect()}
    assert accepted[None] and accepted[600]
    assert not any(accepted[i] for i in range(300, 600, 4))
    assert sum(accepted[i] for i in range(300, 600) if i % 4) >= 0.95 * 225
    docs = docs.withColumn("id", F.lit(1)).withColumn("hash", F.lit(2)).withColumn("text_hash", F.lit(3))
    kept = quality.accepted_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(accepted.values())
    assert quality.accepted_documents(docs, labels.limit(0)).count() == docs.count()


def plain_discounts(counts):
    """Kneser-Ney discounts of counts of one, two, and three or more."""
    of = [max(sum(c == i for c in counts.values()), 1) for i in range(1, 5)]
    y = of[0] / (of[0] + 2 * of[1])
    by = [min(max(i - (i + 1) * y * of[i] / of[i - 1], 0.1), i) for i in range(1, 4)]
    return lambda c: by[min(c, 3) - 1] if c else 0.0


def test_surprise_equals_a_plain_kneser_ney_model(spark):
    docs, labels = labelled_corpus(spark)
    texts = [(r.fold, r.trusted, [0, *r.text.split(), 1]) for r in docs.filter("text is not null").join(quality.labelled(labels), "doc_id").select(
        quality.fold().alias("fold"), "trusted", "text").collect()]

    def pairs(fold):
        return Counter(p for k, trusted, w in texts if trusted and k != fold for p in zip(w, w[1:]))

    discount = plain_discounts(pairs(None))
    discount_before = plain_discounts(Counter(b for _, b in pairs(None)))
    logs = {}
    for k in range(quality.FOLDS):
        counts = pairs(k)
        before = Counter(b for _, b in counts)
        total, follows, spare = sum(before.values()), Counter(), Counter()
        for (a, _), n in counts.items():
            follows[a] += n
            spare[a] += discount(n)
        unknown = sum(map(discount_before, before.values())) / total / (len(before) + 1)

        def surprise(a, b, counts=counts, before=before, total=total, follows=follows, spare=spare, unknown=unknown):
            word = (before[b] - discount_before(before[b])) / total + unknown
            if not follows[a]:
                return -math.log(word)
            return -math.log((counts[a, b] - discount(counts[a, b]) + spare[a] * word) / follows[a])

        logs[k] = surprise
    model = quality.model_terms(quality.bigram_counts(docs, quality.fitting_sample(docs, quality.labelled(labels))))
    rows = quality.scored(docs, *model).join(docs.select("doc_id", "text", quality.fold().alias("fold")), "doc_id").collect()
    assert len(rows) > 590
    for row in rows:
        w = [0, *(row.text or "").split(), 1]
        assert math.isclose(row.surprise, sum(map(logs[row.fold], w, w[1:])) if row.text else 0.0, rel_tol=1e-4)


def test_the_sample_is_bounded_and_fair_to_rare_languages(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_BYTES", 60_000)
    rows = [(i, "en" if i % 20 else "es", "word " * 100) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    known = docs.select("doc_id", (F.col("doc_id") % 2 == 0).alias("trusted"))
    drawn = {r.lang: r["count"] for r in quality.fitting_sample(docs, known).filter("trusted").join(docs, "doc_id").groupBy("lang").count().collect()}
    assert 35 <= drawn["en"] <= 90 and 35 <= drawn["es"] <= 90  # of 900 and 100


def test_toxic_documents_of_a_rare_language_are_rejected(spark):
    """Made-up texts: clean English ones hold the odd word of toxic ones, which says nothing of Spanish."""
    pick, rows, labels = random.Random(4), [], []
    for lang, odd, clean, toxic, chance in (("en", "zonk", 600, 150, 12), ("es", "bobo", 150, 30, 6)):
        for i in range(clean + toxic):
            text = [lang + w for w in words(pick, 60, 150)]
            if i < toxic or i < toxic + chance:
                text[10] = odd
            if i < toxic:
                text[40] = odd
            labels.append((len(rows), 1, int(i < toxic)))
            rows.append((len(rows), lang, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    scores = quality.quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    accepted = {r.doc_id: r.accepted for r in scores if r.lang == "es"}
    assert not any(accepted[i] for i in range(750, 780)) and sum(accepted.values()) >= 140


def test_pipeline_stages_take_effect(spark, tmp_path):
    docs, labels = labelled_corpus(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    passage = " ".join(docs.filter("doc_id = 301").first().text.split()[:20])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not left & set(range(300, 600, 4)) and 301 not in left and len(left) > 400
