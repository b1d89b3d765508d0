"""Text scores by context mixing: word counts against a plain version, and gain on held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from stockroom.llm import context_mixing


def made_up_texts(count):
    """Texts in which most words follow from the one before."""
    pick = random.Random(8)
    follows = [pick.sample(range(300), 3) for _ in range(300)]
    texts = []
    for _ in range(count):
        word, words = pick.randrange(300), []
        for _ in range(pick.randrange(20, 120)):
            word = pick.choice(follows[word]) if pick.random() < 0.9 else pick.randrange(300)
            words.append(f"w{word}")
        texts.append(" ".join(words))
    return texts


def test_paths_of_a_tree_part_all_classes():
    tree = context_mixing.CodeTree(np.array([5, 0, 1, 1, 9]))
    held = np.array([0, 2, 3, 4])
    word, node, bit = tree.decisions(held)
    share = tree.share[node]
    chance = np.exp(np.bincount(word, np.log(np.where(bit == 1, share, 1 - share))))
    assert np.allclose(chance, np.array([5, 1, 1, 9]) / 16, atol=1e-6)


def test_counts_equal_a_plain_version_and_contexts_help(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "SEGMENT_BYTES", 40_000)
    monkeypatch.setattr(context_mixing, "SHARD_BYTES", 5_000)
    texts = made_up_texts(600) + [None, "", " \t\n", "W1 w1\x1cw2 É é", "x " * 30_000]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, segment string")
    got = {r.doc_id: r for r in context_mixing.text_scores(docs).collect()}

    words = [(t or "").encode().lower().split() + [b""] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for held, ws in zip(held_out, words) if not held for w in ws)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, ws in enumerate(words):
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[i], len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert row.score < 0 and (row.bits_per_byte is None) == (not texts[i])
    held = [got[i] for i in range(600) if held_out[i]]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_contexts_of_all_segments_count(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(600))), "doc_id long, text string")

    def held_out_scores(segment_bytes):
        monkeypatch.setattr(context_mixing, "SEGMENT_BYTES", segment_bytes)
        return {r.doc_id: r.score for r in context_mixing.text_scores(docs).filter("held_out").collect()}

    whole, parted = held_out_scores(1 << 20), held_out_scores(10_000)
    assert len(whole) > 50 and whole.keys() == parted.keys()
    assert all(math.isclose(parted[i], whole[i], rel_tol=0.02) for i in whole)


def test_scores_without_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(i, "one two") for i in range(40) if zlib.crc32(str(i).encode()) % 7 == 2], "doc_id long, text string")
    rows = context_mixing.text_scores(docs).collect()
    assert rows and {(r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {(True, 3, 0, 0, 0.0)}
    assert context_mixing.text_scores(docs.filter("false")).count() == 0
    odd = spark.createDataFrame([(None, "one"), (None, "one"), (None, None)], "doc_id long, text string")
    assert [r.held_out for r in context_mixing.text_scores(odd).collect()] == [False] * 3
