"""Operators that read one text at a time, against plain versions of their rules.

All credentials and personal data here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockroom.llm import packing, page_text, personal_data, secret_scan, token_counts, token_ids, token_store

DOCS = "extra string, doc_id long, text string, n_tokens string"


def documents(spark, texts):
    """Texts with ids from 0, a null id last, and columns that clash with results."""
    rows = [("x", i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, ("x", None, "a b", "clash")], DOCS)


def digits(text):
    return re.sub("[^0-9]", "", text)


def random_texts(parts, count=4000, seed=3):
    pick = random.Random(seed)
    return ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(count)]


def test_secrets_equal_plain_patterns():
    kinds = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.I | re.A), lambda m: len(m[2]) >= 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
        ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)]
    parts = ["password", "TOKEN", "api_key", "apikey", "secret", " ", "=", ": ", '"', "abcdef", "0123", "AKIA", "QWERTY12",
             "é", "İ", "deadbeef", "K", "x.y-z", "\n"]
    for text in random_texts(parts):
        want = sorted(((k, *m.span()) for k, rule, ok in kinds for m in rule.finditer(text) if ok(m)),
                      key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
        assert secret_scan.find_secrets(text, secret_scan.keywords()) == want


def test_tokens_with_a_checksum_are_found_only_if_it_is_right():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good = f"ghp_{body}{secret_scan.base62_crc(body)}"
    find = lambda text: [s[0] for s in secret_scan.find_secrets(text, secret_scan.keywords())]
    assert find(f"see {good}.") == ["checked"]
    assert find(f"see {good[:-1]}!") == [] and find(f"see {good[:-2]}zz") == []


def test_personal_data_equals_plain_patterns():
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and personal_data.luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)]
    parts = ["a", "b.c", "@", "@", ".", "x-y.org", "1", "25", "300", ".", "0", "-", " ", "+", "+49", "(0)", "4111 1111 1111 1111", "é"]
    for text in random_texts(parts):
        want = [(kind, *m.span()) for kind, rule, ok in rules for m in re.finditer(rule, text) if ok(m[0])]
        found = personal_data.find_personal_data(text, personal_data.anchors())
        assert [s for s in found if s[0] in personal_data.BASE_KINDS] == want


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "write to a@b.org, IBAN DE89 3704 0044 0532 0130 00.", 9), (2, None, 9), (3, "", 9)],
                                 "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in personal_data.redact(docs).collect()}
    assert got == {1: ("write to <email>, IBAN <iban>.", 30), 2: (None, 9), 3: ("", 0)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_and_counts_equal_the_library(tokenizer, name):
    definition = token_ids.tokenizer_definition(tokenizer(name))
    library, ids_of, count = Tokenizer.from_str(definition), token_ids.encoder(definition), token_counts.counter(definition)
    parts = ["a", "The", " ", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "é", "ΑΣ", "İ", "'s", "!", "7", "<|endoftext|>", "漢"]
    for text in random_texts(parts):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids_of(text), "<u4").tolist() == want and count(text) == len(want)


def test_row_operators_take_odd_rows(spark, tokenizer):
    texts = [None, "", "secret: aaaabbbbcccc " * 3000, "a@b.org", "a@b.org"]
    docs, path = documents(spark, texts), tokenizer("word_bpe_49k.json")
    for result in (secret_scan.scan_secrets(docs), personal_data.scan_personal_data(docs), token_counts.count_tokens(docs, path)):
        assert result.count() == 6 and result.filter("doc_id is null").count() == 1
        assert result.limit(0).count() == 0
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert counts[0] == counts[1] == 0 and counts[3] == counts[4]


def test_stored_tokens_come_back_in_order(spark, tokenizer, tmp_path):
    texts, path = ["one two", None, "one two", "", "three"], tokenizer("byte_bpe_50k.json")
    token_store.write_tokens(documents(spark, texts), path, str(tmp_path / "ids"))
    stored = token_store.read_tokens(spark, str(tmp_path / "ids"))
    library, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_store.token_digests(stored).collect()}
    for doc, text in [(None, "a b"), *enumerate(texts)]:
        ids = [*library.encode(text or "").ids, 0]
        assert stored.filter("doc_id is null" if doc is None else f"doc_id = {doc}").first().ids == ids
        assert got[doc][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packing_is_gapless_and_complete(spark, tokenizer):
    texts = [None, "", *[f"word{i} and more " * (i % 40) for i in range(200)], "long text " * 500]
    docs, path = documents(spark, texts), tokenizer("word_bpe_49k.json")
    pieces = packing.cut_documents(docs, path, 64, with_ids=True)
    packed = packing.pack(pieces, 64)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count() and rows["length"].max() == 64
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // 64)
    ids = {r.sequence_id: r.ids for r in packing.assemble(packed).collect()}
    for row in rows.itertuples():
        assert ids[row.sequence_id][row.offset:row.offset + row.length] == list(row.ids)
    assert packing.pack(packing.cut_documents(docs.limit(0), path)).count() == 0


def test_fillings_leave_least_room():
    pick = random.Random(5)
    for _ in range(200):
        counts = {pick.randint(2, 30): pick.randint(1, 2) for _ in range(5)}
        room, sums = pick.randint(1, 60), {0}
        for n, c in counts.items():
            sums |= {s + n * k for s in sums for k in range(c + 1)}
        filling = packing.best_filling(room, counts)
        assert sum(n * k for n, k in filling.items()) == max(s for s in sums if s <= room)


def optimum(lengths, capacity):
    """Fewest sequences, by the least (sequences, length of the last) for every set of pieces."""
    best = [(1, 0)] + [(99, 0)] * (2 ** len(lengths) - 1)
    for held in range(1, 2 ** len(lengths)):
        for i, n in enumerate(lengths):
            if held >> i & 1:
                sequences, last = best[held ^ 1 << i]
                best[held] = min(best[held], (sequences, last + n) if last + n <= capacity else (sequences + 1, n))
    return best[-1][0]


def test_plans_of_few_pieces_are_optimal():
    pick = random.Random(7)
    cases = [[12, 15, 16, 24, 36, 38, 39, 44, 56, 56, 59], *([pick.randint(10, 70) for _ in range(11)] for _ in range(150))]
    for lengths in cases:
        plan = packing.fewest_sequences(Counter(lengths), 100)
        packed = Counter()
        for filling, repeats in plan:
            assert sum(n * k for n, k in filling.items()) <= 100
            packed.update({n: k * repeats for n, k in filling.items()})
        assert packed == Counter(lengths)
        assert sum(repeats for _, repeats in plan) == optimum(lengths, 100)


def test_thousands_of_short_pieces_fill_sequences():
    places = packing.plan_sequences({1: 3000, 2: 1500, 700: 3}, 2048)
    assert sum(end - first for _, first, end, *_ in places) == 4503
    used = {}
    for n, first, end, sequence, each, _ in places:
        for i in range((end - first) // each):
            used[sequence + i] = used.get(sequence + i, 0) + n * each
    assert sorted(used.values()) == [8100 - 3 * 2048, 2048, 2048, 2048]


PAGE = """<html><head><title>t</title></head><body><div class="menu"><a href="/">home page of the whole site</a></div>
<div class="story-12"><h1>Head &amp; line</h1><p>First <b>bold
 text.<p>Second&nbsp;one.<div class="comments">No reader says this.</div><script>"</p>"</script></div>
<footer>All rights reserved here and there</footer></body></html>"""


def test_page_text(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example/x", PAGE), (2, "http://a.example/y", PAGE.replace("story-12", "story-7")), (3, None, None),
         (4, "http://a.example/z", ""), (5, "http://b.example", "<p>plain"), (5, "http://b.example", "<p>plain")],
        "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in page_text.extract_text(pages).collect())
    story = "Head & line\nFirst bold text.\nSecond one."
    assert got == [(1, story, len(story)), (2, story, len(story)), (3, "", 0), (4, "", 0), (5, "plain", 5), (5, "plain", 5)]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_page_text_of_several_sections(spark):
    sections = "".join(f"<section><p>Part {i} {'of the story ' * 9}</p></section>" for i in range(3))
    body = f"<div class='text'><p>{'A long story. ' * 40}</p></div>"
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", f"<body><nav>menu</nav><article>{sections}</article></body>"),
         (2, "http://b.example/1", f"<body><article><h1>Heading</h1><p>Introduction.</p>{body}</article></body>")],
        "page_id long, url string, html string")
    got = {r.page_id: r.text.split("\n") for r in page_text.extract_text(pages).collect()}
    assert [line[:6] for line in got[1]] == ["Part 0", "Part 1", "Part 2"]
    assert got[2][:2] == ["Heading", "Introduction."] and len(got[2]) == 3


def test_class_words_alone_lose_no_part_of_an_article():
    page = """<body><div class="top menu"><a href="/">menu</a></div><article><div class="article-header"><h1>Title of it</h1></div>
    <p>First part of the text.</p><p class="share-price">The share fell.</p><div class="widget-review">A fine widget.</div>
    <div class="related"><a href="/x">Something else to read</a></div><div class="ad-box">Buy this now</div>
    <p>Last part.</p><div id="comments"><p>Reader says hello</p></div></article><div class="cookie-notice">We use cookies</div></body>"""
    path, _ = page_text.read_page(page)
    assert page_text.read_page(page, path)[1].split("\n") == [
        "Title of it", "First part of the text.", "The share fell.", "A fine widget.", "Last part."]


def test_deep_pages_take_linear_time():
    page = "<div class=x>" * 100_000 + "<p>deep text" + "</i>" * 100_000
    assert page_text.main_text(page, None) == "deep text"


def test_pages_of_a_large_host_meet_its_path_in_parts(spark, monkeypatch):
    monkeypatch.setattr(page_text, "BROADCAST_BYTES", 0)
    pages = spark.createDataFrame([(i, "http://a.example/x", f"<article><p>text {i}</p></article>") for i in range(50)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {i: f"text {i}" for i in range(50)}
