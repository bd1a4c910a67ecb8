"""Vector codes, ranked search and toxicity against plain versions over small rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import search, toxicity, vector_codes


def plain_codes(rows, parts, entries, rounds):
    """k-means by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    data = np.floor(1024 * np.array([v for _, v in rows])).astype(np.int64)
    data = np.pad(data, ((0, 0), (0, -data.shape[1] % parts))).reshape(len(rows), parts, -1)
    books = data[:entries].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = data[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    codes, error = nearest()
    return {r[0]: (c.tolist(), int(e)) for r, c, e in zip(rows, codes, error.sum(axis=1))}, books


@pytest.mark.parametrize("length, entries, copies", [(8, 16, 1), (6, 300, 1), (8, 12, 300)])
def test_codes_match_plain_k_means(spark, monkeypatch, length, entries, copies):
    rng = np.random.default_rng(length + entries)
    centres = rng.normal(0, 1, (12, length))
    vectors = [(centres[k % 12] + rng.normal(0, 0.1, length)).tolist() for k in range(400)] + [centres[0].tolist()] * copies
    rows = [(k * 3, v) for k, v in enumerate(vectors)]
    odd = [(1, None), (2, [float("nan")] * length), (4, [None] * length), (5, [float("inf")] + [0.0] * (length - 1)), (7, []), (8, [1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, codes string").repartition(3)
    got, books = vector_codes.compress(frame, keep=("codes",), parts=4, entries=entries, rounds=3)
    expected, plain_books = plain_codes(rows, 4, entries, 3)
    assert {r.vec_id: (r.coded.codes, r.coded.error) for r in got.collect()} == expected
    assert (books == plain_books).all()


def test_codes_of_no_and_of_equal_vectors(spark):
    layout = "vec_id long, embedding array<float>"
    got, books = vector_codes.compress(spark.createDataFrame([], layout))
    assert got.count() == 0 and books.size == 0
    got, _ = vector_codes.compress(spark.createDataFrame([(k, [0.5] * 8) for k in range(50)] * 2, layout))
    assert [(r.coded.codes, r.coded.error) for r in got.collect()] == [([0] * 4, 0)] * 100


def test_huge_components_are_cut_off(spark):
    frame = spark.createDataFrame([(1, [1e30] * 4), (2, [-1e30] * 4)], "vec_id long, embedding array<double>")
    got, books = vector_codes.compress(frame, entries=1, rounds=1)
    assert sorted(r.coded.error for r in got.collect()) == [4 * (1 << 54)] * 2 and books.size == 4


def plain_search(docs, items, best):
    """Score every document for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    documents, length = len(counted), sum(sum(c.values()) for c in counted.values())
    holding = Counter(t for c in counted.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted.items():
            norm = 25 + 75 * sum(c.values()) * documents // length
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in terms(text) if c[t]
            )
            scores += [(-score, i)] if score else []
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:best])]
    return sorted(out)


def test_search_matches_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(search, "RUN_DOCUMENTS", 150)
    monkeypatch.setattr(search, "FIRST_DOCUMENTS", 20)
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 8)
    rng = np.random.default_rng(5)
    words = np.array([f"w{k}" for k in range(400)] + ["É", "né", "42"])
    draw = lambda n: " ".join(words[np.minimum(rng.zipf(1.3, n) - 1, len(words) - 1)])
    docs = [(k, draw(rng.integers(1, 60))) for k in range(900)]
    docs += [(1000 + k, "the same W7 words, W250! w251") for k in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " -- "), (2003, "w3 " * 5000), (2004, "a b w5")]
    items = [(k, draw(12)) for k in range(25)] + [(30, "w250 w251 same same"), (31, ""), (32, None), (33, "unheard"), (34, docs[5][1])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, terms string").repartition(3)
    index = search.build_index(frame)
    rows = spark.createDataFrame(items * 2, "item_id int, text string")
    for terms_at_once in (10**6, 40):
        got = search.search(index, rows, query_terms=terms_at_once).collect()
        assert sorted(tuple(r) for r in got) == plain_search(docs, items, 10)


def test_search_of_nothing(spark):
    docs, items = "doc_id string, text string", "item_id int, text string"
    empty = search.build_index(spark.createDataFrame([], docs))
    assert search.search(empty, spark.createDataFrame([(1, "a")], items)).count() == 0
    full = search.build_index(spark.createDataFrame([("x", "a b"), ("y", "c"), (None, "a")], docs))
    assert search.search(full, spark.createDataFrame([], items)).count() == 0
    assert [tuple(r)[:3] for r in search.search(full, spark.createDataFrame([(None, "a")], items)).collect()] == [(None, 1, "x")]


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: the words "grub" and "sot", and "you weed" side by side, mark the toxic ones.
    rng = np.random.default_rng(1)
    plain = [f"word{k}" for k in range(300)] + ["you", "weed"] * 4
    rows = []
    for k in range(1500):
        text = rng.choice(plain, rng.integers(5, 80)).tolist()
        toxic = int(rng.random() < 0.2)
        if toxic:
            text[rng.integers(len(text))] = ["Grub!", "sot,", "you weed"][k % 3]
        rows.append((k, " ".join(text), toxic if k % 7 else None))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "grub"), (9000, None), (9001, ""), (9002, "word1 " * 50000 + "grub")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (9000, 0)], "doc_id long, toxic int")
    for size in (10**7, 90_000):
        model = toxicity.train(docs, labels, F.col("doc_id") < 1000, group_bytes=size)
        assert len(model.features) < 2000
        got = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).collect()}
        held = [(got[k] >= 0.5) == bool(t) for k, _, t in rows if k >= 1000 and t is not None and not (t and k % 3 == 2)]
        assert np.mean(held) > 0.97
        assert got[9002] > 0.5 > got[9000] == got[9001]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True)) is None
    assert docs.select(toxicity.toxicity(F.col("text"), None)).first()[0] == 0.0
