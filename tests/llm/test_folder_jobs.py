"""The jobs over a folder of tables, and the whole pipeline, against plain calculations."""

from __future__ import annotations

import hashlib
import re

import pytest

import corpus_pipeline
from tillroll.llm import queries

ITEM = "Yesterday Anna bought 12 apples and 5 kg of flour, then Anna sold 12 apples to the baker in town."
# Made up for the test, like all texts here.
KEY = "AKIA" + "QWERTYUIOPASDFGH"


def _good(k: int) -> str:
    return f"The house number {k} stands by the river w{k}, and people x{k} walk there. They like y{k} and say so z{k} often."


def _bad(k: int) -> str:
    return f"menu | w{k} | home | %% && | login | {k} | ##"


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_drops_and_redacts_what_it_should(spark, workdir):
    texts = {k: _good(k) if k % 3 else _bad(k) for k in range(600)}
    quality = {k: int(k % 3 > 0) for k in texts}
    secret, leaked = set(range(1, 600, 30)), set(range(4, 600, 30))
    texts |= {k: f"{texts[k]} Then they wrote {KEY} there." for k in secret} | {k: f"{texts[k]} {ITEM}" for k in leaked}
    texts[1000] = texts[2]
    rows = [(k, t, "abc"[k % 3], k) for k, t in texts.items()]
    _write(
        spark, workdir,
        documents=(rows, "doc_id long, text string, source string, secrets long"),
        labels=(list(quality.items()), "doc_id long, quality int"),
        benchmark=([(7, ITEM), (8, None)], "item_id long, text string"),
    )
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    kept, ids = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, workdir)
        assert kept.columns == docs.columns
        ids[name] = {r.doc_id for r in kept.select("doc_id").collect()}
    good = {k for k, label in quality.items() if label}
    assert len(good - ids["quality"]) <= 0.03 * len(good) and len(ids["quality"] - good - {1000}) <= 0.03 * len(good)
    assert ids["quality"] - ids["near_duplicates"] == {1000}
    assert ids["near_duplicates"] - ids["decontamination"] == leaked & ids["quality"] != set()
    assert ids["secrets"] == ids["decontamination"] and secret & ids["secrets"]
    for row in kept.collect():
        assert row.secrets == row.doc_id
        if row.doc_id in secret:
            assert KEY not in row.text and row.text.startswith(_good(row.doc_id))
        else:
            assert row.text == texts[row.doc_id]

    mixed = corpus_pipeline.run(spark, workdir).collect()
    assert mixed and {r.doc_id for r in mixed} <= ids["secrets"] and all(1 <= r.copies <= 3 for r in mixed)


def test_targets_of_a_mixture(spark, workdir):
    # Sources a, b, c, d and null weigh 5, 2, 1, 5, 2; a has too few words for its share.
    sizes = {"a": [3] * 20, "b": [5] * 80, "c": [4] * 100, "d": [2] * 300, None: [7] * 50}
    docs = [("w " * n, source) for source, counts in sizes.items() for n in counts] + [(None, "a"), (" ", "a")]
    _write(spark, workdir, documents=([(k, *d) for k, d in enumerate(docs)], "doc_id long, text string, source string"))
    left, weights, targets = sum(map(sum, sizes.values())), dict(zip(sizes, (5, 2, 1, 5, 2))), {}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 3 * sum(sizes[s])]
        targets |= {s: 3 * sum(sizes[s]) for s in full} if full else share
        weights = {s: w for s, w in weights.items() if s not in targets}
        left = sum(map(sum, sizes.values())) - sum(targets.values())
    rows = queries.mixture(spark, workdir).collect()
    assert len(rows) == len(docs) and all(r.taken <= 3 * r.size for r in rows)
    for source, counts in sizes.items():
        of = [r for r in rows if r.source == source]
        assert {r.source_size for r in of} == {sum(counts)} and of[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in of) - targets[source]) <= max(counts)
