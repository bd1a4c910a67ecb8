"""Near duplicates of texts and vectors against comparisons of all pairs."""

import itertools
import re

import numpy as np
import pandas as pd

from tillroll.llm import near_vectors as vector_cells
from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.near_vectors import near_vectors


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}}


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    texts = [None, "", " \n", "one two", "ONE two", "one two three", "é É"]
    for _ in range(6):
        base = [word() for _ in range(60)]
        for edits in (0, 0, 1, 1, 2, 3, 4):
            copy = list(base)
            for k in rng.choice(60, edits, replace=False):
                copy[k] = word()
            texts.append(" ".join(copy))
    texts.append("long " * 50_000)
    rows = list(enumerate(texts)) + [(None, "no id"), (8, texts[8])]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    low = smallest_reachable(sets, links)
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect() if r.doc_id is not None)
    assert got == sorted((i, len(sets[i]), low[i], low[i] == i) for i, _ in rows if i is not None)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[k % 12] + rng.normal(size=8) * 0.09).tolist() for k in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 8, [float("nan")] * 8, [None] * 8, None, [1.0] * 3]
    labels = [k % 2 for k in range(150)] + [0, 0, 0, 0, 0, 0, 0]
    rows = [(k, v, label, "x") for k, (v, label) in enumerate(zip(vectors, labels))] + [(900, vectors[0], None, "x")]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v in enumerate(vectors) if k < 152}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    ids = [r[0] for r in rows]
    low = smallest_reachable(ids, links)
    count = {i: sum(i in link for link in links) for i in ids}
    assert max(count.values()) > 3
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, size string")
    # Small cells and blocks, so that pivots, copies at cell borders and several blocks all take part.
    got = near_vectors(frame, cell_vectors=12, block_vectors=5).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == sorted((i, count[i], low[i], low[i] == i) for i in ids)


def test_few_vectors_are_copied_to_other_cells():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(32, 24))
    vectors = [centres[k % 32] + rng.normal(size=24) * 0.1 for k in range(2000)]
    rows = pd.DataFrame({"label": 0, "size": 24, "n": 2000, "order": range(2000), "pivots": 64, "vector": vectors})
    pivots = vector_cells._place_pivots(rows).assign(pivot=True, copies=0)
    assert len(pivots) == 64
    placed = vector_cells._to_cells(0.98)(pd.concat([pivots, rows.assign(pivot=False, copies=1, id=range(2000))]))
    assert placed["home"].sum() == 2000 and len(placed) < 4 * 2000
