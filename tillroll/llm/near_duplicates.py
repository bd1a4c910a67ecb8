"""Near-duplicate documents by min-max hashing.

Every hash function is evaluated once per shingle and gives two signature
values, its minimum and its maximum over the document's set. Bands of four such
values send similar documents to common buckets; links are then confirmed on
the full shingle sets.

Buckets are never expanded into all pairs. The document that shares most with
the others becomes a bucket's hub, and each document is compared with one hub.
What stays apart is compared across components only: with documents that have a
rare shingle in common, and with bucket mates if sizes and the number of
frequent shingles allow the similarity. A hot bucket thus costs about as many
comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.texts import SHINGLE_WORDS, mix, shingle_sets, text_slices
from tillroll.session import materialize

SIMILARITY_PERCENT = 75
# 64 functions give 128 values in 32 bands: a pair at similarity 0.75 shares no band once in 190,000 pairs.
HASH_FUNCTIONS = 64
BAND_VALUES = 4
# A shingle is rare if no more documents than this have it.
RARE_DOCUMENTS = 64
# Sizes within 5 % fall into the same or the next class.
_CLASS_STEP = float(np.log(1.05))


def minmax_bands(sets: list[np.ndarray], functions: int = HASH_FUNCTIONS, values: int = BAND_VALUES) -> np.ndarray:
    """Bucket keys, one row per (non-empty) set and one column per band."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**63, functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, functions, dtype=np.uint64)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    signature = np.empty((2 * functions, len(sets)), np.uint64)
    for k in range(functions):
        hashed = flat * factors[k] + shifts[k]
        signature[k] = np.minimum.reduceat(hashed, starts)
        signature[functions + k] = np.maximum.reduceat(hashed, starts)
    bands = 2 * functions // values
    keys = np.tile(np.arange(bands, dtype=np.uint64)[:, None], (1, len(sets)))
    for k in range(values):
        keys = mix(keys, signature[k::values])
    return keys.T


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        filled = [s for s in sets if len(s)]
        bands = minmax_bands(filled).view(np.int64) if filled else np.zeros((0, 0), np.int64)
        per_text = np.where(sizes > 0, bands.shape[1], 0)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes),
                pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(s).view(np.int64)) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(np.cumsum([0, *per_text]).astype(np.int32), pa.array(bands.ravel())),
            ],
            names=["id", "n", "sum", "xor", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        offsets = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
        shingles = pa.array(np.concatenate(sets).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(offsets, shingles)], names=["id", "shingles"]
        )


def _similar(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= SIMILARITY_PERCENT * (a + b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(_similar(common, F.size("set_a"), F.size("set_b"))).select("a", "b")


def _size_class(n: Column) -> Column:
    return F.floor(F.log(F.greatest(n, F.lit(1))) / _CLASS_STEP)


def _pairs_with_hubs(hits: DataFrame) -> DataFrame:
    """Each document with the hub, over all its buckets, that shares most buckets with other documents."""
    scores = hits.groupBy("id").agg(F.sum("members").alias("score"))
    rank = F.struct("score", (-F.col("id")).alias("minus_id"))
    hubs = hits.join(scores, "id").groupBy("key").agg(F.max(rank).alias("hub"))
    best = hits.join(hubs, "key").groupBy(F.col("id").alias("a")).agg(F.max("hub").alias("hub"))
    return best.select("a", (-F.col("hub.minus_id")).alias("b")).where("a <> b")


def _pairs_across(hits: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Bucket mates in different components that can still be similar, judged by sizes and shared shingles."""
    placed = hits.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counted = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("c"))
    main = counted.groupBy("key").agg(
        F.max(F.struct("c", "component")).alias("main"), F.count(F.lit(1)).alias("components")
    )
    mixed = materialize(
        placed.join(main.where("components > 1"), "key").select(
            "key", "id", "n", "component", (F.col("component") != F.col("main.component")).alias("minor")
        )
    )
    shingles = materialize(
        sets.join(mixed.select("id").distinct(), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
    )
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    common = materialize(shingles.join(common, "shingle"))
    shared = common.groupBy("id").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(F.col("c") > RARE_DOCUMENTS).alias("frequent")
    )
    rows = materialize(mixed.join(shared, "id").where(_similar(F.col("shared"), F.col("shared"), F.col("n"))))
    apart = (F.col("c_a") != F.col("c_b")) & _similar(F.least("s_a", "s_b"), F.col("n_a"), F.col("n_b"))
    side = lambda x, bound: [F.col(k).alias(f"{v}{x}") for k, v in (("id", ""), ("n", "n_"), (bound, "s_"), ("component", "c_"))]

    # A pair with a rare shingle in common is found by it.
    documents = rows.groupBy("id", "n", "shared", "component").agg(F.max("minor").alias("minor"))
    rare = common.where(F.col("c") <= RARE_DOCUMENTS).join(documents, "id")
    by_rare = rare.where("minor").select("shingle", *side("a", "shared")).join(
        rare.select("shingle", *side("b", "shared")), "shingle"
    ).where(apart)

    # All others can have frequent shingles in common only. A partner of size m then needs
    # 100 * frequent >= percent * (n + m - frequent).
    lowest = F.ceil(F.col("n") * SIMILARITY_PERCENT / 100)
    most = F.least(
        F.col("n") * 100 / SIMILARITY_PERCENT,
        F.col("frequent") * (100 + SIMILARITY_PERCENT) / SIMILARITY_PERCENT - F.col("n"),
    )
    classes = F.explode(F.sequence(_size_class(lowest), _size_class(most))).alias("class")
    often = rows.where(_similar(F.col("frequent"), F.col("frequent"), F.col("n")))
    by_bucket = often.where(F.col("minor") & (most >= lowest)).select("key", classes, *side("a", "frequent")).join(
        often.select("key", _size_class(F.col("n")).alias("class"), *side("b", "frequent")), ["key", "class"]
    ).where(apart)
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return by_rare.select(*pair).union(by_bucket.select(*pair)).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents whose sets of distinct five-word shingles have a Jaccard
    similarity of 0.75 or more are linked; ``component_id`` is the smallest id
    reachable by links and ``kept`` marks the document that carries it. Equal
    sets are one class from the start, so copies are never compared.

    Null and empty texts have no shingles and link with nothing. Rows that share
    an id count as one document with all their texts. A row without an id has no
    component and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signatures = materialize(
        texts.mapInArrow(_signatures, "id long, n long, sum long, xor long, bands array<long>")
    )
    same_set = ["n", "sum", "xor"]
    classes = materialize(
        signatures.where("n > 0 and id is not null").groupBy(*same_set)
        .agg(F.min(F.struct("id", "bands")).alias("first"))
        .select(*same_set, F.col("first.id").alias("id"), F.col("first.bands").alias("bands"))
    )
    banded = classes.select("id", "n", F.explode("bands").alias("key"))
    crowded = banded.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    hits = materialize(banded.join(crowded, "key"))
    sets = materialize(
        texts.join(hits.select("id").distinct(), "id", "left_semi").mapInArrow(_full_sets, "id long, shingles array<long>")
    )
    links = materialize(_confirmed(_pairs_with_hubs(hits), sets))
    more = _confirmed(_pairs_across(hits, connected_components(links), sets), sets)
    # Rows of one id with different texts are in several classes; all of them are linked through the id.
    members = signatures.join(classes.select(*same_set, F.col("id").alias("class")), same_set)
    own = members.where("id <> class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    components = connected_components(links.union(more).union(own))
    return signatures.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
