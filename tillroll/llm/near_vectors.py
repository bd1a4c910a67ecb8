"""Near-duplicate embeddings by an exact metric range join.

Cosine similarity c between unit vectors is the Euclidean distance
sqrt(2 - 2c), a metric. Pivots split the vectors of a label into cells, each
vector going to its nearest pivot. Between two cells lies the plane of equal
distance to both pivots. By the triangle inequality, a vector within distance r
of a member of another cell is at most r away from that plane; exactly such
vectors are copied there. Every cell then holds all neighbours of its own members
and is joined by itself. Pivots are means of nearby vectors, so that borders run
through sparse regions; they decide how much is copied, never what is found.

Cells are compared in blocks of bounded size, so one dense cell is many groups.
A block pair returns counts and a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import connected_components
from tillroll.session import materialize

COSINE = 0.98
CELL_VECTORS = 2048
MOST_PIVOTS = 256
# Vectors that a pivot is placed by.
PIVOT_VECTORS = 20
PIVOT_STEPS = 4
BLOCK_VECTORS = 1024
_GROUP = ["label", "size"]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _forest(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Links from each id to the smallest id that the links of this block pair reach."""
    top = np.iinfo(np.int64).max
    low_left, low_right = left.copy(), right.copy()
    while True:
        new_right = np.minimum(low_right, np.where(near, low_left[:, None], top).min(axis=0))
        new_left = np.minimum(low_left, np.where(near, new_right[None, :], top).min(axis=1))
        if (new_left == low_left).all() and (new_right == low_right).all():
            break
        low_left, low_right = new_left, new_right
    ids, low = np.concatenate([left, right]), np.concatenate([low_left, low_right])
    return pd.DataFrame({"a": ids, "b": low, "links": np.int64(0)})[ids != low].drop_duplicates()


def _range_join(cosine: float):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        own, all_rows = rows[rows["own"]], rows[~rows["own"]]
        if own.empty or all_rows.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        left, right = own["id"].to_numpy(np.int64), all_rows["id"].to_numpy(np.int64)
        near = _unit(own["vector"]) @ _unit(all_rows["vector"]).T >= cosine
        near &= left[:, None] != right[None, :]
        hit = near.any(axis=1)
        counts = near[hit] @ all_rows["copies"].to_numpy(np.int64)
        counted = pd.DataFrame({"a": left[hit], "b": left[hit], "links": counts})
        if not hit.any():
            return counted
        used = near.any(axis=0)
        return pd.concat([counted, _forest(near[hit][:, used], left[hit], right[used])])

    return join


def _place_pivots(rows: pd.DataFrame) -> pd.DataFrame:
    """Move the first vectors of a label to the means of those that are nearest to them."""
    rows = rows.sort_values("order")
    vectors = _unit(rows["vector"])
    pivots = vectors[: rows["pivots"].iloc[0]].copy()
    for _ in range(PIVOT_STEPS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (vectors @ pivots.T).argmax(axis=1), vectors)
        length = np.linalg.norm(sums, axis=1)
        pivots[length > 1e-6] = (sums / np.maximum(length, 1e-6)[:, None])[length > 1e-6]
    kept = rows.iloc[: len(pivots)]
    return kept[["label", "size", "n"]].assign(id=np.arange(len(pivots)), vector=list(pivots))


def _to_cells(cosine: float):
    reach = np.sqrt(2 - 2 * cosine)

    def assign(rows: pd.DataFrame) -> pd.DataFrame:
        pivots, vectors = rows[rows["pivot"]].sort_values("id"), rows[~rows["pivot"]].reset_index(drop=True)
        if vectors.empty:
            return vectors.assign(cell=0, home=True)[["label", "size", "cell", "home", "id", "copies", "vector"]]
        centres = _unit(pivots["vector"])
        cosines = _unit(vectors["vector"]) @ centres.T
        home = cosines.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
        # The distance to the plane between two pivots is the difference of the cosines over the pivots' distance.
        row, cell = np.nonzero(cosines.max(axis=1)[:, None] - cosines <= reach * apart[home] + 1e-9)
        return vectors.iloc[row].assign(cell=cell, home=home[row] == cell)[
            ["label", "size", "cell", "home", "id", "copies", "vector"]
        ]

    return assign


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    cosine: float = COSINE, cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id``, ``kept``.

    Vectors with equal labels and a cosine similarity of at least ``cosine`` are
    linked. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable and ``kept`` marks its row.

    Vectors that are null or zero, hold null or non-finite components, or have
    no label link with nothing; vectors of different lengths never link. Equal
    vectors are compared once and counted as often as they occur. Rows that
    share an id belong to one component. A row without an id links with nothing
    and is kept. Other columns are ignored.
    """
    rows = materialize(
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).alias("label"),
            F.col(vector_column).cast("array<double>").alias("vector"),
        ).withColumn("size", F.size("vector"))
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    )
    distinct = materialize(
        usable.groupBy(*_GROUP, "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    sizes = distinct.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("n"))
    grouped = distinct.join(sizes, _GROUP)
    spot = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block_vectors)).alias("block")
    order = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.xxhash64("id"), "id"))
    label = rows.schema["label"].dataType.simpleString()
    pivots = (
        grouped.withColumn("order", order).where(F.col("order") <= MOST_PIVOTS * PIVOT_VECTORS)
        .withColumn("pivots", F.least(F.ceil(F.col("n") / cell_vectors), F.lit(MOST_PIVOTS)))
        .where(F.col("order") <= F.col("pivots") * PIVOT_VECTORS)
        .groupBy(*_GROUP).applyInPandas(_place_pivots, f"label {label}, size int, n long, id long, vector array<double>")
        .withColumn("copies", F.lit(0).cast("long"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / block_vectors) - 1)))
    )
    columns = [*_GROUP, "block", "id", "copies", "vector"]
    cells = materialize(
        grouped.withColumn("block", spot).select(*columns, F.lit(False).alias("pivot"))
        .union(pivots.select(*columns, F.lit(True).alias("pivot")))
        .groupBy(*_GROUP, "block")
        .applyInPandas(_to_cells(cosine), f"label {label}, size int, cell int, home boolean, id long, copies long, vector array<double>")
    )
    counts = cells.groupBy(*_GROUP, "cell").agg(
        F.ceil(F.count_if("home") / block_vectors).alias("own_blocks"), F.ceil(F.count(F.lit(1)) / block_vectors).alias("all_blocks")
    )
    placed = cells.join(counts.where("own_blocks > 0"), [*_GROUP, "cell"])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    at = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    own = placed.where("home").withColumn("i", at("own_blocks")).withColumn("j", every("all_blocks"))
    everyone = placed.withColumn("j", at("all_blocks")).withColumn("i", every("own_blocks"))
    keys = [*_GROUP, "cell", "i", "j"]
    found = materialize(
        own.select(*keys, "id", "copies", "vector", F.lit(True).alias("own"))
        .union(everyone.select(*keys, "id", "copies", "vector", F.lit(False).alias("own")))
        .groupBy(*keys).applyInPandas(_range_join(cosine), "a long, b long, links long")
    )
    links = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    members = usable.join(distinct.select(*_GROUP, "vector", F.col("id").alias("first"), "copies"), [*_GROUP, "vector"])
    members = materialize(members.select("id", "first", "copies"))
    components = connected_components(
        found.where("a <> b").select("a", "b").union(members.where("id <> first").select("id", "first"))
    )
    counted = members.join(links, "first", "left").groupBy("id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "id")
    return (
        rows.select("id").join(counted, "id", "left").join(components, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast(T.LongType()).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
