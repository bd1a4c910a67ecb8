"""Short codes for vectors, by product quantisation with exact integer k-means.

Vectors are scaled to integers and cut into parts. Each part position has a
codebook, and a vector's code names the nearest entry for each of its parts.

The parts of a block of vectors form one metric tree for each position, built from
the middle out: anchors first take the points nearest to them, then the two balls
whose union is smallest are joined until one is left, while each anchor's points
are divided in the same way. Every ball keeps the sum and number of its points. A
round of k-means walks down the trees with the list of entries that may be nearest.
By the triangle inequality the list shrinks from ball to ball. Once a single entry
is left, it takes the whole ball's sum without a look at the points.

The trees are built once and stored. A round moves nothing but one sum for each
codebook entry and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Scaled components count as this at most, so that squared distances fit 64 bits.
LARGEST = 1 << 27
BLOCK_VECTORS = 4096
LEAF_POINTS = 16
# What a ball keeps before its sum: the next ball beyond its own ones, its parent, its points, its radius.
_NEXT, _PARENT, _FIRST, _LAST, _RADIUS, _SUM = range(6)


def _integers(vectors: pa.Array, width: int, parts: int) -> np.ndarray:
    """Scaled components by vector, part and position; missing positions at the end are 0."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    scaled = np.clip(np.floor(flat * float(SCALE)), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(scaled, ((0, 0), (0, parts * width - flat.shape[1]))).reshape(-1, parts, width)


def _anchors(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Divide the points among about as many anchors as the root of their number, each point to its nearest."""
    own = points[rows]
    pivots = [own[0]]
    away, owner = np.linalg.norm(own - own[0], axis=1), np.zeros(len(rows), np.int64)
    while len(pivots) ** 2 < len(rows) and away.max() > 0:
        new = own[away.argmax()]
        gaps = np.linalg.norm(np.stack(pivots) - new, axis=1)
        # A point closer to its anchor than half the way to the new one stays.
        maybe = np.flatnonzero(away * 2 >= gaps[owner])
        distance = np.linalg.norm(own[maybe] - new, axis=1)
        taken = distance < away[maybe]
        away[maybe[taken]], owner[maybe[taken]] = distance[taken], len(pivots)
        pivots.append(new)
    return [rows[owner == k] for k in range(len(pivots))]


def _middle_out(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A ball as (points, inner balls, centre, radius)."""
    centre = points[rows].mean(axis=0)
    radius = np.linalg.norm(points[rows] - centre, axis=1).max()
    anchors = _anchors(points, rows) if len(rows) > LEAF_POINTS and radius > 0 else []
    if len(anchors) < 2:
        return rows, (), centre, radius
    balls = [_middle_out(points, part) for part in anchors]
    while len(balls) > 1:
        centres, radii = np.stack([b[2] for b in balls]), np.array([b[3] for b in balls])
        spread = np.linalg.norm(centres[:, None] - centres[None], axis=2) + radii[:, None] + radii[None]
        spread[np.tril_indices(len(balls))] = np.inf
        b, a = sorted(np.unravel_index(spread.argmin(), spread.shape), reverse=True)
        pair = balls.pop(b), balls.pop(a)
        joined = np.concatenate([pair[0][0], pair[1][0]])
        centre = points[joined].mean(axis=0)
        balls.append((joined, pair, centre, np.linalg.norm(points[joined] - centre, axis=1).max()))
    return balls[0]


def metric_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points in the tree, and one row per ball, each before the balls within it."""
    root = _middle_out(points.astype(np.float64), np.arange(len(points)))
    balls, waiting = [], [(root, 0, 0)]
    while waiting:
        (rows, inner, _, radius), parent, first = waiting.pop()
        here = len(balls)
        balls.append([0, parent, first, first + len(rows), int(np.ceil(radius)), *points[rows].sum(axis=0)])
        for ball in inner:
            waiting.append((ball, here, first))
            first += len(ball[0])
    table = np.array(balls, np.int64)
    # The next ball that starts where this one ends, or that is as deep, is the first one not within it.
    within = np.ones(len(table), np.int64)
    for k in range(len(table) - 1, 0, -1):
        within[table[k, _PARENT]] += within[k]
    table[:, _NEXT] = np.arange(len(table)) + within
    return root[0], table


def owners(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray | int]]:
    """Runs of points in tree order with the nearest entry of the whole run or of each point: ball, first, last, entry.

    ``points`` are in tree order. Equally near entries count by their place in the codebook.
    """
    centres = balls[:, _SUM:] / (balls[:, _LAST] - balls[:, _FIRST])[:, None]
    places = entries.astype(np.float64)
    squares = (centres**2).sum(axis=1)[:, None] + (places**2).sum(axis=1) - 2 * centres @ places.T
    away = np.sqrt(np.maximum(squares, 0))
    # Covers the rounding of the distances, so that no entry is struck out that might be nearest.
    slack = 1e-3 + 1e-6 * max(np.abs(places).max(), np.abs(centres).max())
    lists: list[np.ndarray | None] = [None] * len(balls)
    k = 0
    while k < len(balls):
        after, parent, first, last, radius = balls[k, :_SUM].tolist()
        maybe = lists[parent] if k else np.arange(len(entries))
        near = away[k, maybe]
        lists[k] = maybe = maybe[near <= near.min() + 2 * radius + slack]
        if len(maybe) == 1:
            yield k, first, last, int(maybe[0])
            k = after
        elif after == k + 1:
            apart = points[first:last, None] - entries[maybe]
            yield k, first, last, maybe[(apart * apart).sum(axis=2).argmin(axis=1)]
            k = after
        else:
            k += 1


def _build(width: int, parts: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK_VECTORS):
                batch = whole.slice(start, BLOCK_VECTORS)
                values = _integers(batch.column("vector"), width, parts)
                trees = [metric_tree(values[:, p]) for p in range(parts)]
                row = {
                    "members": batch.column("member"),
                    "points": pa.array(np.concatenate([values[order, p].ravel() for p, (order, _) in enumerate(trees)])),
                    "places": pa.array(np.concatenate([order for order, _ in trees])),
                    "balls": pa.array(np.concatenate([balls.ravel() for _, balls in trees])),
                    "sizes": pa.array([len(balls) for _, balls in trees]),
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in row.values()], names=list(row)
                )

    return build


def _trees(batch: pa.RecordBatch, width: int, parts: int) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """For each block, the places, points and balls of the tree of each part."""
    for k in range(len(batch)):
        points, places, balls, sizes = (batch.column(c)[k].values.to_numpy() for c in ("points", "places", "balls", "sizes"))
        cuts = np.cumsum(sizes)[:-1]
        yield list(zip(
            places.reshape(parts, -1), points.reshape(parts, -1, width), np.split(balls.reshape(-1, _SUM + width), cuts)
        ))


def _sum_up(codebooks: np.ndarray):
    """Sums and numbers of the points nearest to each entry, over all blocks of a task."""
    parts, entries, width = codebooks.shape

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for trees in _trees(batch, width, parts):
                for p, (_, points, balls) in enumerate(trees):
                    for ball, first, last, entry in owners(points, balls, codebooks[p]):
                        if isinstance(entry, int):
                            sums[p, entry] += balls[ball, _SUM:]
                            counts[p, entry] += last - first
                        else:
                            np.add.at(sums[p], entry, points[first:last])
                            np.add.at(counts[p], entry, 1)
        part, entry = np.nonzero(counts)
        offsets = np.arange(0, len(part) * width + 1, width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.ListArray.from_arrays(offsets, pa.array(sums[part, entry].ravel()))],
            names=["part", "entry", "n", "sums"],
        )

    return read


def _encode(codebooks: np.ndarray):
    parts, _, width = codebooks.shape

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, trees in enumerate(_trees(batch, width, parts)):
                member = batch.column("members")[k].values
                codes, error = np.zeros((len(member), parts), np.int32), np.zeros(len(member), np.int64)
                for p, (places, points, balls) in enumerate(trees):
                    for _, first, last, entry in owners(points, balls, codebooks[p]):
                        codes[places[first:last], p] = entry
                    apart = points - codebooks[p][codes[places, p]]
                    error[places] += (apart * apart).sum(axis=1)
                offsets = np.arange(0, codes.size + 1, parts, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [member, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), pa.array(error)],
                    names=["member", "codes", "error"],
                )

    return read


def compress(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """The coded vectors and the codebooks, an integer array by part, entry and position.

    The table holds ``id_column`` and the columns named in ``keep``, and a struct
    ``coded`` of ``codes``, the entry of each part, and ``error``, the squared
    distance of the scaled vector from its entries. Codebooks start from the
    vectors with the smallest ids (ties by the vector) and are refined ``rounds``
    times; entries that nothing is nearest to stay as they are.

    Vectors that are null or empty or hold null or non-finite components are left
    out, and so are those of another length than the vector with the smallest id.
    Repeated rows are coded like any others; null ids come first in order. A length that ``parts`` does not
    divide is filled up with zeros. Without any vector the codebooks are empty.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(
        F.struct(*dict.fromkeys([id_column, *keep])).alias("member"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where((F.size("vector") > 0) & finite)
    order = [F.col("member")[id_column], F.col("vector")]
    first = usable.orderBy(*order).limit(1).collect()
    length = len(first[0]["vector"]) if first else parts
    usable = usable.where(F.size("vector") == length)
    width = -(-length // parts)
    start = [r["vector"] for r in usable.orderBy(*order).limit(entries).collect()]
    codebooks = np.zeros((parts, 0, width), np.int64)
    if start:
        codebooks = _integers(pa.array(start, pa.list_(pa.float64())), width, parts).transpose(1, 0, 2).copy()
    longs = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("points", "places", "balls", "sizes")]
    blocks = materialize(usable.mapInArrow(
        _build(width, parts), T.StructType([T.StructField("members", T.ArrayType(usable.schema["member"].dataType)), *longs])
    ))
    for _ in range(rounds if start else 0):
        found = blocks.drop("members").mapInArrow(_sum_up(codebooks), "part long, entry long, n long, sums array<long>")
        # One row per entry, whatever the number of vectors.
        totals = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width)])
        table = totals.toPandas().to_numpy(np.int64)
        codebooks[table[:, 0], table[:, 1]] = table[:, 3:] // table[:, 2:3]
    schema = T.StructType([
        usable.schema["member"], T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())
    ])
    coded = blocks.mapInArrow(_encode(codebooks), schema)
    return coded.select("member.*", F.struct("codes", "error").alias("coded")), codebooks
