"""Ranked lexical search: the best documents for each of many queries.

The score of a document adds up, over the terms of the query, a weight that falls
with the number of documents that have the term, times a share that rises with
the term's occurrences and falls with the document's length. All of it is
integer arithmetic, so that results are the same everywhere.

``build_index`` stores the terms of every document once. A search reads that index
in runs of documents. Within a run, the documents that have a term are grouped into
blocks of similar documents, and each block is summed up by the largest gain that any
of its documents has from each term. That summary bounds the score of all
documents in the block. A block is skipped only if its bound is below the lowest of
the best scores found so far; otherwise its documents are scored exactly. Terms are taken from rare to
frequent, and the search for a query ends when all remaining terms together
cannot reach that lowest score. Each task hands on its best documents for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import hash_words, terms, text_slices
from tillroll.session import discard, materialize

BEST = 10
BLOCK_DOCUMENTS = 32
RUN_DOCUMENTS = 4096
# Documents of a task that are scored for every query to have scores to beat.
FIRST_DOCUMENTS = 512
# Distinct terms of the queries that are searched together, which bounds what every task receives to about 10 MB.
QUERY_TERMS = 500_000
# Similarity of documents is measured on this many random sums of their gains.
SKETCH_SUMS = 16


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        flat, counts = terms(batch.column("text"))
        coded = flat.dictionary_encode()
        hashes = hash_words(coded.dictionary).view(np.int64)
        size = max(len(hashes), 1)
        owner = np.repeat(np.arange(len(counts)), counts)
        keys, times = np.unique(owner * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
        offsets = np.searchsorted(keys // size, np.arange(len(counts) + 1)).astype(np.int32)
        found = hashes[keys % size] if len(keys) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts), pa.ListArray.from_arrays(offsets, pa.array(found)),
             pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
            names=["id", "n", "terms", "times"],
        )


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A stored table of id, n (all terms), terms (hashes of the distinct ones) and times (how often each occurs).

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. Documents without an id or without terms, null texts among them,
    are left out. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = T.StructType([
        rows.schema["id"], T.StructField("n", T.LongType()),
        T.StructField("terms", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType())),
    ])
    return materialize(rows.mapInArrow(_count_terms, schema).where("n > 0"))


@dataclass
class Queries:
    """Queries over a common vocabulary: query k has terms ``terms[start[k]:start[k+1]]``, each ``times`` as often."""

    names: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray


def _spans(start: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``start[r]`` to ``start[r + 1]`` of all rows, one row after another, and where each row begins."""
    sizes = start[rows + 1] - start[rows]
    begin = np.cumsum(sizes) - sizes
    return np.repeat(start[rows] - begin, sizes) + np.arange(sizes.sum()), begin


class _Run:
    """The gains that a run of documents, ordered by id, has from the terms of the queries."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries, documents: int, length: int):
        found = batch.column("terms").flatten().to_numpy()
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("terms")).to_numpy())
        term = np.searchsorted(queries.vocabulary, found).clip(max=len(queries.vocabulary) - 1)
        known = queries.vocabulary[term] == found
        self.row, self.term = row[known], term[known]
        times = batch.column("times").flatten().to_numpy()[known].astype(np.int64)
        norm = 25 + 75 * batch.column("n").to_numpy() * documents // length
        self.gain = queries.weights[self.term] * (1_000_000_000 * times // (1000 * times + 8 * norm[self.row]))
        self.start = np.searchsorted(self.row, np.arange(len(batch) + 1))
        by_term = np.argsort(self.term, kind="stable")
        self.posted = self.row[by_term]
        self.lists = np.searchsorted(self.term[by_term], np.arange(len(queries.vocabulary) + 1))
        self.most = np.zeros(len(queries.vocabulary), np.int64)
        np.maximum.at(self.most, self.term, self.gain)
        signs = np.random.default_rng(13).choice([-1.0, 1.0], (SKETCH_SUMS, len(queries.vocabulary)))
        sketch = np.stack([np.bincount(self.row, self.gain * s[self.term], len(batch)) for s in signs], axis=1)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)

    def scores(self, rows: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Exact scores of documents that have any of the terms, for a query given as ``times`` of each term."""
        at, begin = _spans(self.start, rows)
        return np.add.reduceat(self.gain[at] * times[self.term[at]], begin)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The documents that have a term, by block; where the blocks begin; and the summary of each: where it begins, terms, largest gains."""
        rows = self.posted[self.lists[term] : self.lists[term + 1]]
        centres = rows[:: BLOCK_DOCUMENTS]
        side = (self.sketch[rows] @ self.sketch[centres].T).argmax(axis=1)
        order = np.argsort(side, kind="stable")
        rows, side = rows[order], side[order]
        first = np.flatnonzero(np.diff(side, prepend=-1))
        block = np.cumsum(np.diff(side, prepend=side[0]) != 0)
        at, _ = _spans(self.start, rows)
        key = np.repeat(block, self.start[rows + 1] - self.start[rows]) * len(self.most) + self.term[at]
        order = np.argsort(key, kind="stable")
        keys, begin = np.unique(key[order], return_index=True)
        largest = np.maximum.reduceat(self.gain[at][order], begin)
        return rows, first, np.searchsorted(keys // len(self.most), np.arange(len(first))), keys % len(self.most), largest


def _search(queries: Queries, documents: int, length: int, best: int):
    count = len(queries.names)
    of_query = np.repeat(np.arange(count), np.diff(queries.start))
    by_term = np.argsort(queries.terms, kind="stable")
    asked = np.searchsorted(queries.terms[by_term], np.arange(len(queries.vocabulary) + 1))
    rare_first = np.argsort(-queries.weights, kind="stable")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The best (negative score, id) of each query over all runs so far.
        held: list[list[tuple]] = [[] for _ in range(count)]
        times = np.zeros(len(queries.vocabulary), np.int64)
        ids = None
        for whole in batches:
            for begin in range(0, len(whole), RUN_DOCUMENTS):
                batch = whole.slice(begin, RUN_DOCUMENTS).sort_by("id")
                run, ids = _Run(batch, queries, documents, length), batch.column("id")
                top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(count)]
                floor = np.array([-h[-1][0] if len(h) == best else 1 for h in held], np.int64)

                def consider(query: int, rows: np.ndarray) -> None:
                    """Score documents and keep the best; equal scores by place, which is the order of the ids."""
                    mine = slice(queries.start[query], queries.start[query + 1])
                    times[queries.terms[mine]] = queries.times[mine]
                    scores = run.scores(rows, times)
                    times[queries.terms[mine]] = 0
                    good = scores >= floor[query]
                    rows, places = np.unique(np.concatenate([top[query][1], rows[good]]), return_index=True)
                    scores = np.concatenate([top[query][0], scores[good]])[places]
                    order = np.lexsort((rows, -scores))[:best]
                    top[query] = scores[order], rows[order]
                    if len(order) == best:
                        floor[query] = max(floor[query], scores[order[-1]])

                if not any(held):
                    some = np.unique(run.row[: run.start[min(FIRST_DOCUMENTS, len(batch))]])
                    for query in range(count if len(some) else 0):
                        consider(query, some)
                left = np.bincount(of_query, queries.times * run.most[queries.terms], count).astype(np.int64)
                for term in rare_first[run.most[rare_first] > 0]:
                    uses = by_term[asked[term] : asked[term + 1]]
                    wanted = uses[left[of_query[uses]] >= floor[of_query[uses]]]
                    if len(wanted):
                        rows, first, summary, in_summary, largest = run.blocks(term)
                        ends = np.append(first[1:], len(rows))
                        for query in of_query[wanted]:
                            mine = slice(queries.start[query], queries.start[query + 1])
                            times[queries.terms[mine]] = queries.times[mine]
                            bounds = np.add.reduceat(largest * times[in_summary], summary)
                            times[queries.terms[mine]] = 0
                            open_ = np.flatnonzero(bounds >= floor[query])
                            if len(open_):
                                at = np.repeat(bounds >= floor[query], ends - first)
                                consider(query, rows[at])
                    left[of_query[uses]] -= queries.times[uses] * run.most[term]
                for query, (scores, rows) in enumerate(top):
                    if len(rows):
                        new = zip((-scores).tolist(), ids.take(pa.array(rows)).to_pylist())
                        held[query] = sorted([*held[query], *new])[:best]
        if ids is not None:
            found = [(name, id_, -score) for name, h in zip(queries.names.tolist(), held) for score, id_ in h]
            names, known, scores = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(known, ids.type), pa.array(scores, pa.int64())], names=["query", "id", "score"]
            )

    return search


def search(
    index: DataFrame, items: DataFrame, best: int = BEST, item_column: str = "item_id", text_column: str = "text",
    query_terms: int = QUERY_TERMS,
) -> DataFrame:
    """(``item_column``, rank, id, score): the ``best`` documents of the index for each item, by score and then id.

    Only scores above 0 count, so an item may have fewer documents, and one that is
    empty, null or without a known term has none. Of rows that share an item id,
    null included, the smallest text counts. Repeated terms of an item count as
    often as they occur. An empty index finds nothing.
    """
    named = materialize(
        items.groupBy(F.col(item_column).alias("item")).agg(F.min(text_column).alias("text"))
        .select(F.monotonically_increasing_id().alias("query"), "item", "text")
    )
    wanted = materialize(
        build_index(named, "query").select("id", F.explode(F.arrays_zip("terms", "times")).alias("t"))
        .select(F.col("id").alias("query"), "t.terms", "t.times")
    )
    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = (
        index.select(F.explode("terms").alias("terms")).join(wanted.select("terms").distinct(), "terms", "left_semi")
        .groupBy("terms").agg(F.count(F.lit(1)).alias("documents"))
    )
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("documents") + 1))).cast("long")
    weighted = materialize(wanted.join(holding, "terms").select("query", "terms", "times", weight.alias("weight")))
    groups = -(-weighted.count() // query_terms)
    schema = T.StructType([T.StructField("query", T.LongType()), index.schema["id"], T.StructField("score", T.LongType())])
    found = index.sparkSession.createDataFrame([], schema)
    for group in range(groups):
        part = weighted.where(F.pmod(F.xxhash64("query"), F.lit(groups)) == group).orderBy("query", "terms").toPandas()
        if len(part):
            names, start = np.unique(part["query"].to_numpy(), return_index=True)
            vocabulary, first, codes = np.unique(part["terms"].to_numpy(), return_index=True, return_inverse=True)
            queries = Queries(
                names, np.append(start, len(part)), codes, part["times"].to_numpy(np.int64), vocabulary, part["weight"].to_numpy()[first]
            )
            found = found.union(index.mapInArrow(_search(queries, documents, length, best), schema))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= best)
    return ranked.join(named, "query").select(F.col("item").alias(item_column), "rank", "id", "score")
