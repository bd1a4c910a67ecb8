"""Benchmark decontamination by template canonicalisation.

Words become a template: numbers, units after numbers and names turn into typed
placeholders, all other words are lower-cased and lose outer punctuation.
Windows of the template are hashed and joined with those of the benchmark, so a
question with other numbers or names still matches. An item shorter than a window
is one window as a whole, and documents get windows of its length too. Items with
too few literal words, such as sums and series, match by their exact words. An item of one
or two words says too little about a text and is never reported; ``too_short`` lists those.

A match counts if it covers half of the item and its slots are consistent: throughout an
occurrence, values of the benchmark and of the document stand for each other one to one.
A verbatim half is a match as well. Windows are also taken without name placeholders, which catches
passages whose capitals were changed.

Only windows that hit a fixed-size bitmap of the benchmark's hashes leave the
tasks that read the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
import pyarrow.compute as pc

from tillroll.llm.texts import mix, text_slices
from tillroll.session import materialize

WINDOW_WORDS = 8
# Fewer literal words than this say too little.
LITERAL_WORDS = 4
# Windows of one item that a leak has at least; items with fewer windows need all of theirs.
LEAST_WINDOWS = 3
# The share of an item's windows that a leak has.
LEAST_SHARE = 0.5
# Items of fewer words are too short to tell.
ITEM_WORDS = 3
BITMAP_BITS = 22
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs day days week weeks month months year years "
    "hour hours minute minutes second seconds metre metres meter meters mile miles litre litres liter liters gram grams "
    "dollar dollars euro euros cent cents percent % $ usd eur kmh mph degrees".split()
)
_OUTER = ".,;:!?\"'()[]{}<>*_-…“”‘’«»|/\\#&$%"
_NUMBER = re.compile(r"[-+]?\d[\d.,:/]*")
_LITERAL, _NUMBER_KIND, _UNIT_KIND, _NAME_KIND = range(4)
# Ways to choose the words that are slots; the last has none.
SLOTS = ((_NUMBER_KIND, _UNIT_KIND), (_NUMBER_KIND, _UNIT_KIND, _NAME_KIND), ())
EXACT = 2


def _canonical(word: str) -> tuple[str, int]:
    bare = word.strip(_OUTER)
    if not bare:
        return "", _LITERAL
    if _NUMBER.fullmatch(bare):
        return bare, _NUMBER_KIND
    low = bare.lower()
    if low in UNITS:
        return low, _UNIT_KIND
    return low, _NAME_KIND if bare[0].isupper() else _LITERAL


def template_windows(texts: pa.Array, kinds: list[tuple[int, int]] | None):
    """Hashed words, the first word of each text, and for each kind of window: rows, first words, template hashes, size, slots, way.

    A kind is a way to choose slots (a place in SLOTS) and a number of words. Without
    kinds the texts are items: those shorter than a window are one window as a whole,
    and only those without any other window get windows of exact words.
    """
    found = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = found.flatten().dictionary_encode()
    known = [_canonical(w) for w in coded.dictionary.to_pylist()]
    names = np.array([w for w, _ in known], dtype=object)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
    keep = np.array([bool(w) for w, _ in known], bool)[codes]
    codes, owner = codes[keep], owner[keep]
    value, kind = hashes[codes], np.array([k for _, k in known], np.int8)[codes]
    after_number = np.concatenate([[False], (kind[:-1] == _NUMBER_KIND) & (owner[1:] == owner[:-1])])[: len(kind)]
    kind = np.where((kind == _UNIT_KIND) & ~after_number, _LITERAL, kind)
    counts = np.bincount(owner, minlength=len(found))
    firsts = np.cumsum(counts) - counts
    out, matched = [], np.zeros(len(found), bool)
    items = kinds is None
    for way, size in [(w, n) for w in range(len(SLOTS)) for n in range(1, WINDOW_WORDS + 1)] if items else kinds:
        is_slot = np.isin(kind, SLOTS[way])
        token = np.where(is_slot, kind.astype(np.uint64), value)
        starts = np.arange(max(0, len(token) - size + 1))
        starts = starts[owner[starts] == owner[starts + size - 1]] if len(starts) else starts
        if items:
            fitting = (counts == size) | ((counts > size) & (size == WINDOW_WORDS))
            starts = starts[(fitting & ~(matched & (way == EXACT)))[owner[starts]]]
        if not len(starts):
            continue
        state, open_ = np.full(len(starts), size * 8 + len(SLOTS[way]), np.uint64), np.zeros(len(starts), np.int64)
        for k in range(size):
            state = mix(state, token[starts + k])
            open_ += is_slot[starts + k]
        fit = (size - open_ >= LITERAL_WORDS) | ((way == EXACT) & (size >= ITEM_WORDS))
        if way != EXACT:
            matched[owner[starts[fit]]] = True
        out.append((owner[starts[fit]], starts[fit], state[fit], size, is_slot, way))
    return value, firsts, out


def _windows(bitmap: np.ndarray | None, kinds: list[tuple[int, int]] | None = None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            value, firsts, groups = template_windows(batch.column("text"), kinds)
            ids = batch.column("id")
            for owner, starts, state, size, is_slot, way in groups:
                if bitmap is not None:
                    hit = bitmap[(state & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)]
                    owner, starts, state = owner[hit], starts[hit], state[hit]
                at = starts[:, None] + np.arange(size)
                slots = np.where(is_slot[at], value[at], np.uint64(0)) if len(starts) else np.zeros((0, size), np.uint64)
                offsets = np.arange(0, slots.size + 1, size, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(owner)), pa.array(starts - firsts[owner]), pa.array(state.view(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(slots.ravel().view(np.int64))),
                        pa.array(np.full(len(owner), way)), pa.array(np.full(len(owner), size)),
                    ],
                    names=["id", "at", "template", "slots", "way", "size"],
                )

    return read


def text_key(text: Column) -> Column:
    """Identifies a text, whatever ids its rows carry."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def leaks(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(key, items, windows): texts that hold benchmark items, with the items and the most windows of one item.

    ``key`` is ``text_key`` of the text. Null and empty texts hold
    nothing. Equal texts are one row; an empty benchmark gives no rows.
    """
    schema = "id long, at long, template long, slots array<long>, way long, size long"
    items = materialize(
        benchmark.where(F.col(item_column).isNotNull())
        .select(F.col(item_column).cast("long").alias("id"), F.col(item_text).alias("text")).mapInArrow(_windows(None), schema)
    )
    spots = items.select(F.col("template").bitwiseAND((1 << BITMAP_BITS) - 1).alias("spot")).distinct().toPandas()["spot"]
    bitmap = np.zeros(1 << BITMAP_BITS, bool)
    bitmap[spots.to_numpy(np.int64)] = True
    # At most one kind for each way and length.
    kinds = [(r["way"], r["size"]) for r in items.select("way", "size").distinct().collect()]
    texts = docs.select(text_key(F.col(text_column)).alias("id"), F.col(text_column).alias("text"))
    hits = texts.mapInArrow(_windows(bitmap, kinds), schema).select(F.col("id").alias("key"), "at", "template", F.col("slots").alias("found"))
    joined = hits.join(items.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "template", "slots", "way"), "template")
    # Positions of the two streams of windows coincide, so distinct places count.
    matched = joined.select("key", "item", "at", "item_at", "slots", "found", "way").distinct()
    # An occurrence has one start, or several close together if words were put in or left out.
    start = F.col("at") - F.col("item_at")
    by_start = Window.partitionBy("key", "item").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(by_start) > WINDOW_WORDS, F.lit(True))
    placed = matched.withColumn("start", start).withColumn("apart", apart.cast("int"))
    near = F.sum("apart").over(by_start)
    scope = lambda name, value: F.struct(F.lit(name).alias("name"), value.cast("long").alias("value"))
    exact = F.col("way") == EXACT
    scopes = F.when(exact, F.array(scope("start", F.col("start")))).otherwise(
        F.array(scope("start", F.col("start")), scope("near", F.col("near")), scope("text", F.lit(0)))
    )
    placed = materialize(placed.withColumn("near", near).withColumn("scope", F.explode(scopes)).drop("start", "apart", "near"))
    part = ["key", "item", "scope"]
    pairs = placed.select(*part, F.explode(F.arrays_zip("slots", "found")).alias("s")).where("s.slots <> 0").distinct()
    one_to_one = pairs.groupBy(*part).agg(
        ((F.count(F.lit(1)) == F.size(F.collect_set("s.slots"))) & (F.count(F.lit(1)) == F.size(F.collect_set("s.found")))).alias("one_to_one")
    )
    own = items.groupBy(F.col("id").alias("item")).agg(F.count_distinct("at").alias("all"))
    counted = placed.groupBy(*part).agg(
        F.count_distinct("item_at").alias("windows"), F.max("way").alias("way"),
        F.count_distinct(F.when(F.col("slots") == F.col("found"), F.col("item_at"))).alias("verbatim"),
    )
    least = F.greatest(F.least(F.lit(LEAST_WINDOWS), F.col("all")), F.ceil(F.col("all") * LEAST_SHARE))
    enough = F.col("windows") >= F.when(exact, F.col("all")).otherwise(least)
    consistent = F.coalesce("one_to_one", F.lit(True)) | (F.col("verbatim") >= least)
    return (
        counted.join(own, "item").join(one_to_one, part, "left").where(enough & consistent)
        .groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"), F.max("windows").alias("windows"))
    )


def too_short(benchmark: DataFrame, item_text: str = "text") -> DataFrame:
    """The benchmark items that have too few words to be looked for."""

    @F.arrow_udf("int")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sum(bool(_canonical(w)[0]) for w in (t or "").split()) for t in texts.to_pylist()], pa.int32())

    return benchmark.where(words(F.col(item_text)) < ITEM_WORDS)
