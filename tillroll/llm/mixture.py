"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed place in [0, 2**48), a hash of its id and text. A
source's budget is a threshold on that place. Histograms of words by source and
hash bucket find the bucket in which the budget ends; only that bucket is split
again, until a bucket is one place wide. Documents are then chosen by a filter
on their own place: nothing is sorted, thresholds nest as budgets grow, and
every rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
HASH_BITS = 48
STEP_BITS = 12
# The characters that part words.
_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of runs without the characters U+0020 and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _SPACE), "")), F.lit(0)).cast("long")


def _place(id_column: str, text_column: str) -> Column:
    hashed = F.xxhash64(F.col(id_column), F.col(text_column), F.lit(10))
    return hashed.bitwiseAND((1 << HASH_BITS) - 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources ordered by code point, null last, take the weights in turn. They
    share the sum of all sizes by weight; a target stops at ``most_repeats``
    times its source's size and the excess is shared among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    # Sources fill up in order of limit per weight; the level holds for those that do not.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    limited = weighted.withColumn("limit", F.col("source_size") * float(most_repeats))
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / F.sum("weight").over(after))
    first_open = F.min(F.when(
        F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")
    ))
    return level.withColumn("level", first_open.over(everyone)["level"]).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")
    )


def _thresholds(places: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): the places below the threshold hold about ``budget`` words of the source."""
    state = budgets.select("source", "budget", F.lit(0).cast("long").alias("start"))
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    for width in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        within = (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + (1 << (width + STEP_BITS)))
        buckets = (
            places.alias("p").join(state.alias("s"), same).where(within)
            .groupBy("s.source", "budget", "start", F.shiftright(F.col("place") - F.col("start"), width).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        summed = buckets.withColumn("upto", F.sum("words").over(upto))
        boundary = summed.where("upto > budget").groupBy("source").agg(F.min(F.struct("bucket", "upto", "words")).alias("b"))
        state = materialize(
            state.alias("s").join(boundary.alias("p"), same, "left").select(
                "s.source",
                (F.col("budget") - F.coalesce(F.col("b.upto") - F.col("b.words"), F.lit(0))).alias("budget"),
                (F.col("start") + F.coalesce(F.col("b.bucket"), F.lit(0)) * (1 << width)).alias("start"),
                F.coalesce(F.col("b.words"), F.lit(0)).alias("words"),
                F.col("b").isNull().alias("everything"),
            )
        )
    # The document at the boundary is taken if that comes nearer to the budget.
    nearest = F.col("start") + F.when(2 * F.col("budget") >= F.col("words"), 1).otherwise(0)
    return state.select("source", F.when(F.col("everything"), 1 << HASH_BITS).otherwise(nearest).alias("threshold"))


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The stored columns id, source, place and size (in words) of every row, which all further steps read."""
    return materialize(
        docs.select(
            F.col(id_column).alias("id"), F.col(source_column).alias("source"),
            _place(id_column, text_column).alias("place"), word_count(F.col(text_column)).alias("size"),
        )
    )


def plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per source: source, source_size, target, whole, threshold.

    The mix takes every document of the source ``whole`` times, and those with a
    place below ``threshold`` once more. A null or empty text has size 0. Null is a
    source of its own, the last one. Rows equal in id and text have one place and are
    taken alike.
    """
    targets = materialize(
        source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = targets.withColumn("whole", F.least(F.floor(ratio + 1e-9), F.lit(most_repeats)))
    rest = planned.where(F.col("whole") < most_repeats).select(
        "source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")
    )
    t, limit = planned.alias("t"), _thresholds(sizes, rest).alias("l")
    return t.join(limit, F.col("t.source").eqNullSafe(F.col("l.source")), "left").select(
        "t.*", F.coalesce("l.threshold", F.lit(0)).alias("threshold")
    )


def copies(place: Column) -> Column:
    """How often the mix takes a document, for a row joined with its source's plan."""
    return (F.col("whole") + F.when(place < F.col("threshold"), 1).otherwise(0)).cast("long")


def mix_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """The documents that the mix takes, with ``copies``, the number of times; a column of that name is replaced."""
    planned = plan(measured(docs, id_column, text_column, source_column), weights, most_repeats).alias("plan")
    docs = docs.drop("copies")
    rows = docs.select(F.struct("*").alias("row"), _place(id_column, text_column).alias("place"))
    taken = rows.join(planned, F.col("row")[source_column].eqNullSafe(F.col("plan.source")))
    return taken.select("row.*", copies(F.col("place")).alias("copies")).where("copies > 0")
