"""Dense, repeatable surrogate keys without a single-partition sort.

A global ``row_number()`` over an unpartitioned window moves the whole table
into one task. Instead:

1. store the input, because range bounds are sampled from it before the shuffle;
2. range-partition by the natural order, sort inside each partition, and store
   the rows with their partition and position, because a second evaluation
   could cut the data differently;
3. count rows per partition (one number per partition reaches the Spark driver);
4. number each row as its partition's offset plus its position.

The natural order must be a key of the input (unique), which every caller
guarantees, so range partitions stay balanced whatever the skew of the data.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import discard, materialize

_POSITION_BITS = 33


def assign_keys(df: DataFrame, order: list[Column | str], name: str, dtype: str = "int") -> DataFrame:
    """Add column ``name`` numbering rows 1..n, dense, ascending by ``order``."""
    source = materialize(df)
    keyed = number_ranges(source.repartitionByRange(*order), order, name, dtype)
    discard(source)
    return keyed


def number_ranges(ranged: DataFrame, order: list[Column | str], name: str, dtype: str = "int") -> DataFrame:
    """Steps 2 to 4 for rows that are range-partitioned by ``order`` already."""
    ranged = ranged.sortWithinPartitions(*order)
    # The id holds the partition in its upper bits and the position in the lower 33.
    spot = F.monotonically_increasing_id()
    placed = materialize(ranged.select(spot.alias("_spot"), "*"))
    part = F.shiftright("_spot", _POSITION_BITS).cast("int")
    counts = dict(placed.groupBy(part.alias("p")).count().collect())
    sizes = [counts.get(p, 0) for p in range(max(counts, default=0) + 1)]
    offsets = F.array(*[F.lit(o).cast("bigint") for o in [0, *accumulate(sizes)][:-1]])
    key = F.element_at(offsets, part + 1) + F.col("_spot").bitwiseAND((1 << _POSITION_BITS) - 1) + 1
    return placed.select(key.cast(dtype).alias(name), *ranged.columns)
