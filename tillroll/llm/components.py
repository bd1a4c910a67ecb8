"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (a, b).

    Every round moves each vertex to the best of itself and its neighbours and
    contracts the graph, until no link is left. Rounds take the smallest id and
    the smallest hash in turn: the former collapses stars, the latter halves
    long chains. Moves are aggregated and joined per vertex, so a vertex with
    very many links is no group in one task. Null ids are ignored.
    """
    edges = materialize(links.where("a <> b").select("a", "b").distinct())
    vertices = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    moved = materialize(vertices.withColumn("now", F.col("id")))
    turn = 0
    while not edges.isEmpty():
        rank = F.lit(0) if turn % 2 == 0 else F.xxhash64("to", F.lit(turn))
        both = edges.select(
            F.explode(
                F.array(*[F.struct(F.col(x).alias("at"), F.col(y).alias("to")) for x in "ab" for y in "ab"])
            ).alias("e")
        ).select("e.*")
        best = materialize(
            both.groupBy("at").agg(F.min(F.struct(rank.alias("rank"), "to")).alias("m")).select("at", F.col("m.to").alias("to"))
        )
        a, b = (best.select(F.col("at").alias(x), F.col("to").alias(f"to_{x}")) for x in "ab")
        nearer = edges.join(a, "a").join(b, "b").where("to_a <> to_b")
        contracted = materialize(
            nearer.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        )
        moved = moved.join(best.withColumnRenamed("at", "now"), "now", "left").select(
            "id", F.coalesce("to", "now").alias("now")
        )
        discard(edges)
        edges, turn = contracted, turn + 1
    moved = materialize(moved)
    smallest = moved.groupBy("now").agg(F.min("id").alias("component"))
    return moved.join(smallest, "now").select("id", "component")
