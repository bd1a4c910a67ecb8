"""Conversations from messages that quote each other.

Mail-like messages mark quoted lines with ``>``, once per level. Lines are
normalised and hashed, and a quoted line is joined to the latest earlier message
of the same channel that wrote it itself. Most quotes of the lowest level decide
which message is answered. Answers form conversations, which are returned in
order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.sequences import ordered_runs, with_earlier_runs
from tillroll.session import materialize

_MARKS = r"^((?:\x20?>)*)"


def conversations(
    messages: DataFrame, id_column: str = "id", channel_column: str = "channel", time_column: str = "sent", text_column: str = "text"
) -> DataFrame:
    """One row per input row: id, conversation_id, position, reply_to, text.

    ``conversation_id`` is the smallest id that answers connect, ``position``
    counts from 0 by time and id, and a message always follows the one that it
    answers. ``text`` has no quoted lines; null stays null.

    A message that quotes nothing known starts a conversation. Empty lines are not
    matched. Messages without id or time link with nothing; a null channel is a
    channel of its own. Rows that repeat an id are one message for linking. Other
    columns are ignored.
    """
    rows = materialize(
        messages.select(
            F.col(id_column).cast("long").alias("id"), F.col(channel_column).alias("channel"),
            F.col(time_column).alias("sent"), F.col(text_column).alias("text"),
        )
    )
    lines = rows.where("id is not null and sent is not null").select(
        "id", "channel", "sent", F.explode(F.split("text", "\n")).alias("line")
    )
    marks = F.regexp_extract("line", _MARKS, 1)
    body = F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", _MARKS, ""), r"\s+", " ")))
    level = F.length(F.regexp_replace(marks, r"\x20", ""))
    # Equal lines of one message count once, which also keeps repeated lines from crowding one window.
    passages = (
        lines.select("id", "channel", "sent", level.alias("level"), body.alias("body")).where("body <> ''")
        .select("id", "channel", "sent", "level", F.xxhash64("body").alias("passage")).distinct()
    )
    group = ["channel", "passage"]
    written = F.when(F.col("level") == 0, F.struct("sent", "id"))
    runs = with_earlier_runs(ordered_runs(passages, group, ["sent", "id"]), group, F.max(written), F.max, "carried")
    # Quotes come before the own lines of the same message, so that no message answers itself.
    earlier = Window.partitionBy("run", *group).orderBy("sent", "id", F.col("level").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    source = F.coalesce(F.last(written, ignorenulls=True).over(earlier), "carried")
    linked = runs.withColumn("source", source).where("level > 0 and source is not null")
    votes = linked.groupBy("id", "source").agg(F.min("level").alias("level"), F.count(F.lit(1)).alias("lines"))
    replies = materialize(
        votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "lines", "source")).alias("best"))
        .select("id", F.col("best.source.id").alias("reply_to"))
    )
    groups = connected_components(replies.select(F.col("id").alias("a"), F.col("reply_to").alias("b")))
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(r"^\x20?>")), "\n")
    placed = rows.join(replies, "id", "left").join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("conversation_id"), "sent", "reply_to", F.trim(own).alias("text")
    )
    group = ["conversation_id"]
    runs = with_earlier_runs(ordered_runs(placed, group, ["sent", "id"]), group, F.count(F.lit(1)), F.sum, "before")
    place = F.row_number().over(Window.partitionBy("run", *group).orderBy("sent", "id")) - 1
    return runs.select(
        F.col("id").alias(id_column), "conversation_id",
        (F.coalesce("before", F.lit(0)) + place).alias("position"), "reply_to", "text",
    )
