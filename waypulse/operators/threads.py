"""Reply threads: which checkpoint a status reply is about."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.lexicon import Lexicon
from waypulse.operators.extract import checkpoint_expr, direction_expr, status_expr
from waypulse.operators.ingest import KEY


def thread_messages(chat: DataFrame, lex: Lexicon) -> DataFrame:
    """One row per message with what its own text says; of differing copies, the one with the greatest text counts."""
    newest = F.max(F.struct("text", "reply_to_id", "sent_time")).alias("m")
    text = F.col("m.text")
    return chat.groupBy(*KEY).agg(newest).select(
        *KEY, "m.sent_time", "m.reply_to_id", checkpoint_expr(lex, text).alias("checkpoint"),
        status_expr(lex, text).alias("status"), direction_expr(lex, text).alias("direction"))


def nearest_checkpoints(messages: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The checkpoint that each message or the nearest one above it in its thread names, and the steps up to it.

    Every round lets each open message skip to where the message above it has
    got, so threads of any length end after a number of rounds that grows with
    the logarithm of their length. Messages whose thread breaks off are left
    out. A round that settles nothing leaves only threads that run in circles.
    ``stored`` writes a round's rows and reads them back.
    """
    settled = messages.where("checkpoint IS NOT NULL").select(*KEY, F.lit(None).cast("long").alias("above"), F.lit(0).alias("levels"), "checkpoint")
    waiting = messages.where("checkpoint IS NULL AND reply_to_id IS NOT NULL").select(
        *KEY, F.col("reply_to_id").alias("above"), F.lit(1).alias("levels"), F.lit(None).cast("string").alias("checkpoint"))
    left, before = waiting.count(), None
    while left and left != before:
        reached = settled.union(waiting).select(
            "group_name", F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("levels").alias("more"), F.col("checkpoint").alias("found"))
        moved = stored(waiting.drop("checkpoint").join(reached, ["group_name", "above"]).select(
            *KEY, F.col("next").alias("above"), (F.col("levels") + F.col("more")).alias("levels"), F.col("found").alias("checkpoint")), "threads")
        settled = settled.union(moved.where("checkpoint IS NOT NULL"))
        waiting = moved.where("checkpoint IS NULL")
        left, before = waiting.count(), left
    return settled.select(*KEY, "checkpoint", "levels")


def resolve_reply_threads(messages: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each reply that reports a status, with the checkpoint that its thread is about."""
    replies = messages.where("reply_to_id IS NOT NULL AND status IS NOT NULL").drop("checkpoint")
    return replies.join(nearest_checkpoints(messages, stored), KEY).select(
        *KEY, "sent_time", "checkpoint", "status", "direction", "levels")
