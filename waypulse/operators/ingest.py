"""From fetched chat rows to the message table.

The fetched table can hold re-polled copies and edited copies of one
``(group_name, message_id)``. One copy is chosen per key: the greatest text,
null lowest, with the remaining fields breaking ties so the choice never
depends on file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypulse.functions.time import utc_hour

KEY = ["group_name", "message_id"]


def has_text(col: Column) -> Column:
    """Non-null and non-empty; white space or marks alone still count."""
    return col.isNotNull() & (F.length(col) > 0)


def normalize_messages(chat: DataFrame) -> DataFrame:
    """Drop textless rows and flag replies; rows are neither merged nor ordered."""
    return chat.where(has_text(F.col("text"))).select(
        "group_name", "message_id", "sender_id", "sent_time", "text",
        F.col("reply_to_id").isNotNull().alias("is_reply"),
    )


def distinct_admins(admins: DataFrame) -> DataFrame:
    return admins.select("group_name", "sender_id").distinct()


def flag_admins(chat: DataFrame, admins: DataFrame) -> DataFrame:
    """One row per chat row with ``is_admin`` from the group's admin list.

    The admin list is a dimension; the optimizer broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    flagged = distinct_admins(admins).withColumn("_admin", F.lit(True))
    return (chat.join(flagged, ["group_name", "sender_id"], "left")
            .select("group_name", "message_id", "sender_id",
                    F.coalesce(F.col("_admin"), F.lit(False)).alias("is_admin")))


def chosen_copies(chat: DataFrame) -> DataFrame:
    """One row per key: the copy with the greatest text (null lowest).

    A single hash aggregate with map-side partial aggregation, so re-polled
    copies collapse before the shuffle.
    """
    best = F.max(F.struct(
        F.col("text"), F.col("sent_time"), F.col("sender_id"), F.col("reply_to_id"),
    )).alias("c")
    return (chat.groupBy(*KEY).agg(best)
            .select(*KEY, "c.sent_time", "c.sender_id", "c.text", "c.reply_to_id"))


def attach_reply_context(copies: DataFrame) -> DataFrame:
    """Rewrite a reply as 'parent => reply' using its parent in the same group.

    One level only. ``copies`` holds one row per key. Only replies take part in
    the join, so the many messages without a parent never share a join key.
    """
    parents = copies.where(has_text(F.col("text"))).select(
        "group_name", F.col("message_id").alias("reply_to_id"), F.col("text").alias("_ptext"))
    replies = copies.where(F.col("reply_to_id").isNotNull()).join(parents, ["group_name", "reply_to_id"], "left")
    text = F.when(F.col("_ptext").isNotNull(),
                  F.concat(F.col("_ptext"), F.lit(" => "), F.coalesce(F.col("text"), F.lit(""))))
    others = [c for c in copies.columns if c != "text"]
    return (replies.select(*others, F.coalesce(text, F.col("text")).alias("text"), F.lit(True).alias("is_reply"))
            .unionByName(copies.where(F.col("reply_to_id").isNull())
                         .select(*others, "text", F.lit(False).alias("is_reply"))))


def ingest_chat_messages(chat: DataFrame, admins: DataFrame) -> DataFrame:
    """The message table: one row per message with text, admin and reply flags."""
    own = chosen_copies(chat).where(has_text(F.col("text")))
    with_context = attach_reply_context(own)
    flagged = distinct_admins(admins).withColumn("_admin", F.lit(True))
    return (with_context.join(flagged, ["group_name", "sender_id"], "left")
            .select(*KEY, "sent_time", "text",
                    F.coalesce(F.col("_admin"), F.lit(False)).alias("is_admin"),
                    "is_reply"))


def recent_per_group(chat: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` messages of each group, ranked before textless ones drop.

    Top-n per group is a window over (group) ordered by id; the window's
    input is the per-key aggregate, and Spark's window-group limit keeps only
    ``n`` rows per group on the map side, so a hot group never gathers its
    whole history into one task.
    """
    copies = chosen_copies(chat)
    w = Window.partitionBy("group_name").orderBy(F.col("message_id").desc())
    return (copies.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("group_name", "message_id", F.col("rank").cast("int").alias("rank"),
                    "sent_time", "text"))


def archive_marks(archive: DataFrame) -> DataFrame:
    """Highest archived message id per group."""
    return archive.groupBy("group_name").agg(F.max("message_id").alias("_mark"))


def new_messages(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Messages above their group's highest archived id (0 for an unseen group)."""
    marks = archive_marks(archive)
    return (messages.join(marks, "group_name", "left")
            .where(F.col("message_id") > F.coalesce(F.col("_mark"), F.lit(0)))
            .drop("_mark"))


def with_parents(chat: DataFrame, keys: DataFrame) -> DataFrame:
    """The chat rows of the given message keys and of the messages that they reply to."""
    chosen = chat.join(keys.select(*KEY), KEY, "left_semi")
    parents = chosen.select("group_name", F.col("reply_to_id").alias("message_id")).where("message_id IS NOT NULL")
    return chat.join(keys.select(*KEY).union(parents).distinct(), KEY, "left_semi")


def group_hour_counts(messages: DataFrame) -> DataFrame:
    """Messages per group and UTC hour (empty hours absent)."""
    return (messages.groupBy("group_name", utc_hour(F.col("sent_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def completed_hours(messages: DataFrame, groups: list[str] | tuple[str, ...]) -> DataFrame:
    """Per UTC hour of counted-group messages: count and completeness.

    An hour is complete once every counted group has a message in a strictly
    later hour, i.e. the hour lies before the smallest of the groups' latest
    hours. That bound is one global value: a scalar subquery over a
    per-group aggregate, evaluated once and used as a constant.
    """
    counted = messages.where(F.col("group_name").isin(list(groups))) \
        .select("group_name", utc_hour(F.col("sent_time")).alias("hour"))
    per_hour = counted.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    latest = counted.groupBy("group_name").agg(F.max("hour").alias("last_hour"))
    bound = latest.agg(
        F.when(F.count(F.lit(1)) == F.lit(len(set(groups))), F.min("last_hour")).alias("bound"))
    return per_hour.select(
        "hour", "n",
        F.coalesce(F.col("hour") < bound.scalar(), F.lit(False)).alias("is_complete"))
