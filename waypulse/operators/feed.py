"""The live feed: archived messages tagged with a checkpoint of each city."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.text import contains_any
from waypulse.functions.time import age_parts, instant, parse_iso_instant
from waypulse.lexicon import Lexicon
from waypulse.operators.ranking import rank_newest_first

ARCHIVE_COLUMNS = ["doc_id", "message_id", "group_name", "sent_time", "text", "is_admin", "is_reply"]


def _date_text_bounds(start, end) -> tuple[str, str]:
    """Date-prefix bounds enclosing every ISO string of an instant in the range.

    A stored string's local date is within one day of its UTC date (offsets
    are under 24 hours), so strings outside these bounds cannot be in range.
    """
    s = datetime.fromisoformat(str(start).replace("Z", "+00:00")) if not isinstance(start, datetime) else start
    e = datetime.fromisoformat(str(end).replace("Z", "+00:00")) if not isinstance(end, datetime) else end
    return (s - timedelta(days=1)).strftime("%Y-%m-%d"), (e + timedelta(days=2)).strftime("%Y-%m-%d")


def scan_messages(archive: DataFrame, start, end) -> DataFrame:
    """Archived documents whose stored time string parses into ``[start, end)``.

    A plain string comparison on the stored text comes first so the range
    reaches the Parquet row-group statistics; the strict parse decides.
    """
    lo, hi = _date_text_bounds(start, end)
    candidates = archive.where((F.col("sent_time") >= F.lit(lo)) & (F.col("sent_time") < F.lit(hi)))
    parsed = candidates.withColumn("sent_time", parse_iso_instant(F.col("sent_time")))
    return parsed.where((F.col("sent_time") >= instant(start)) & (F.col("sent_time") < instant(end))) \
        .select(*ARCHIVE_COLUMNS)


def ranked_scan_messages(archive: DataFrame, start, end) -> DataFrame:
    """Scan plus a global newest-first rank (ties by doc_id, descending)."""
    ranked = rank_newest_first(scan_messages(archive, start, end), [], "sent_time", ["doc_id"])
    return ranked.select("rank", *ARCHIVE_COLUMNS)


def city_tags(lex: Lexicon, text: Column) -> Column:
    """Array of (city, checkpoint): per city, its first listed checkpoint named in ``text``."""
    tags = []
    for city in lex.cities:
        expr = None
        for cp in lex.city_members[city]:
            cond = contains_any(text, lex.terms_of.get(cp, (cp,)))
            expr = F.when(cond, F.lit(cp)) if expr is None else expr.when(cond, F.lit(cp))
        tags.append(F.struct(F.lit(city).alias("city"), expr.alias("checkpoint")))
    if not tags:
        return F.array().cast("array<struct<city:string,checkpoint:string>>")
    return F.filter(F.array(*tags), lambda t: t.getField("checkpoint").isNotNull())


def tag_city_messages(archive: DataFrame, lex: Lexicon) -> DataFrame:
    """One row per (city, document) whose text names a checkpoint of the city."""
    return archive.select("doc_id", F.inline(city_tags(lex, F.col("text")))) \
        .select("city", "doc_id", "checkpoint")


def drop_feed_questions(messages: DataFrame, lex: Lexicon) -> DataFrame:
    """Keep replies and messages without a feed question marker."""
    q = F.coalesce(contains_any(F.col("text"), lex.feed_questions), F.lit(False))
    return messages.where((F.col("is_reply") == F.lit(True)) | ~q)


def live_feed(archive: DataFrame, lex: Lexicon, start, end) -> DataFrame:
    """Tagged, non-question (or reply) messages of the range, ranked newest first per city."""
    msgs = drop_feed_questions(scan_messages(archive, start, end), lex)
    tagged = msgs.select(*ARCHIVE_COLUMNS, F.inline(city_tags(lex, F.col("text"))))
    ranked = rank_newest_first(tagged, ["city"], "sent_time", ["doc_id"])
    return ranked.select("city", "rank", "checkpoint", "doc_id", "group_name", "message_id",
                         "sent_time", "text", "is_admin", "is_reply")


def latest_doc_per_message(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from the document with the greatest doc_id."""
    value_cols = [c for c in docs.columns if c not in keys and c != "doc_id"]
    best = F.max(F.struct("doc_id", *value_cols)).alias("d")
    return docs.groupBy(*keys).agg(best).select(
        *keys, "d.doc_id", *[F.col(f"d.{c}").alias(c) for c in value_cols])


def merge_feed(fresh: DataFrame, previous: DataFrame) -> DataFrame:
    """Union two fetches, one row per message; the fresh fetch wins, then the greatest doc_id."""
    cols = ["group_name", "message_id", "doc_id", "sent_time", "text"]
    both = (fresh.select(*cols, F.lit(1).alias("_prio"))
            .unionByName(previous.select(*cols, F.lit(0).alias("_prio"))))
    best = F.max(F.struct("_prio", "doc_id", "sent_time", "text")).alias("d")
    merged = both.groupBy("group_name", "message_id").agg(best).select(
        "group_name", "message_id", "d.doc_id", "d.sent_time", "d.text",
        F.when(F.col("d._prio") == 1, F.lit("fresh")).otherwise(F.lit("previous")).alias("source"))
    ranked = rank_newest_first(merged, [], "sent_time", ["group_name", "message_id"])
    return ranked.select("group_name", "message_id", "rank", "doc_id", "sent_time", "text", "source")


def feed_board(feed: DataFrame, as_of) -> DataFrame:
    """One row per (city, message) from its greatest doc_id, ranked, with its age."""
    per_message = latest_doc_per_message(
        feed.select("city", "group_name", "message_id", "doc_id", "checkpoint", "sent_time",
                    "text", "is_admin", "is_reply"),
        ["city", "group_name", "message_id"])
    ranked = rank_newest_first(per_message, ["city"], "sent_time", ["group_name", "message_id"])
    value, unit = age_parts(instant(as_of), F.col("sent_time"))
    return ranked.select("city", "group_name", "message_id", "rank", "doc_id", "checkpoint",
                         "sent_time", "text", "is_admin", "is_reply",
                         value.alias("age_value"), unit.alias("age_unit"))
