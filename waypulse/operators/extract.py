"""Sentence splitting and keyword extraction: messages -> structured reports.

Every step is a column expression compiled from the lexicon, so the whole
extraction is one map-only stage (no shuffle) that runs in whole-stage code
generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypulse.functions.text import (
    contains_any, first_code_containing, longest_first_alternation, split_sentences_expr,
)
from waypulse.lexicon import Lexicon, city_map_expr

SENTENCE_COLUMNS = ["report_id", "group_name", "message_id", "pos", "sent_time",
                    "is_admin", "is_reply", "sentence"]
REPORT_COLUMNS = ["report_id", "group_name", "message_id", "pos", "sent_time", "is_admin",
                  "checkpoint", "city", "status", "direction"]


def split_sentences(messages: DataFrame) -> DataFrame:
    """One row per sentence with its 0-based position; a reply stays whole."""
    pieces = F.when(F.col("is_reply"), F.array(F.col("text"))) \
        .otherwise(split_sentences_expr(F.col("text")))
    exploded = messages.select(
        "group_name", "message_id", "sent_time", "is_admin", "is_reply",
        F.posexplode(pieces).alias("pos", "sentence"))
    return exploded.select(
        F.concat_ws("-", F.col("group_name"), F.col("message_id").cast("string"),
                    F.col("pos").cast("string")).alias("report_id"),
        "group_name", "message_id", F.col("pos").cast("int").alias("pos"),
        "sent_time", "is_admin", "is_reply", "sentence")


def drop_questions(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    """Drop non-reply sentences holding a pipeline question marker; keep positions."""
    is_question = contains_any(F.col("sentence"), lex.pipeline_questions)
    return sentences.where(F.col("is_reply") | ~F.coalesce(is_question, F.lit(False)))


def checkpoint_expr(lex: Lexicon, col=None):
    """Canonical checkpoint of the leftmost (then longest) alias in ``col``."""
    col = F.col("sentence") if col is None else col
    if not lex.alias_to_checkpoint:
        return F.lit(None).cast("string")
    pattern = longest_first_alternation(lex.alias_to_checkpoint)
    found = F.regexp_extract(col, pattern, 1)
    items = []
    for alias, cp in sorted(lex.alias_to_checkpoint.items()):
        items += [F.lit(alias), F.lit(cp)]
    return F.when(found != "", F.try_element_at(F.create_map(*items), found))


def status_expr(lex: Lexicon, col=None):
    col = F.col("sentence") if col is None else col
    return first_code_containing(col, lex.status)


def direction_expr(lex: Lexicon, col=None):
    col = F.col("sentence") if col is None else col
    return first_code_containing(col, lex.direction, default=lex.default_direction)


def match_checkpoint(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    return sentences.select("report_id", "sentence", checkpoint_expr(lex).alias("checkpoint"))


def classify_status(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    return sentences.select("report_id", "sentence", status_expr(lex).alias("status"))


def classify_direction(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    return sentences.select("report_id", "sentence", direction_expr(lex).alias("direction"))


def lookup_city(aliases: DataFrame, cities: DataFrame) -> DataFrame:
    """Each declared checkpoint with one city: the code-point-first listing city."""
    declared = aliases.select("checkpoint").distinct()
    first_city = cities.groupBy("checkpoint").agg(F.min("city").alias("city"))
    return declared.join(first_city, "checkpoint", "left")


def classify_sentences(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    """Add checkpoint, city, status and direction to question-filtered sentences."""
    return (sentences
            .withColumn("checkpoint", checkpoint_expr(lex))
            .withColumn("status", status_expr(lex))
            .where(F.col("checkpoint").isNotNull() & F.col("status").isNotNull())
            .withColumn("city", F.try_element_at(city_map_expr(lex), F.col("checkpoint")))
            .withColumn("direction", direction_expr(lex)))


def extract_reports(messages: DataFrame, lex: Lexicon) -> DataFrame:
    """Messages -> one report per accepted sentence (checkpoint and status found)."""
    sentences = drop_questions(split_sentences(messages), lex)
    return classify_sentences(sentences, lex).select(*REPORT_COLUMNS)
