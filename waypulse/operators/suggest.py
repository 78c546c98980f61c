"""Names that the dictionary lacks: frequent phrases of status sentences, with the nearest alias."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.functions.text import contains_any
from waypulse.lexicon import Lexicon
from waypulse.operators.extract import checkpoint_expr, status_expr

WORD = r"[\p{L}\p{M}\p{N}]+"
PHRASE_WORDS = 3


def _phrases(words: Column, longest: int = PHRASE_WORDS) -> Column:
    """All runs of one to ``longest`` words, joined by single spaces."""
    def of_length(n: int) -> Column:
        return F.transform(words, lambda word, i: F.when(i + n <= F.size(words), F.array_join(F.slice(words, i + 1, n), " ")))
    runs = [of_length(n) for n in range(1, longest + 1)]
    return F.array_distinct(F.array_compact(F.concat(*runs)))


def nearest_alias(phrase: Column, lex: Lexicon) -> Column:
    """Struct of the nearest alias and its edit distance; the first alias by code point wins ties.

    Aliases are tried in code-point order, and each comparison gives up as soon
    as it cannot beat the best distance so far.
    """
    aliases = F.array(*[F.lit(a) for a in sorted(lex.alias_to_checkpoint)]).cast("array<string>")
    def closer(best: Column, alias: Column) -> Column:
        distance = F.call_function("levenshtein", phrase, alias, best["distance"] - 1)
        return F.when((best["distance"] > 0) & (distance >= 0), F.struct(alias.alias("alias"), distance.alias("distance"))).otherwise(best)
    nothing = F.struct(F.lit(None).cast("string").alias("alias"), F.lit(2**31 - 1).alias("distance"))
    return F.aggregate(aliases, nothing, closer)


def suggest_aliases(sentences: DataFrame, lex: Lexicon) -> DataFrame:
    """Phrases of sentences that report a status but name no known checkpoint.

    ``sentences`` are those without questions. Phrases that hold a status or
    direction keyword, or lie inside one, are left out. Each phrase comes with
    the number of messages that use it and the nearest alias with its checkpoint.
    """
    keywords = sorted({k for _, words in (*lex.status, *lex.direction) for k in words})
    unmatched = sentences.where(status_expr(lex).isNotNull() & checkpoint_expr(lex).isNull())
    words = unmatched.select("group_name", "message_id", F.inline(F.array(F.struct(
        F.regexp_extract_all("sentence", F.lit(WORD), 0).alias("words")))))
    used = words.select("group_name", "message_id", F.explode(_phrases(F.col("words"))).alias("phrase")).distinct()
    inside = F.lit(False)
    for keyword in keywords:
        inside = inside | F.lit(keyword).contains(F.col("phrase"))
    counted = (used.groupBy("phrase").agg(F.count(F.lit(1)).alias("messages"))
               .where(~(contains_any(F.col("phrase"), keywords) | inside)))
    checkpoint = F.create_map(*[F.lit(x) for pair in sorted(lex.alias_to_checkpoint.items()) for x in pair]).cast("map<string,string>")
    near = counted.select("phrase", "messages", F.inline(F.array(nearest_alias(F.col("phrase"), lex))))
    return near.select("phrase", "messages", F.col("alias").alias("nearest_alias"),
                       F.try_element_at(checkpoint, F.col("alias")).alias("checkpoint"),
                       F.when(F.col("alias").isNotNull(), F.col("distance")).alias("distance"))
