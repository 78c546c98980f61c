"""Lexicon loading: repeated rows, shared aliases, priorities."""

from __future__ import annotations

from waypulse import lexicon as lx
from waypulse.operators.extract import match_checkpoint


def _frames(spark, alias_rows):
    aliases = spark.createDataFrame(alias_rows, "checkpoint string, alias string")
    cities = spark.createDataFrame([("Zeta", "B", 2), ("Zeta", "A", 1), ("Alpha", "A", 5), ("Zeta", "A", 1)],
                                   "city string, checkpoint string, priority int")
    kw = spark.createDataFrame(
        [("status", "closed", "x", 2), ("status", "open", "o", 1), ("status", "open", "o", 1),
         ("direction", "in", "i", 1), ("question", "pipeline", "?", 1), ("question", "feed", "؟", 2),
         ("group", "g2", "g2", 2), ("group", "g1", "g1", 1)],
        "kind string, code string, keyword string, priority int")
    return aliases, cities, kw


def test_repeated_rows_and_shared_alias(spark):
    lex = lx.lexicon_from_frames(*_frames(spark, [("B", "ab"), ("A", "ab"), ("A", "aa"), ("A", "aa")]))
    assert lex.alias_to_checkpoint == {"ab": "A", "aa": "A"}
    assert lex.checkpoints == ("A", "B")
    assert lex.city_of == {"A": "Alpha", "B": "Zeta"}
    assert lex.city_members["Zeta"] == ("A", "B")
    assert lex.status_codes == ("open", "closed") and lex.groups == ("g1", "g2")
    assert lex.pipeline_questions == ("?",) and lex.feed_questions == ("؟",)


def test_unrelated_aliases_change_nothing(spark):
    rows = [("A", "ab"), ("B", "northgate")]
    more = rows + [(f"Other{i}", f"unrelated{i:05d}") for i in range(300)]
    texts = spark.createDataFrame([("r1", "at northgate o"), ("r2", "ab x")], "report_id string, sentence string")
    found = [match_checkpoint(texts, lx.lexicon_from_frames(*_frames(spark, r))).collect() for r in (rows, more)]
    assert found[0] == found[1] and {r.checkpoint for r in found[0]} == {"A", "B"}
