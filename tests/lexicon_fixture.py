"""A small hand-written lexicon used by the unit tests (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from waypulse.lexicon import Lexicon, lexicon_from_frames

CHECKPOINTS = [
    ("مرجانة", "الشمالية", ["مرجانة"]),
    ("نبع صافي", "الشمالية", ["نبعصافي", "نبع صافي"]),
    ("قمرية", "الشمالية", ["قمريه"]),
    ("RVX", "الوسطى", ["rvx"]),
    ("سنبلة", "الوسطى", ["سنبلة"]),
    ("ياقوت", "الغربية", ["ياقوت"]),
    ("تل الورد المشاغل", "الغربية", ["تل الورد المشاغل"]),
    ("تل الورد", "الغربية", ["تل الورد"]),
]
KEYWORDS = [
    ("status", "open", ["سالك"], 1), ("status", "closed", ["مسكر"], 2),
    ("status", "traffic", ["ازمة"], 3), ("status", "manned", ["حاجز"], 4),
    ("direction", "in", ["داخل"], 1), ("direction", "out", ["طالع", "خارج"], 2),
    ("direction", "both", ["الاتجاهين"], 3),
    ("question", "pipeline", ["?", "كيف"], 1), ("question", "feed", ["?", "؟", "كيف"], 1),
    ("group", "g1", ["g1"], 1), ("group", "g2", ["g2"], 2),
    ("group", "g3", ["g3"], 3), ("group", "g4", ["g4"], 4),
]


def frames(spark: SparkSession):
    aliases = spark.createDataFrame(
        [(cp, a) for cp, _, al in CHECKPOINTS for a in al], "checkpoint string, alias string")
    prio: dict[str, int] = {}
    city_rows = []
    for cp, city, _ in CHECKPOINTS:
        prio[city] = prio.get(city, 0) + 1
        city_rows.append((city, cp, prio[city]))
    cities = spark.createDataFrame(city_rows, "city string, checkpoint string, priority int")
    kw = spark.createDataFrame(
        [(k, c, w, p) for k, c, ws, p in KEYWORDS for w in ws],
        "kind string, code string, keyword string, priority int")
    return aliases, cities, kw


def small_lexicon(spark: SparkSession) -> Lexicon:
    return lexicon_from_frames(*frames(spark))
