from datetime import datetime

import pytest

from waypulse.operators import extract

from lexicon_fixture import small_lexicon

CASES = [
    ("default direction", "مرجانة سالك", False, [(0, "مرجانة", "open", "both")]),
    ("alias", "نبعصافي مسكر طالع", False, [(0, "نبع صافي", "closed", "out")]),
    ("blank line takes no position", "مرجانة سالك\n\nياقوت ازمة داخل", False,
     [(0, "مرجانة", "open", "both"), (1, "ياقوت", "traffic", "in")]),
    ("symbol splits", "مرجانة سالك ✅ ياقوت مسكر", False,
     [(0, "مرجانة", "open", "both"), (1, "ياقوت", "closed", "both")]),
    ("question keeps its position", "مرجانة سالك? ياقوت مسكر", False, [(1, "ياقوت", "closed", "both")]),
    ("Arabic question mark passes", "مرجانة سالك؟", False, [(0, "مرجانة", "open", "both")]),
    ("reply stays whole", "كيف ياقوت? => مسكر", True, [(0, "ياقوت", "closed", "both")]),
    ("parent keyword wins", "ياقوت سالك? => مسكر", True, [(0, "ياقوت", "open", "both")]),
    ("in outranks out", "ياقوت حاجز داخل وخارج", False, [(0, "ياقوت", "manned", "in")]),
    ("longest alias", "تل الورد المشاغل سالك", False, [(0, "تل الورد المشاغل", "open", "both")]),
    ("Arabic comma, leftmost alias", "ياقوت مسكر، مرجانة سالك", False, [(0, "ياقوت", "open", "both")]),
    ("no status", "مرجانة", False, []),
    ("no checkpoint", "الشارع سالك", False, []),
    ("emoji beyond the BMP does not split", "مرجانة سالك \U0001F697 ياقوت مسكر", False,
     [(0, "مرجانة", "open", "both")]),
]


@pytest.fixture(scope="module")
def lex(spark):
    return small_lexicon(spark)


@pytest.mark.parametrize("name,text,reply,want", CASES, ids=[c[0] for c in CASES])
def test_extraction_cases(spark, lex, name, text, reply, want):
    msgs = spark.createDataFrame(
        [("g1", 7, datetime(2024, 1, 1, 8), text, False, reply)],
        "group_name string, message_id long, sent_time timestamp, text string, is_admin boolean, is_reply boolean")
    got = [(r.pos, r.checkpoint, r.status, r.direction)
           for r in extract.extract_reports(msgs, lex).orderBy("pos").collect()]
    assert got == want


def test_split_positions_and_ids(spark):
    # a symbol followed by a no-break space does not cut; followed by a space it does
    msgs = spark.createDataFrame(
        [("g1", 1, datetime(2024, 1, 1), "  a. \n\n b!c,d\te \u2705\u00a0x \u2705 y", False, False),
         ("g2", 1, datetime(2024, 1, 1), " whole. text ", False, True)],
        "group_name string, message_id long, sent_time timestamp, text string, is_admin boolean, is_reply boolean")
    rows = extract.split_sentences(msgs).orderBy("group_name", "pos").collect()
    assert [(r.report_id, r.sentence) for r in rows] == [
        ("g1-1-0", "a."), ("g1-1-1", "b!"), ("g1-1-2", "c,"), ("g1-1-3", "d\te \u2705\u00a0x \u2705"), ("g1-1-4", "y"),
        ("g2-1-0", " whole. text "),
    ]


def test_lookup_city_takes_first_city_once(spark):
    aliases = spark.createDataFrame([("A", "a"), ("A", "a"), ("B", "b"), ("C", "c")],
                                    "checkpoint string, alias string")
    cities = spark.createDataFrame([("Zed", "A", 1), ("Alpha", "A", 3), ("Mid", "B", 1)],
                                   "city string, checkpoint string, priority int")
    got = sorted(tuple(r) for r in extract.lookup_city(aliases, cities).collect())
    assert got == [("A", "Alpha"), ("B", "Mid"), ("C", None)]


def test_alias_regex_is_leftmost_then_longest(spark):
    import random
    from pyspark.sql import functions as F
    from waypulse.functions.text import longest_first_alternation
    rnd = random.Random(5)
    rows, expected = [], []
    for i in range(200):
        terms = sorted({"".join(rnd.choice("ab c.") for _ in range(rnd.randint(1, 4))) for _ in range(rnd.randint(1, 6))})
        text = "".join(rnd.choice("ab c.") for _ in range(rnd.randint(0, 14)))
        best = ""
        for start in range(len(text)):
            hits = [t for t in terms if text.startswith(t, start)]
            if hits:
                best = max(hits, key=len)
                break
        rows.append((i, text, longest_first_alternation(terms)))
        expected.append(best)
    df = spark.createDataFrame(rows, "i int, text string, pattern string")
    got = [r[0] for r in df.orderBy("i").select(F.expr("regexp_extract(text, pattern, 1)")).collect()]
    assert got == expected


def test_split_rule_on_random_texts(spark):
    import random
    import unicodedata
    from pyspark.sql import functions as F
    from waypulse.functions.text import split_sentences_expr

    def reference(text):
        # the rule, stated directly: cut after . ! ? , or a line feed, and after a
        # BMP symbol (category So) followed by Java white space or the end
        pieces, cur = [], ""
        for i, ch in enumerate(text):
            cur += ch
            nxt = text[i + 1] if i + 1 < len(text) else None
            symbol = unicodedata.category(ch) == "So" and ord(ch) <= 0xFFFF
            if ch in ".!?,\n" or (symbol and (nxt is None or nxt in " \t\n\x0b\f\r")):
                pieces.append(cur)
                cur = ""
        pieces.append(cur)
        out = [p.strip("".join(chr(c) for c in range(0x21))) for p in pieces]
        return [p for p in out if p]

    rnd = random.Random(11)
    alphabet = ["a", "b", " ", "\t", "\n", ".", ",", "!", "?", "،", "؟", " ", "✅",
                "\U0001F697", "ع", "ـ", "‏"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 18))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [list(r[0]) for r in df.orderBy("i").select(split_sentences_expr(F.col("t"))).collect()]
    assert got == [reference(t) for t in texts]
