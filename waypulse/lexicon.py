"""The caller-supplied lexicon: checkpoint aliases, city membership, keywords.

The lexicon is a dimension of a few hundred terms. It is read once per job
and compiled into literal column expressions, so
matching runs inside whole-stage code generation on the executors instead
of a join per term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.sources.tables import read_table

DEFAULT_DIRECTION = "both"

@dataclass(frozen=True)
class Lexicon:
    # alias -> canonical checkpoint (an alias of two checkpoints maps to the
    # code-point-first name)
    alias_to_checkpoint: dict[str, str]
    # distinct checkpoints declared by the alias table, code-point order
    checkpoints: tuple[str, ...]
    # all terms (canonical name and aliases) of each checkpoint
    terms_of: dict[str, tuple[str, ...]]
    # checkpoint -> its single city (code-point-first when listed twice)
    city_of: dict[str, str]
    # city -> checkpoints in declared priority order
    city_members: dict[str, tuple[str, ...]]
    # (code, keywords) pairs in priority order, per kind
    status: tuple[tuple[str, tuple[str, ...]], ...]
    direction: tuple[tuple[str, tuple[str, ...]], ...]
    pipeline_questions: tuple[str, ...]
    feed_questions: tuple[str, ...]
    groups: tuple[str, ...]
    default_direction: str = DEFAULT_DIRECTION

    @property
    def cities(self) -> tuple[str, ...]:
        return tuple(sorted(self.city_members))

    @property
    def status_codes(self) -> tuple[str, ...]:
        return tuple(code for code, _ in self.status)

    @property
    def direction_codes(self) -> tuple[str, ...]:
        return tuple(code for code, _ in self.direction)


def _ordered_codes(rows, kind: str) -> tuple[tuple[str, tuple[str, ...]], ...]:
    by_code: dict[str, tuple[int, list[str]]] = {}
    for r in rows:
        if r["kind"] != kind:
            continue
        prio, words = by_code.get(r["code"], (r["priority"], []))
        if r["keyword"] and r["keyword"] not in words:
            words.append(r["keyword"])
        by_code[r["code"]] = (min(prio, r["priority"]), words)
    ordered = sorted(by_code.items(), key=lambda kv: (kv[1][0], kv[0]))
    return tuple((code, tuple(words)) for code, (_, words) in ordered)


def lexicon_from_frames(aliases: DataFrame, cities: DataFrame, keywords: DataFrame) -> Lexicon:
    """Compile a lexicon from its three tables (any repeated rows collapse).

    The tables are a hand-kept dictionary of fixed size, so all of it is read.
    """
    alias_rows = aliases.select("checkpoint", "alias").distinct().collect()
    city_rows = cities.select("city", "checkpoint", "priority").distinct().collect()
    kw_rows = keywords.select("kind", "code", "keyword", "priority").distinct().collect()

    alias_to_checkpoint: dict[str, str] = {}
    terms: dict[str, set[str]] = {}
    for r in alias_rows:
        cp, alias = r["checkpoint"], r["alias"]
        terms.setdefault(cp, {cp})
        if not alias:
            continue
        terms[cp].add(alias)
        if alias not in alias_to_checkpoint or cp < alias_to_checkpoint[alias]:
            alias_to_checkpoint[alias] = cp

    city_of: dict[str, str] = {}
    members: dict[str, list[tuple[int, str]]] = {}
    for r in city_rows:
        city, cp = r["city"], r["checkpoint"]
        if cp not in city_of or city < city_of[cp]:
            city_of[cp] = city
        members.setdefault(city, []).append((r["priority"], cp))
    city_members = {
        city: tuple(dict.fromkeys(cp for _, cp in sorted(pairs)))
        for city, pairs in members.items()
    }
    for cps in city_members.values():
        for cp in cps:
            terms.setdefault(cp, {cp})

    questions = {code: words for code, words in _ordered_codes(kw_rows, "question")}
    groups = tuple(code for code, _ in _ordered_codes(kw_rows, "group"))
    declared = sorted({r["checkpoint"] for r in alias_rows})
    return Lexicon(
        alias_to_checkpoint=alias_to_checkpoint,
        checkpoints=tuple(declared),
        terms_of={cp: tuple(sorted(t)) for cp, t in terms.items()},
        city_of={cp: city for cp, city in city_of.items() if cp in set(declared)},
        city_members=city_members,
        status=_ordered_codes(kw_rows, "status"),
        direction=_ordered_codes(kw_rows, "direction"),
        pipeline_questions=questions.get("pipeline", ()),
        feed_questions=questions.get("feed", ()),
        groups=groups,
    )


def load_lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    """Read the lexicon tables stored below ``base_dir``."""
    return lexicon_from_frames(*[read_table(spark, base_dir, name)
                                 for name in ("checkpoint_aliases", "city_checkpoints", "keywords")])


def city_lookup_frame(spark: SparkSession, lex: Lexicon) -> DataFrame:
    """One row per declared checkpoint with its single city (or null)."""
    rows = [(cp, lex.city_of.get(cp)) for cp in lex.checkpoints]
    return spark.createDataFrame(rows, "checkpoint string, city string")


def city_map_expr(lex: Lexicon):
    """Literal map checkpoint -> city, for in-expression lookups."""
    if not lex.city_of:
        return F.create_map().cast("map<string,string>")
    items = []
    for cp, city in sorted(lex.city_of.items()):
        items += [F.lit(cp), F.lit(city)]
    return F.create_map(*items)
