"""Text-matching column expressions built from lexicon terms.

All matching is case-sensitive substring search without normalisation or
word boundaries, as the chat lexicon is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence boundaries: cut after '.', '!', '?', ',' or a line feed, and after
# a symbol character (Unicode category So) that is followed by white space
# or the end of the text. Zero-width, so the marks stay with their sentence.
SENTENCE_BREAK = r"(?<=[.!?,\n])|(?<=\p{So})(?=\s|$)"

# Characters U+0000 to U+0020 at either end of a piece are trimmed
# (no-break spaces and other Unicode spaces stay).
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

_REGEX_META = set("\\.[]{}()*+?^$|&-~#")


def escape_regex(term: str) -> str:
    """Escape a literal term for a Java regular expression."""
    return "".join("\\" + ch if ch in _REGEX_META else ch for ch in term)


def longest_first_alternation(terms: Iterable[str]) -> str:
    """One capture group matching any term; at a given start the longest wins.

    The terms are laid out as a trie: at every node the next character picks
    at most one branch, and a term ending inside a longer one becomes a
    greedy optional group, so the engine first tries to extend the match and
    falls back to the shorter term. The leftmost match is therefore the
    longest term starting there, and the cost per text position grows with
    term length rather than with the number of terms.
    """
    root: dict = {}
    for term in {t for t in terms if t}:
        node = root
        for ch in term:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        branches = [escape_regex(ch) + emit(child) for ch, child in sorted(node.items()) if ch]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return f"(?:{body})?" if "" in node else body

    return "(" + emit(root) + ")"


def contains_any(col: Column, terms: Sequence[str]) -> Column:
    """True when any term occurs in ``col`` (null when ``col`` is null)."""
    terms = [t for t in terms if t]
    if not terms:
        return F.lit(False)
    cond = col.contains(terms[0])
    for t in terms[1:]:
        cond = cond | col.contains(t)
    return cond


def first_code_containing(col: Column, coded_terms, default=None) -> Column:
    """The first code, in the given order, with a term occurring in ``col``."""
    expr = None
    for code, terms in coded_terms:
        cond = contains_any(col, terms)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def trim_edges(col: Column) -> Column:
    return F.regexp_replace(col, EDGE_CONTROL, "")


def split_sentences_expr(text: Column) -> Column:
    """Non-empty trimmed sentence pieces of ``text``, in text order."""
    pieces = F.split(text, SENTENCE_BREAK, -1)
    trimmed = F.transform(pieces, trim_edges)
    return F.filter(trimmed, lambda s: F.length(s) > 0)
