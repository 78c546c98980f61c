"""Finds known licence texts by the digests of their canonical form."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

KNOWN_TEXTS = Path(__file__).with_name("license_texts")
#: Spellings that licence comparison treats as equal, each written as the second.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "analogue": "analog", "analyse": "analyze", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled", "capitalisations": "capitalizations",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center", "emphasised": "emphasized",
    "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "maximise": "maximize", "modelled": "modeled", "modelling": "modeling", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful", "https": "http",
}
#: The same for pairs of words, which may stand on two lines.
_PAIRS = ((re.compile(r"\bcopyright([\W_]+)holder(s?)\b"), r"copyright\1owner\2"),
          (re.compile(r"\bnon([\W_]+)commercial\b"), r"noncommercial\1"))
_COPYRIGHT = re.compile(r"^[ \t\r*#/;-]*(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©|<year>|\[year\])[^\n]*$", re.M)
_RESERVED = re.compile(r"^[ \t\r*#/;-]*all rights reserved\.?[ \t\r]*$", re.M)
_WORD = re.compile(r"[^\W_]+")
_EMPTY_LINE = re.compile(r"\n[ \t\r]*\n\s*")


def canonical_lines(text: str) -> list[list[str]]:
    """The words of each line without copyright lines, case and punctuation, in one spelling."""
    text = _RESERVED.sub("", _COPYRIGHT.sub("", text.lower()))
    for pair, common in _PAIRS:
        text = pair.sub(common, text)
    return [[EQUIVALENT.get(word, word) for word in _WORD.findall(line)] for line in text.split("\n")]


def known_digest(words: list[str]) -> str:
    """SHA-256 of canonical words joined by one space."""
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def canonical_words(text: str) -> list[str]:
    return [word for line in canonical_lines(text) for word in line]


class TextRuns:
    """Hashes the runs of whole lines that may be a known text.

    A run is hashed if it starts with the first word of a known text and has as
    many words; whether it is one is for the digest to tell.
    """

    def __init__(self, forms: list[list[str]]) -> None:
        lengths = defaultdict(set)
        for form in forms:
            lengths[form[0]].add(len(form))
        self.lengths = {word: sorted(found) for word, found in lengths.items()}
        # a text can only be held where its longest word is, in some spelling
        longest = {max(form, key=lambda word: (len(word), word)) for form in forms}
        others = {"holder": "owner", "holders": "owners", "commercial": "noncommercial"} | EQUIVALENT
        self.telling = sorted(longest | {spelling for spelling, common in others.items() if common in longest})

    def digests(self, text: str) -> Iterator[tuple[int, int, str, int, str]]:
        """``first word, word after the last, scope, place, digest`` of each run."""
        lowered = text.lower()
        if not any(word in lowered for word in self.telling):
            return
        words, lines, starts = [], [], []
        for number, line in enumerate(canonical_lines(text)):
            if line:
                lines.append(number)
                starts.append(len(words))
                words += line
        line_at = {start: i for i, start in enumerate([*starts, len(words)])}
        at = None
        for i, start in enumerate(starts):
            for length in self.lengths.get(words[start], ()):
                after = line_at.get(start + length)
                if after is None:
                    continue
                if at is None:
                    paragraphs = _paragraph_numbers(text)
                    at = [paragraphs[n] for n in lines]
                if i == 0 and after == len(lines):
                    scope, place = "document", 0
                elif (i == 0 or at[i - 1] != at[i]) and (after == len(lines) or at[after - 1] != at[after]):
                    scope, place = "paragraph", at[i]
                else:
                    scope, place = "line", lines[i]
                yield start, start + length, scope, place, known_digest(words[start:start + length])


def _paragraph_numbers(text: str) -> list[int]:
    """For each line the number of the paragraph that it lies in."""
    numbers = []
    at = 0
    for paragraph, gap in enumerate([*_EMPTY_LINE.finditer(text), None]):
        end = gap.end() if gap else len(text) + 1
        numbers += [paragraph] * (text.count("\n", at, end) + (gap is None))
        at = end
    return numbers


def known_licenses(spark: SparkSession, folder: Path = KNOWN_TEXTS) -> DataFrame:
    """``license_id, text`` of the texts kept with the library, one file per text.

    A file is named for its SPDX identifier, with a suffix after ``@`` for a further text.
    """
    rows = [(p.stem.split("@")[0], p.read_text(encoding="utf-8")) for p in sorted(folder.glob("*.txt"))]
    return spark.createDataFrame(rows, "license_id string, text string")


def license_digests(licenses: DataFrame) -> tuple[DataFrame, TextRuns]:
    """``digest, license_id`` of a reference list of licences, and what to hash in other texts to find them.

    The list is kept by hand and held in memory. Texts without words are left out.
    """
    texts = licenses.where("license_id IS NOT NULL AND text IS NOT NULL").select("license_id", "text").collect()
    forms = [(license_id, words) for license_id, text in texts if (words := canonical_words(text))]
    known = sorted({(known_digest(words), license_id) for license_id, words in forms})
    return licenses.sparkSession.createDataFrame(known, "digest string, license_id string"), TextRuns([words for _, words in forms])


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row per known text that a document is, or holds as a run of whole lines.

    The digests of such runs are joined with those of the known texts. Returns
    ``doc_id, scope, place, license_id, digest``; ``scope`` is ``document``,
    ``paragraph`` (one or more, between empty lines) or ``line`` (one or more),
    ``place`` the number of the first from 0. Comment marks and line breaks do
    not matter. A known text inside a longer one is not reported again. Null and
    empty texts match nothing; repeated document rows give repeated rows, and
    known texts with equal canonical forms are reported once per licence.
    """
    known, runs = license_digests(licenses)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *run) for i, text in enumerate(batch.column("text").to_pylist()) if text for run in runs.digests(text)]
            at, first, after, scope, place, digest = zip(*found) if found else [()] * 6
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("row").take(rows), pa.array(first, pa.int64()), pa.array(after, pa.int64()),
                 pa.array(scope, pa.string()), pa.array(place, pa.int32()), pa.array(digest, pa.string())],
                names=["doc_id", "row", "first", "after", "scope", "place", "digest"])

    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType)])
    for name, kind in (("row", "long"), ("first", "long"), ("after", "long"), ("scope", "string"), ("place", "integer"), ("digest", "string")):
        schema = schema.add(name, kind)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(hashed, schema).join(known, "digest")
    # wider texts come first, so a text inside another ends no later than one before it
    wider = Window.partitionBy("row").orderBy("first", F.desc("after"))
    extent = F.struct("after", -F.col("first"))
    widest = F.max(extent).over(wider.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (found.withColumn("widest", widest).where(F.col("widest") == extent)
            .select("doc_id", "scope", "place", "license_id", "digest"))
