"""Toxicity scores for whole texts, learned from the labelled part of a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.llm.gru import Network

HOLDOUT_FOLDS = 5
TRAINING_ROWS_PER_CLASS = 1000
TRAINING_CHARS = 20_000


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_FOLDS == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS,
                   max_chars: int = TRAINING_CHARS) -> Network | None:
    """Fit the network on a bounded sample of ``labels (doc_id, toxic)``.

    At most ``rows_per_class`` documents of either label are learned from, picked
    by a hash of their ids, and of these the texts of up to ``max_chars``
    characters; the sample is therefore small enough for one machine. Rows with
    a null id, label or text are left out. None when a class has no example.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = (usable.where("toxic = 1").orderBy(*order).limit(rows_per_class)
              .union(usable.where("toxic = 0").orderBy(*order).limit(rows_per_class)))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).collect())
    rows.sort(key=lambda r: r.doc_id)
    targets = np.array([r.toxic for r in rows], dtype=np.float32)
    if len(set(targets)) < 2:
        return None
    return Network().fit([r.text for r in rows], targets)


def toxicity_score(model: Network | None, text: Column) -> Column:
    """Probability that a text is toxic: its highest over all overlapping word windows.

    Null, empty and wordless texts score 0, and so does every text without a model.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))
    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    model = train_toxicity(docs, labels)
    return (docs.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Repeated rows share one verdict.
    """
    return docs.where(toxicity_score(train_toxicity(docs, labels), F.col("text")) < threshold)
