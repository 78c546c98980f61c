"""Document rows for the corpus tests, with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import pytest
from corpus_words import words


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: a long one, exact and near copies, empty, blank and null ones."""
    base = words(120, 1)
    near = base.replace(" ", " x ", 2)
    texts = [base, near, base, None, "", " \n ", "one", words(9000, 2), words(60, 3), "é🙂 ß " * 30]
    rows = [(i, t, "en", 5, "clash") for i, t in enumerate(texts)]
    rows += [rows[8], (None, words(30, 4), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, bucket string").repartition(3)
