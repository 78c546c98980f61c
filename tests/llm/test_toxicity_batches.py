"""A text's toxicity score follows from the text alone."""

from __future__ import annotations

import subprocess
import sys

import numpy as np

from corpus_words import words
from waypulse.llm.gru import Network, windows_of

PRINT_WORDS = "from waypulse.llm.gru import windows_of; print(windows_of(['ein unwahrscheinlichlangeswort']).word_ids.tolist())"


def test_scores_do_not_depend_on_the_batch():
    texts = [words(n, n) + " unwahrscheinlichlangeswort" * (n % 2) for n in range(1, 120)]
    network = Network().fit(texts, np.array([n % 2 for n in range(1, 120)], dtype=np.float32), steps=20)
    alone = np.array([network.scores([t])[0] for t in texts])
    assert np.abs(network.scores(texts) - alone).max() < 1e-5
    assert np.abs(network.scores(texts[::-1])[::-1] - alone).max() < 1e-5


def test_words_keep_their_place_in_every_process():
    here = str(windows_of(["ein unwahrscheinlichlangeswort"]).word_ids.tolist())
    for seed in ("1", "2"):
        run = subprocess.run([sys.executable, "-c", PRINT_WORDS], capture_output=True, text=True, check=True,
                             env={"PYTHONHASHSEED": seed, "PYTHONPATH": ":".join(sys.path)})
        assert run.stdout.strip() == here
