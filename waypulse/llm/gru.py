"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are word windows. Every distinct word is described by a word embedding
and by the embeddings of its character n-grams, so an inflected form is close
to its stem. A text's logit is the highest logit of its overlapping windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from waypulse.llm.hashing import chunks, mix, polynomial_sums, span_hashes

WINDOW, STRIDE = 48, 32
BUCKETS = 1 << 15
GRAMS = (3, 5)
WORD_DIM, CHAR_DIM, HIDDEN = 8, 8, 8
BLOCK = 2048


@dataclass
class Windows:
    """Word windows of some texts over a table of their distinct words."""

    word_ids: np.ndarray        # embedding row of each distinct word
    gram_ids: np.ndarray        # n-gram rows of all distinct words, one after the other
    gram_bounds: np.ndarray     # where each distinct word's n-grams begin
    index: np.ndarray           # (windows, WINDOW) distinct words, -1 after the end
    text_of: np.ndarray         # the text of each window


def _letters() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    for low, high in ((48, 58), (97, 123), (128, 256)):
        table[low:high] = np.arange(low, high)
    return table


_LETTERS = _letters()


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram rows per word; word edges count as a character."""
    counts = [np.maximum(ends - starts + 3 - n, 0) for n in GRAMS]
    totals = np.sum(counts, axis=0)
    bounds = np.concatenate(([0], np.cumsum(totals)))
    ids = np.empty(bounds[-1], dtype=np.int64)
    written = bounds[:-1].copy()
    for n, count in zip(GRAMS, counts):
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(starts - 1, count) + step
        value = np.full(len(at), n, dtype=np.uint64)
        for j in range(n):
            value = value * np.uint64(257) + data[at + j]
        ids[np.repeat(written, count) + step] = mix(value) % np.uint64(BUCKETS)
        written += count
    return ids, bounds


def windows_of(texts: list[str | None]) -> Windows:
    """Cut whole texts into overlapping windows; texts without words have none."""
    encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = _LETTERS[np.frombuffer(b" " + b" ".join(encoded) + b"      ", dtype=np.uint8)]
    text_ends = np.cumsum([len(t) + 1 for t in encoded]) + 1
    edges = np.flatnonzero(np.diff((data > 0).astype(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = span_hashes(polynomial_sums(data), starts, ends)
    _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    gram_ids, gram_bounds = _grams(data, starts[first], ends[first])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    words = np.diff(bounds)
    count = np.where(words > 0, np.maximum(-(-(words - WINDOW) // STRIDE), 0) + 1, 0)
    text_of = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(count) - count, count)
    at = (bounds[text_of] + place * STRIDE)[:, None] + np.arange(WINDOW)
    inside = at < bounds[text_of + 1][:, None]
    index = np.where(inside, inverse[np.where(inside, at, 0)], -1) if len(at) else at
    return Windows((mix(hashes[first]) % np.uint64(BUCKETS)).astype(np.int64), gram_ids, gram_bounds,
                   index.astype(np.int32), text_of)


#: Gate inputs of the places after a text's end: the update gate is shut, so the state stays.
_HOLD = np.repeat(np.array([0, 1000, 0], dtype=np.float32), HIDDEN)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Network:
    """Parameters, scoring and training of the classifier."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        inputs = WORD_DIM + CHAR_DIM
        self.p = {"words": np.zeros((BUCKETS, WORD_DIM)), "grams": np.zeros((BUCKETS, CHAR_DIM)),
                  "attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.5, 2 * HIDDEN), "bias": np.zeros(1)}
        for side in "fb":
            self.p |= {f"in_{side}": rng.normal(0, inputs**-0.5, (inputs, 3 * HIDDEN)),
                       f"state_{side}": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
                       f"shift_{side}": np.zeros(3 * HIDDEN)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _inputs(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """A vector per distinct word, and the weight of each of its n-grams."""
        counts = np.diff(w.gram_bounds)
        scale = (1 / np.sqrt(np.maximum(counts, 1))).astype(np.float32)
        x = np.empty((len(w.word_ids), WORD_DIM + CHAR_DIM), dtype=np.float32)
        x[:, :WORD_DIM] = self.p["words"][w.word_ids]
        x[:, WORD_DIM:] = np.add.reduceat(self.p["grams"][w.gram_ids], w.gram_bounds[:-1]) * scale[:, None]
        return x, scale

    def _run(self, side: str, projected: np.ndarray, index: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States of one direction after every word; steps for the way back if asked for."""
        n, h = len(index), HIDDEN
        state, states, steps = np.zeros((n, h), np.float32), np.zeros((WINDOW, n, h), np.float32), []
        u = self.p[f"state_{side}"]
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            x, s = projected[index[:, t]], state @ u
            gates = _sigmoid(x[:, :2 * h] + s[:, :2 * h])
            r, z = gates[:, :h], gates[:, h:]
            c = np.tanh(x[:, 2 * h:] + r * s[:, 2 * h:])
            if keep:
                steps.append((t, state, r, z, c, s[:, 2 * h:]))
            state = states[t] = z * state + (1 - z) * c
        return states, steps

    def _forward(self, index: np.ndarray, projected: dict, keep: bool = False):
        runs = {side: self._run(side, projected[side], index, keep) for side in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        weights = np.where(index.T >= 0, both @ self.p["attend"], -np.inf)
        weights = np.exp(weights - weights.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weights, both)
        return pooled @ self.p["out"] + self.p["bias"][0], (runs, both, weights, pooled)

    def _logits(self, w: Windows, x: np.ndarray) -> tuple[np.ndarray, dict]:
        projected = {s: np.vstack([x @ self.p[f"in_{s}"] + self.p[f"shift_{s}"], _HOLD]) for s in "fb"}
        parts = [self._forward(w.index[i:i + BLOCK], projected)[0] for i in range(0, len(w.index), BLOCK)]
        return np.concatenate(parts), projected

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each whole text; 0 for texts without words."""
        out = np.zeros(len(texts))
        for begin, end in chunks(texts, 1 << 20):
            w = windows_of(texts[begin:end])
            if len(w.index):
                best = np.full(end - begin, -np.inf)
                np.maximum.at(best, w.text_of, self._logits(w, self._inputs(w)[0])[0])
                out[begin:end] = _sigmoid(best) * np.isfinite(best)
        return out

    def _gradients(self, w: Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss through each text's highest window."""
        p, h = self.p, HIDDEN
        x, scale = self._inputs(w)
        logits, projected = self._logits(w, x)
        order = np.lexsort((logits, w.text_of))
        top = order[np.flatnonzero(np.diff(w.text_of[order], append=-1))]
        index = w.index[top]
        logit, (runs, both, weights, pooled) = self._forward(index, projected, keep=True)
        error = ((_sigmoid(logit) - labels[w.text_of[top]]) / len(top)).astype(np.float32)
        g = {"bias": error.sum(keepdims=True), "out": pooled.T @ error}
        d_pooled = error[:, None] * p["out"]
        d_weights = np.einsum("nh,tnh->tn", d_pooled, both)
        d_energy = weights * (d_weights - (weights * d_weights).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_energy, both)
        d_both = weights[:, :, None] * d_pooled + d_energy[:, :, None] * p["attend"]
        d_x = np.zeros_like(x)
        for k, side in enumerate("fb"):
            u, d_state = p[f"state_{side}"], np.zeros((len(index), h), np.float32)
            d_u, d_projected = np.zeros_like(u), np.zeros_like(projected[side])
            for t, before, r, z, c, s_c in reversed(runs[side][1]):
                d_new = d_state + d_both[t, :, k * h:(k + 1) * h]
                d_c = d_new * (1 - z) * (1 - c * c)
                d_z = d_new * (before - c) * z * (1 - z)
                d_r = d_c * s_c * r * (1 - r)
                d_s = np.concatenate([d_r, d_z, d_c * r], axis=1)
                np.add.at(d_projected, index[:, t], np.concatenate([d_r, d_z, d_c], axis=1))
                d_u += before.T @ d_s
                d_state = d_new * z + d_s @ u.T
            d_projected = d_projected[:-1]
            g |= {f"state_{side}": d_u, f"shift_{side}": d_projected.sum(axis=0), f"in_{side}": x.T @ d_projected}
            d_x += d_projected @ p[f"in_{side}"].T
        g["words"], g["grams"] = np.zeros_like(p["words"]), np.zeros_like(p["grams"])
        used = np.flatnonzero(np.abs(d_x).sum(axis=1))
        np.add.at(g["words"], w.word_ids[used], d_x[used, :WORD_DIM])
        counts = np.diff(w.gram_bounds)
        rows = np.repeat(np.isin(np.arange(len(x)), used), counts)
        np.add.at(g["grams"], w.gram_ids[rows],
                  np.repeat(d_x[used, WORD_DIM:] * scale[used, None], counts[used], axis=0))
        return g

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = 250, batch: int = 48,
            rate: float = 0.01, seed: int = 0) -> Network:
        """About ``steps`` steps of Adam over shuffled batches of whole texts."""
        rng, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        batches = [rows for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch))]
        prepared = [(windows_of([texts[i] for i in rows]), labels[rows]) for rows in batches]
        for _ in range(-(-steps // len(prepared))):
            for k in rng.permutation(len(prepared)):
                w, y = prepared[k]
                if not len(w.index):
                    continue
                step += 1
                for name, grad in self._gradients(w, y).items():
                    first[name] += 0.1 * (grad - first[name])
                    second[name] += 0.01 * (grad * grad - second[name])
                    self.p[name] -= (rate * (first[name] / (1 - 0.9**step))
                                     / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self
