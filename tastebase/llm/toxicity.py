"""Toxicity scores from a small recurrent network, trained and run in numpy.

A text is read in overlapping windows of 32 words.  Each word enters as its own
embedding and as the mean embedding of its character pairs, so that unknown
spellings count too.  Two gated recurrent layers read the window in opposite
directions, attention pools their states, and the highest score of all
windows, put on a logistic curve, is the document's score.

Labels belong to documents, not to windows.  Training therefore picks each
document's most suspicious window, at first by the words' log-odds, later by
the network itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebase.llm.base import chunks

SPAN, STRIDE = 32, 16            # words in a window, and between window starts
STATE, WORD_DIM, CHAR_DIM = 8, 8, 8
CHAR_PAIRS = 1024
VOCABULARY = 30_000
SAMPLE_ROWS = 800                # labelled documents per label
SAMPLE_CHARS = 20_000            # longer documents are not used for training
ROUNDS, STEPS, BATCH, RATE, DECAY = 4, 50, 128, 0.01, 1.0
_BLOCK = 4096

Parameters = dict[str, np.ndarray]

# Blanks every ASCII character but lower-case letters.
_LETTERS = bytes(c if c >= 128 or 97 <= c < 123 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case runs of letters."""
    return text.lower().encode("utf-8", "replace").translate(_LETTERS).split()


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[tuple[str, int]], float]:
    """At most ``rows`` labelled texts per label, picked by a hash of the id, and the share of toxic labels."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64(F.lit("toxicity sample"), "doc_id"), F.lit(1_000_003)) / 1_000_003.0
    share = F.when(F.col("toxic") == 1, 1.5 * rows / max(counts.get(1, 1), 1)).otherwise(1.5 * rows / max(counts.get(0, 1), 1))
    chosen = labels.withColumn("place", place).where(F.col("place") < share)
    # About three times ``rows`` ids at any size of the tables, so the texts need no shuffle.
    texts = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    picked = sorted((r["toxic"], r["place"], r["text"]) for r in texts.select("toxic", "place", "text").collect())
    sample = [(text, label) for want in (0, 1) for label, _, text in [p for p in picked if p[0] == want][:rows]]
    return sample, counts.get(1, 0) / max(sum(counts.values()), 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Windows:
    """The windows of some texts: distinct words, and for each window its text and words (-1 past the end)."""

    def __init__(self, texts: list[list[bytes]]):
        size = np.array([len(t) for t in texts], dtype=np.int64)
        words = np.empty(size.sum(), dtype=object)
        words[:] = [w for t in texts for w in t]
        codes, self.words = pd.factorize(words)
        per_text = np.where(size > 0, 1 + np.maximum(-(-(size - SPAN) // STRIDE), 0), 0)
        self.text = np.repeat(np.arange(len(texts)), per_text)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        place = (number * STRIDE)[:, None] + np.arange(SPAN)
        inside = place < size[self.text][:, None]
        first = (np.cumsum(size) - size)[self.text][:, None]
        self.codes = np.where(inside, codes[np.where(inside, first + place, 0)], -1) if len(codes) else np.zeros((0, SPAN), int)


class Network:
    """The classifier; ``p`` holds its parameters."""

    def __init__(self, vocabulary: dict[bytes, int], p: Parameters):
        self.vocabulary, self.p, self.curve = vocabulary, p, np.array([1.0, 0.0])

    def inputs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of distinct words: embedding row (0: unknown), character pairs, their word, and each word's number of pairs."""
        rows = np.array([self.vocabulary.get(w, 0) for w in words], dtype=np.int64)
        raw = np.frombuffer(b"".join(b"^" + w for w in words) + b"^", dtype=np.uint8).astype(np.int64)
        pairs = (raw[:-1] * 31 + raw[1:]) % CHAR_PAIRS
        size = np.array([len(w) + 1 for w in words], dtype=np.int64)
        return rows, pairs, np.repeat(np.arange(len(words)), size), size

    def embed(self, x: tuple) -> np.ndarray:
        """Vector of each distinct word, and zeros for places past the end."""
        rows, pairs, owner, size = x
        chars = np.stack([np.bincount(owner, self.p["chars"][pairs, d], len(rows)) for d in range(CHAR_DIM)], axis=1)
        vectors = np.concatenate([self.p["words"][rows], chars / np.maximum(size, 1)[:, None]], axis=1)
        return np.concatenate([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)

    def _read(self, gates: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step, and what the way back needs."""
        h, states, steps = np.zeros((gates.shape[1], STATE), dtype=np.float32), [], []
        for g in gates:
            s = h @ u
            zr = _sigmoid(g[:, :2 * STATE] + s[:, :2 * STATE])
            z, r, q = zr[:, :STATE], zr[:, STATE:], s[:, 2 * STATE:]
            c = np.tanh(g[:, 2 * STATE:] + r * q)
            steps.append((h, z, r, q, c))
            h = c + z * (h - c)
            states.append(h)
        return np.stack(states), steps

    def forward(self, vectors: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability of each window."""
        p, codes = self.p, codes.T
        states, steps = [], []
        for side, order in (("ahead", slice(None)), ("back", slice(None, None, -1))):
            gates = (vectors @ p[f"w_{side}"] + p[f"b_{side}"])[codes[order]]
            h, kept = self._read(gates, p[f"u_{side}"])
            states.append(h[order])
            steps.append(kept)
        h = np.concatenate(states, axis=2)
        energy = np.where(codes >= 0, h @ p["attention"], -1e9)
        weight = np.exp(energy - energy.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, h)
        return _sigmoid(pooled @ p["out"] + p["bias"]), (codes, h, steps, weight, pooled)

    def gradients(self, x: tuple, codes: np.ndarray, labels: np.ndarray) -> Parameters:
        """Gradients of the mean cross-entropy."""
        p, vectors = self.p, self.embed(x)
        found, (codes, h, steps, weight, pooled) = self.forward(vectors, codes)
        error = ((found - labels) / len(labels)).astype(np.float32)
        d_pooled = error[:, None] * p["out"]
        d_weight = np.einsum("tnh,nh->tn", h, d_pooled)
        d_energy = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_h = weight[..., None] * d_pooled + d_energy[..., None] * p["attention"]
        out = {"out": error @ pooled, "bias": error.sum(keepdims=True), "attention": np.einsum("tn,tnh->h", d_energy, h)}
        d_vectors = np.zeros_like(vectors)
        for k, (side, order) in enumerate((("ahead", slice(None)), ("back", slice(None, None, -1)))):
            u, d_u, carried = p[f"u_{side}"], 0, 0
            above, d_gates = d_h[order][..., k * STATE:(k + 1) * STATE], []
            for (h0, z, r, q, c), new in zip(reversed(steps[k]), above[::-1]):
                d = new + carried
                d_c = d * (1 - z) * (1 - c * c)
                d_z, d_r = d * (h0 - c) * z * (1 - z), d_c * q * r * (1 - r)
                d_s = np.concatenate([d_z, d_r, d_c * r], axis=1)
                d_u = d_u + h0.T @ d_s
                carried = d * z + d_s @ u.T
                d_gates.append(np.concatenate([d_z, d_r, d_c], axis=1))
            flat = np.stack(d_gates[::-1]).reshape(-1, 3 * STATE)
            per_word = np.zeros((len(vectors), 3 * STATE), dtype=np.float32)
            np.add.at(per_word, codes[order].ravel(), flat)
            out |= {f"u_{side}": d_u, f"b_{side}": flat.sum(axis=0), f"w_{side}": vectors.T @ per_word}
            d_vectors += per_word @ p[f"w_{side}"].T
        rows, pairs, owner, size = x
        out["words"], out["chars"] = np.zeros_like(p["words"]), np.zeros_like(p["chars"])
        np.add.at(out["words"], rows, d_vectors[:-1, :WORD_DIM])
        np.add.at(out["chars"], pairs, (d_vectors[:-1, WORD_DIM:] / size[:, None])[owner])
        return out

    def score_windows(self, windows: Windows) -> np.ndarray:
        if not len(windows.text):
            return np.zeros(0)
        vectors = self.embed(self.inputs(windows.words))
        return np.concatenate([self.forward(vectors, windows.codes[i:i + _BLOCK])[0]
                               for i in range(0, len(windows.codes), _BLOCK)])

    def score(self, texts: list[str]) -> np.ndarray:
        """Highest window score of each text; 0 for one without letters."""
        windows, out = Windows([words_of(t) for t in texts]), np.zeros(len(texts))
        np.maximum.at(out, windows.text, self.score_windows(windows))
        some = np.bincount(windows.text, minlength=len(texts)) > 0
        out[some] = _sigmoid(np.clip(self.curve[0] * _logit(out[some]) + self.curve[1], -30, 30))
        return out


def new_network(sample: list[tuple[list[bytes], int]], seed: int = 7) -> tuple[Network, np.ndarray]:
    """A network whose first word dimension is the word's log-odds of a toxic document, and these log-odds."""
    rng = np.random.default_rng(seed)
    seen = [Counter(w for words, label in sample if label == want for w in set(words)) for want in (0, 1)]
    total = [sum(label == want for _, label in sample) for want in (0, 1)]
    both = seen[0] + seen[1]
    known = sorted((w for w, n in both.items() if n >= 3), key=lambda w: (-both[w], w))[:VOCABULARY]
    def log_odds(w: bytes) -> float:
        # Four documents' worth of the overall share of toxic ones tempers rare words.
        toxic, clean = ((seen[k][w] + 4 * total[k] / sum(total)) / (total[k] + 4) for k in (1, 0))
        return float(np.log(max(toxic, 1e-6) / max(clean, 1e-6)))

    odds = np.array([0.0, *map(log_odds, known)])
    shapes = {"words": (len(known) + 1, WORD_DIM), "chars": (CHAR_PAIRS, CHAR_DIM), "attention": (2 * STATE,),
              "out": (2 * STATE,), "bias": (1,)}
    for side in ("ahead", "back"):
        shapes |= {f"w_{side}": (WORD_DIM + CHAR_DIM, 3 * STATE), f"u_{side}": (STATE, 3 * STATE), f"b_{side}": (3 * STATE,)}
    p = {name: (rng.normal(size=shape) * (0.05 if name in ("words", "chars") else 0.3)).astype(np.float32)
         for name, shape in shapes.items()}
    p["words"][:, 0] = np.clip(odds / 2, -1, 2)
    return Network({w: i + 1 for i, w in enumerate(known)}, p), odds


def train(sample: list[tuple[str, int]], toxic_share: float, seed: int = 7) -> Network:
    """Fit the network to labelled texts; with one label only, every score stays near that label.

    Half of the training windows are toxic.  ``calibrate`` turns the highest
    window score into one for documents, of which ``toxic_share`` are toxic.
    """
    split = [(words_of(text), label) for text, label in sample]
    split = [(words, label) for words, label in split if words]
    network, odds = new_network(split, seed)
    if not split:
        network.p["bias"][:] = -5
        return network
    rng, labels = np.random.default_rng(seed), np.array([label for _, label in split])
    windows = Windows([words for words, _ in split])
    x = network.inputs(windows.words)
    suspicion = np.append(np.maximum(odds[x[0]], 0), 0)[windows.codes].sum(axis=1)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    prior, step = {k: network.p[k].copy() for k in ("words", "chars")}, 0
    for _ in range(ROUNDS):
        order = np.lexsort([suspicion, windows.text])
        top = order[np.flatnonzero(np.append(np.diff(windows.text[order]), 1))]
        toxic, clean = top[labels[windows.text[top]] == 1], top[labels[windows.text[top]] == 0]
        rest = np.flatnonzero(labels[windows.text] == 0)
        pools = [pool for pool, _ in ((toxic, 2), (toxic, 2), (clean, 1), (rest, 1)) if len(pool)]
        for _ in range(STEPS):
            step += 1
            picked = np.concatenate([rng.choice(pool, BATCH // len(pools)) for pool in pools])
            used, codes = np.unique(np.append(windows.codes[picked].ravel(), -1), return_inverse=True)
            codes = codes[:-1].reshape(len(picked), SPAN) - 1      # -1 stays the place past the end
            part = network.inputs(windows.words[used[1:]])
            for name, g in network.gradients(part, codes, labels[windows.text[picked]]).items():
                mean, square = moment[name]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                if name in ("words", "chars"):
                    network.p[name] -= RATE * DECAY * (network.p[name] - prior[name])
                network.p[name] -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        suspicion = network.score_windows(windows)
    highest = np.zeros(len(split))
    np.maximum.at(highest, windows.text, suspicion)
    network.curve = calibrate(highest, labels, toxic_share)
    return network


def _logit(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, 1e-6, 1 - 1e-6)
    return np.log(x / (1 - x))


def calibrate(scores: np.ndarray, labels: np.ndarray, toxic_share: float) -> np.ndarray:
    """Slope and offset of a logistic curve over the scores' logits, weighted to the share of toxic documents."""
    share = min(max(toxic_share, 0.001), 0.999)
    weight = np.where(labels == 1, share / max(labels.mean(), 1e-6), (1 - share) / max(1 - labels.mean(), 1e-6))
    x, curve = np.stack([_logit(scores), np.ones(len(scores))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        found = _sigmoid(np.clip(x @ curve, -30, 30))
        slope = x.T @ (weight * (found - labels)) + (curve - [1, 0])
        curvature = (x.T * (weight * found * (1 - found))) @ x + np.eye(2)
        curve = curve - 0.5 * np.linalg.solve(curvature, slope)
    return curve


def toxicity_of(network: Network) -> Callable[[Column], Column]:
    """Column function: text to a score from 0 to 1; 0 for null and for texts without letters."""
    shared = SparkContext.getOrCreate().broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(part) for part in chunks(texts, 500_000)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score
