"""A convolutional text classifier for toxic documents, trained in numpy.

A word is embedded as the sum of hashed vectors for the word and its first bytes, so inflected forms of one stem
share what is learned. Filters over one, two and three neighbouring words are pooled by their maximum over the
whole text, and a logistic layer scores the pooled values. The first embedding dimension starts from how much more
often a feature occurs in toxic texts, which lets a few hundred labelled texts suffice.

The score depends on the text alone. Decisions use a threshold per language, chosen on texts kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from plumeline.llm.words import Words, text_words

BUCKETS, DIM, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 8
PREFIX_BYTES = (4, 5)
#: Texts scored at a time, in words.
CHUNK_WORDS = 60_000


def _features(w: Words) -> np.ndarray:
    """Hash buckets of each word and of its prefixes; bucket 0 is kept for padding."""
    ends = [w.end] + [np.minimum(w.start + k, w.end) for k in PREFIX_BYTES]
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.stack([((w.span_hashes(w.start, e) * (salt + np.uint64(2 * i))) >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1) + 1 for i, e in enumerate(ends)], axis=1).astype(np.int32)


def _padded(features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features with padding after each text so that no filter reaches the next, and each text's first row."""
    pad = max(WIDTHS)
    first = np.cumsum(counts + pad) - (counts + pad)
    out = np.zeros((int((counts + pad).sum()), features.shape[1]), dtype=np.int32)
    out[np.arange(len(features)) + np.repeat(first - (np.cumsum(counts) - counts), counts)] = features
    return out, first


@dataclass
class TextClassifier:
    """Weights, the calibration of the score, and decision thresholds by language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.3
    by_language: dict[str, float] = field(default_factory=dict)

    def responses(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.embedding[features[:, 0]]
        for k in range(1, features.shape[1]):
            x = x + self.embedding[features[:, k]]
        out = []
        for width, f in zip(WIDTHS, self.filters):
            h = x @ f[0]
            for j in range(1, width):
                h[:-j] += x[j:] @ f[j]
            out.append(h)
        return x, np.concatenate(out, axis=1)

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        padded, first = _padded(features, counts)
        pooled = np.maximum(np.maximum.reduceat(self.responses(padded)[1], first, axis=0), 0)
        return pooled @ self.output + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -30, 30)))


def _initial(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> TextClassifier:
    seen = np.zeros((2, BUCKETS))
    for t, y in zip(texts, labels):
        seen[y, np.unique(t)] += 1
    n = np.bincount(labels, minlength=2)
    odds = np.log((seen[1] + 0.5) / (n[1] + 1)) - np.log((seen[0] + 0.5 * (n[0] + 1) / (n[1] + 1)) / (n[0] + 1))
    embedding = rng.normal(0, 0.05, (BUCKETS, DIM)).astype(np.float32)
    embedding[:, 0] = np.clip(odds, -4, 6) * np.minimum(1, seen.sum(axis=0) / 4) / 4
    embedding[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] += 0.5 / len(f)
    return TextClassifier(embedding, filters, np.full(FILTERS * len(WIDTHS), 0.1, dtype=np.float32), -1.0)


def _train(model: TextClassifier, texts: list[np.ndarray], labels: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Adagrad on the logistic loss; only the windows that win the pooling get a gradient."""
    memory = {"e": np.full(BUCKETS, 1e-2, np.float32), "f": [np.full_like(f, 1e-2) for f in model.filters], "o": np.full_like(model.output, 1e-2)}
    rate, batch = 0.05, 32
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            counts = np.array([len(texts[i]) for i in pick])
            features, first = _padded(np.concatenate([texts[i] for i in pick]), counts)
            x, h = model.responses(features)
            best = np.stack([a + h[a:b].argmax(axis=0) for a, b in zip(first, np.r_[first[1:], len(h)])])
            pooled = np.maximum(np.take_along_axis(h, best, axis=0), 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30)))
            error = ((p - labels[pick]) / len(pick)).astype(np.float32)
            back = error[:, None] * model.output * (pooled > 0)
            grad = pooled.T @ error + 1e-4 * model.output
            memory["o"] += grad**2
            model.output -= rate * grad / np.sqrt(memory["o"])
            model.bias -= rate * float(error.sum())
            rows, steps = [], []
            for k, width in enumerate(WIDTHS):
                g, b = back[:, k * FILTERS : (k + 1) * FILTERS], best[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(width):
                    to = np.minimum(b + j, len(x) - 1)
                    rows.append(to.ravel())
                    steps.append((g[:, :, None] * model.filters[k][j].T[None]).reshape(-1, DIM))
                    grad = np.einsum("nf,nfd->df", g, x[to])
                    memory["f"][k][j] += grad**2
                    model.filters[k][j] -= rate * grad / np.sqrt(memory["f"][k][j])
            rows, steps = np.concatenate(rows), np.concatenate(steps)
            used, at_used = np.unique(features[rows].ravel(), return_inverse=True)
            total = np.zeros((len(used), DIM), dtype=np.float32)
            np.add.at(total, at_used, np.repeat(steps, features.shape[1], axis=0))
            total[used == 0] = 0
            memory["e"][used] += (total**2).mean(axis=1)
            model.embedding[used] -= rate * total / np.sqrt(memory["e"][used])[:, None]


def _calibrate(model: TextClassifier, logits: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> None:
    """Fit the score's scale, then the threshold with the best F1 for each language with enough toxic texts."""
    a, b = 1.0, 0.0
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        x = np.stack([logits, np.ones_like(logits)])
        step = np.linalg.solve((x * w) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * np.array([a - 1, b]))
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -2, 2)
    model.scale = (max(float(a), 0.05), float(b))
    scores = model.probabilities(logits)

    def best(mine: np.ndarray) -> float:
        cuts = np.linspace(0.1, 0.9, 33)
        hit = np.array([2 * (labels[mine] & (scores[mine] >= c)).sum() / max(1, labels[mine].sum() + (scores[mine] >= c).sum()) for c in cuts])
        return float(np.mean(cuts[hit >= hit.max() - 1e-9]))  # the middle of the best stretch

    model.threshold = best(np.arange(len(labels))) if labels.any() else 0.5
    for language in set(languages):
        mine = np.flatnonzero(languages == language)
        if labels[mine].sum() >= 10:
            model.by_language[language] = best(mine)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, rows, w in text_words(batch["text"], lower=True):
            f = _features(w)
            yield pa.record_batch({
                "label": batch["label"].slice(row, rows), "lang": batch["lang"].slice(row, rows),
                "features": pa.array([f[a:b].tobytes() for a, b in zip(w.first[:-1], w.first[1:])], pa.binary()),
            })


def fit_classifier(labelled: DataFrame, text_col: str = "text", label_col: str = "label", lang_col: str = "lang", epochs: int = 6) -> TextClassifier:
    """Train on a bounded table of labelled texts (label 1 is toxic), which is gathered as hashed features.

    Rows without a label are left out; null texts count as empty. A fifth of the rows is kept for calibration.
    Without both labels, every text scores near the one label's share.
    """
    rows = labelled.select(
        F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").cast("int").alias("label"),
        F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("")).alias("lang"),
    ).where("label in (0, 1)")
    found = rows.mapInArrow(_featurise, "label int, lang string, features binary").toArrow()
    packed = found["features"].to_pylist()
    order = np.array(sorted(range(len(packed)), key=lambda i: (len(packed[i]), packed[i])), dtype=np.int64)  # arrival order varies
    texts = [np.frombuffer(packed[i], dtype=np.int32).reshape(-1, 1 + len(PREFIX_BYTES)) for i in order]
    labels = found["label"].to_numpy().astype(np.int64)[order]
    languages = np.array(found["lang"].to_pylist(), dtype=object)[order]
    rng = np.random.default_rng(7)
    held = rng.permutation(len(texts)) % 5 == 0
    model = _initial([t for t, h in zip(texts, held) if not h], labels[~held], rng)
    if len(set(labels[~held])) == 2 and held.any():
        _train(model, [t for t, h in zip(texts, held) if not h], labels[~held], epochs, rng)
        logits = np.array([model.logits(texts[i], np.array([len(texts[i])]))[0] for i in np.flatnonzero(held)])
        _calibrate(model, logits, labels[held], languages[held])
    return model


def toxicity_score(text: Column, model: TextClassifier) -> Column:
    """The probability that a text is toxic, from its whole text; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for row, rows, w in text_words(texts, lower=True):
            f, i = _features(w), 0
            while i < rows:
                j = max(i + 1, int(np.searchsorted(w.first, w.first[i] + CHUNK_WORDS, side="right")) - 1)
                logits = model.logits(f[w.first[i] : w.first[j]], w.counts[i:j])
                scores[row + i : row + j] = model.probabilities(logits)
                i = j
        return pa.array(scores)

    return F.arrow_udf(run, "double")(text)


def language_threshold(lang: Column, model: TextClassifier) -> Column:
    """The score from which a text of this language counts as toxic."""
    cuts = F.lit(model.threshold)
    for language, cut in sorted(model.by_language.items()):
        cuts = F.when(lang == language, F.lit(cut)).otherwise(cuts)
    return cuts
