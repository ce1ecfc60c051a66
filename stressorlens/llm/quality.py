"""Quality classifier: histogram gradient-boosted trees over document statistics.

Each whole text is reduced to a few statistics: its length, kinds of characters,
repetition of words and lines.  Trees of fixed depth are grown on binned
statistics with the logistic loss and kept as flat arrays, so a batch of
documents passes through all trees in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import chunks

STATISTICS = ("characters", "words", "word_length", "upper", "lower", "digits", "marks", "symbols", "spaces", "other",
              "distinct_words", "repeated_words", "lines", "distinct_lines", "longest_word", "end_marks",
              "distinct_in_last_part", "symbols_in_last_part")
MARKS = ".,;:'\"!?-()"


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point 0 to 6: upper case, lower case, digit, punctuation mark, other symbol, space, anything else."""
    def kind(c: str) -> int:
        if c.isalpha():
            return 0 if c.isupper() else 1
        if c.isdigit():
            return 2
        return 3 if c in MARKS else 5 if c.isspace() else 4 if c.isprintable() else 6
    return np.fromiter((kind(chr(c)) for c in range(0x110000)), np.uint8, 0x110000)


def statistics(text: bytes) -> list[float]:
    """The statistics of one whole UTF-8 text, in the order of STATISTICS; an empty text gives zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    kinds = character_kinds()[codes]
    shares = np.bincount(kinds, minlength=7) / len(codes)
    n, lines, last = len(words), text.split(b"\n"), words[-max(1, len(words) // 4):]
    return [np.log1p(len(codes)), np.log1p(n), len(codes) / n, *shares[:5].tolist(), shares[5], shares[6],
            len(set(words)) / n ** 0.9, sum(map(bytes.__eq__, words, words[1:])) / n, np.log1p(len(lines)),
            len(set(lines)) / len(lines), np.log1p(max(map(len, words))), text.count(b". ") / n,
            len(set(last)) / len(last) ** 0.9, float((kinds[-max(1, len(kinds) // 4):] == 4).mean())]


def statistics_matrix(texts: list[bytes | None]) -> np.ndarray:
    return np.array([statistics(t or b"") for t in texts], np.float64).reshape(-1, len(STATISTICS))


@dataclass
class BoostedTrees:
    """Complete binary trees in level order: inner nodes' features and thresholds, and the leaves' values."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        if len(self.leaves):
            trees = np.arange(len(self.leaves))
            node = np.zeros((len(rows), len(trees)), np.int64)
            for _ in range(self.leaves.shape[1].bit_length() - 1):
                value = np.take_along_axis(rows, self.features[trees, node], axis=1)
                node = 2 * node + 1 + (value > self.thresholds[trees, node])
            total += self.leaves[trees, node - self.features.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, bins: int = 48, rate: float = 0.15,
         ridge: float = 2.0) -> BoostedTrees:
    """Fits boosted trees by second-order gains on histograms of binned statistics."""
    n, width = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)] if n else []
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1) if n else None
    total, inner = np.full(n, start), 2 ** depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees if 0 < labels.sum() < n else 0):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                    for v in (slope, bend))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(best // bins, best % bins, strict=True)):
                if gain[k, f, b] > 1e-6 and b < len(edges[f]):
                    features[t, first + k], thresholds[t, first + k] = f, edges[f][b]
            own = features[t, node]
            node = 2 * node + 1 + (rows[np.arange(n), own] > thresholds[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += leaves[t, leaf]
    return BoostedTrees(start, features, thresholds, leaves)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality") -> BoostedTrees:
    """Fits the trees to the statistics of at most ``sample_rows`` labelled documents.

    The sample is drawn by a hash of the ids.  Labels other than 0 and 1 and ids
    without a document are left out.  With one kind of label only, every score is
    that label's smoothed share.
    """
    import pyarrow as pa

    drawn = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
             .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def measure(batches: Iterator) -> Iterator:
        for batch in batches:
            rows = statistics_matrix(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(rows), pa.list_(pa.float64()))],
                                             ["id", "label", "row"])

    # The drawn labels are at most sample_rows pairs of numbers.
    sample = sorted(texts.join(F.broadcast(drawn), "id").select("id", "label", "text")
                    .mapInArrow(measure, "id long, label int, row array<double>").collect())
    return grow(np.array([r.row for r in sample]).reshape(-1, len(STATISTICS)), np.array([r.label for r in sample], float))


def score_quality(docs: DataFrame, model: BoostedTrees, text_column: str = "text", score: str = "score") -> DataFrame:
    """Adds the column ``score`` (0 to 1; higher means label 1 is likelier) to ``docs``.

    Null and empty texts are scored too, as texts without words.  A column of that
    name is replaced; all others, the text included, stay as they are.
    """
    import pyarrow as pa

    kept = docs.drop(score)
    text = kept.columns.index(text_column)

    def predict(batches: Iterator) -> Iterator:
        for batch in batches:
            scores = [model.scores(statistics_matrix(batch.column(text)[part].cast(pa.binary()).to_pylist()))
                      for part in chunks(batch.column(text), 1 << 20)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             [*batch.schema.names, score])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{score}` double"])
    return kept.mapInArrow(predict, schema)
