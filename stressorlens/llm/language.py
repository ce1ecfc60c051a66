"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed counts of its letter sequences of length one
to three, weighted by TF-IDF and scaled to length one.  Each language has a few
centroids, found by clustering the vectors of a sample of its texts, so that one
language may cover several kinds of text.  A text gets the language of the
centroid with the highest cosine; if even that one is further away than nearly
all texts of its cluster, the text is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .tokens import chunks

FEATURES = 1 << 13
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """True at each code point that is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_counts(text: bytes) -> np.ndarray | None:
    """Counts of hashed letter sequences of a whole UTF-8 text; None if it has no letter."""
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[codes]
    if not is_letter.any():
        return None
    # Words with one gap (code 0) between them and at both ends.
    codes = np.where(is_letter, codes, 0)[is_letter | np.concatenate([[False], is_letter[:-1]])]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    hashed = np.concatenate([codes, pairs, triples]) * np.uint32(0xC2B2AE35)
    return np.bincount((hashed ^ (hashed >> np.uint32(15))) % np.uint32(FEATURES), minlength=FEATURES)


@dataclass
class LanguageModel:
    """Centroids (one row each) with their languages and the least cosine that is accepted."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.sqrt(counts.astype(np.float32)) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and cosine of each row's nearest centroid."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def clustered(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of length one by cosine k-means, and the cosine that 99% of each one's rows exceed."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        furthest = int((vectors @ vectors[chosen].T).max(axis=1).argmin())
        if furthest in chosen:
            break
        chosen.append(furthest)
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    least = [np.quantile(cosines[nearest == i, i], 0.01) if (nearest == i).any() else 1.0 for i in range(len(centroids))]
    return centroids, np.array(least, np.float64)


def fit_languages(labelled: DataFrame, sample_per_language: int = 400, centroids: int = 4, id_column: str = "doc_id",
                  text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fits a model to at most ``sample_per_language`` whole texts of each language.

    The sample is drawn by a hash of the ids, so the same rows give the same
    model.  Rows with a null language or no letter are left out; without any
    usable row the model knows no language and answers ``und``.
    """
    import pyarrow as pa

    rows = labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("lang"),
                           F.col(text_column).cast("binary").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    drawn = (rows.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "id")
             .withColumn("place", place).where(F.col("place") <= sample_per_language).select("id").distinct())

    def count(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [(lang, counts.astype("<u4").tobytes())
                     for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                     if (counts := letter_counts(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.binary())], ["lang", "counts"])

    def matrix(group: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(group.column("counts").to_pylist()), "<u4").reshape(-1, FEATURES)

    def shares(key: tuple, group: pa.Table) -> pa.Table:
        share = (matrix(group) > 0).mean(axis=0)
        return pa.table({"lang": [key[0].as_py()], "share": [share.astype("<f8").tobytes()]})

    # The drawn ids are few: sample_per_language for each language code.
    sample = stored(rows.join(F.broadcast(drawn), "id", "left_semi").where(F.col("lang").isNotNull())
                    .select("lang", "text").mapInArrow(count, "lang string, counts binary"), "language-sample")
    found = sample.groupBy("lang").applyInArrow(shares, "lang string, share binary").collect()
    share = np.mean([np.frombuffer(r.share, "<f8") for r in found], axis=0) if found else np.ones(FEATURES)
    model = LanguageModel(np.log(1 + 1 / (share + 0.01)).astype(np.float32), np.zeros((0, FEATURES), np.float32), [],
                          np.zeros(0))

    def cluster(key: tuple, group: pa.Table) -> pa.Table:
        middles, least = clustered(model.vectors(matrix(group)), centroids)
        return pa.table({"lang": [key[0].as_py()] * len(least), "least": least,
                         "centroid": [m.astype("<f4").tobytes() for m in middles]})

    fitted = sorted(sample.groupBy("lang").applyInArrow(cluster, "lang string, least double, centroid binary").collect())
    if fitted:
        model = LanguageModel(model.idf, np.stack([np.frombuffer(r.centroid, "<f4") for r in fitted]),
                              [r.lang for r in fitted], np.array([r.least for r in fitted]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` to the columns of ``docs``.

    A text that is null or has no letter gets ``und``, score 0 and is rejected.
    Columns of these names that ``docs`` has already are replaced.  Reads only the
    text of a row, and all of it.
    """
    import pyarrow as pa

    added = {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    kept = [c for c in docs.columns if c not in (*added, text_column)]

    def predict(batches: Iterator) -> Iterator:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            results: list[tuple] = []
            # A text's counts take the same memory however short it is, so rows are bounded too.
            for part in chunks(texts, 1 << 20, 256):
                counts = [letter_counts(t or b"") for t in texts[part].to_pylist()]
                usable = [c for c in counts if c is not None]
                answers = iter(())
                if usable and model.languages:
                    best, cosine = model.nearest(np.stack(usable))
                    answers = iter([(model.languages[b], float(c), bool(c < model.least[b]))
                                    for b, c in zip(best, cosine, strict=True)])
                results += [(UNKNOWN, 0.0, True) if c is None else next(answers, (UNKNOWN, 0.0, True)) for c in counts]
            columns = [pa.array([r[i] for r in results], kind) for i, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, *added])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_column).cast("binary").alias("text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
                       + ["lang_pred string", "score double", "rejected boolean"])
    return rows.mapInArrow(predict, schema)
