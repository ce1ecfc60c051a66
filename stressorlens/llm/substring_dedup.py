"""Removes passages that an earlier document has already: exact repeats of a number of consecutive words.

Every window of words is represented by an anchor, the run of words in it with
the smallest hash, so equal windows have equal anchors.  Only stretches whose
anchor occurs in several documents go on; they are dealt to shards by anchor.
A shard builds an FM-index of its distinct stretches and streams them through it:
from each place, backward search finds how many of the words before it an earlier
document has in the same order.  Matches of at least a window are reported.

Documents with equal word sequences, and equal stretches, are merged before they
are shuffled to a shard, so a text copied very often costs no more than once.
Words are compared by hashes of 32 bits each, over a whole window at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fm_index import FMIndex
from .storage import stored
from .tokens import chunks
from .words import ordered_sum, runs, word_hashes

ANCHORS = "doc_id long, n_words int, words_a long, words_b long, anchors array<struct<anchor: long, first: int, last: int>>"
STRETCHES = "anchor long, doc_id long, first int, length int, content binary, words binary"
SHARD_WORDS = 1_500_000


def symbol_words(window: int) -> int:
    """Words in a symbol of the index: a fifth of a window if that is a whole number."""
    return window // 5 if window % 5 == 0 else 1


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a run in each window of ``window`` words."""
    lowest = runs(words, symbol_words(window))
    width, have = window - symbol_words(window) + 1, 1
    while 2 * have <= width:
        lowest, have = np.minimum(lowest[:-have], lowest[have:]), 2 * have
    rest = width - have
    return np.minimum(lowest[:-rest], lowest[rest:]) if rest else lowest


def match_lengths(stretches: list[np.ndarray], doc_ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each word of each stretch, how many words up to it a stretch of a smaller document has as well.

    Lengths are whole symbols, and 0 if they are below ``window``.  A match is followed over two
    windows at most: the words of a longer one end matches of their own.
    """
    step = symbol_words(window)
    lengths = np.array([len(s) for s in stretches])
    words = np.concatenate(stretches).astype(np.uint64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.flatnonzero(place <= lengths[owner] - step)
    found, symbol = np.unique(runs(words, step)[whole], return_inverse=True)
    symbols = np.zeros(len(words), np.int64)
    symbols[whole] = symbol + 1
    # The text holds each stretch once for each offset of its symbols, with a 0 behind.
    ends = np.arange(len(lengths) * step)
    stretch, offset = np.concatenate([owner[whole], ends // step]), np.concatenate([place[whole] % step, ends % step])
    order = np.lexsort((np.concatenate([place[whole], np.full(len(ends), lengths.max())]), offset, stretch))
    least, most = window // step, 2 * window // step
    index = FMIndex(np.concatenate([symbol + 1, np.zeros(len(ends), np.int64)])[order], len(found) + 1, most)
    age = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    ages = np.append(age[stretch[order]][index.order], np.int32(0))

    matched = np.zeros(len(words), np.int64)
    last = np.flatnonzero(place >= window - 1)
    for part in np.array_split(last, len(last) // 200_000 + 1):
        low, high = index.ranges(symbols[part - step + 1])
        for size in range(2, most + 1):
            low, high = index.extend(symbols[part - size * step + 1], low, high)
            if size >= least:
                ranges, which = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
                earlier = np.minimum.reduceat(ages, ranges.T.ravel())[::2][which.ravel()] < age[owner[part]]
                matched[part[earlier]] = size * step
                further = earlier & (place[part] >= (size + 1) * step - 1)
                part, low, high = part[further], low[further], high[further]
            if not len(part):
                break
    return np.split(matched, np.cumsum(lengths)[:-1])


def covered(matched: np.ndarray) -> np.ndarray:
    """Whether each word lies in a match; ``matched`` has the length of the match that ends with it."""
    ends = np.flatnonzero(matched)
    change = np.bincount(ends + 1 - matched[ends], minlength=len(matched) + 1)
    change[ends + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def true_runs(flags: np.ndarray) -> np.ndarray:
    """Pairs (start, end) of the runs of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)], axis=1)


def repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, spans): the words, as pairs of start and end, of windows that start in a document with a smaller id too.

    Only documents with such words have a row.  Documents without an id take no
    part, nor do ids that several rows give to different texts.
    """
    import pyarrow as pa

    def anchor(batches: Iterator) -> Iterator:
        for batch in batches:
            for part in chunks(batch.column(1), 1 << 20):
                words, starts = word_hashes([t or b"" for t in batch.column(1)[part].to_pylist()])
                rows = []
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    own = words[a:b]
                    checks = [ordered_sum(own), ordered_sum(own[::-1])]
                    found: list = []
                    if b - a >= window:
                        anchors = window_anchors(own, window)
                        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                        last = np.append(first[1:], len(anchors)) - 1
                        found = [{"anchor": x, "first": f, "last": e} for x, f, e in
                                 zip(anchors[first].view(np.int64).tolist(), first.tolist(), last.tolist(), strict=True)]
                    rows.append((b - a, *checks, found))
                kinds = [pa.int32(), pa.int64(), pa.int64(),
                         pa.list_(pa.struct([("anchor", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                    ["doc_id", "n_words", "words_a", "words_b", "anchors"])

    def cut(batches: Iterator) -> Iterator:
        for batch in batches:
            for part in chunks(batch.column(1), 1 << 20):
                words, starts = word_hashes(batch.column(1)[part].to_pylist())
                words = (words >> np.uint64(32)).astype("<u4")
                rows = []
                for doc_id, a, wanted in zip(batch.column(0)[part].to_pylist(), starts, batch.column(2)[part].to_pylist(),
                                             strict=False):
                    for w in wanted:
                        raw = words[a + w["first"]:a + w["last"] + window].tobytes()
                        rows.append((w["anchor"], doc_id, w["first"], len(raw) // 4, hashlib.md5(raw).digest(), raw))
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                                 [c.split()[0] for c in STRETCHES.split(", ")])

    def match(shard: pa.Table) -> pa.Table:
        owners = np.asarray(shard.column("owner").combine_chunks())
        stretches = [np.frombuffer(raw, "<u4") for raw in shard.column("words").to_pylist()]
        spans = [[{"start": int(a), "end": int(b)} for a, b in true_runs(covered(matched))]
                 for matched in match_lengths(stretches, owners, window)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({"content": shard.column("content"), "owner": shard.column("owner"), "matched": pa.array(spans, kind)})

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc_id"),
                                                            F.col(text_column).cast("binary").alias("text"))
    rows = stored(texts.mapInArrow(anchor, ANCHORS), "anchors")
    unclear = (rows.groupBy("doc_id").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("words_a", "words_b")))
               .where("min_words_a < max_words_a or min_words_b < max_words_b").select("doc_id"))
    rows = rows.where(F.col("n_words") >= window).join(unclear, "doc_id", "left_anti")
    same = ["words_a", "words_b", "n_words"]
    firsts = rows.groupBy(*same).agg(F.min("doc_id").alias("earliest"))
    copies = stored(rows.select("doc_id", *same).join(firsts, same).where("doc_id > earliest").select("doc_id", "n_words"),
                    "copied-texts")

    places = rows.join(copies.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("a"))
    places = places.select("doc_id", "a.*")
    common = places.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    wanted = (places.join(common.select("anchor"), "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("wanted")))
    stretches = stored(texts.join(wanted, "doc_id").mapInArrow(cut, STRETCHES), "stretches")
    distinct = stretches.groupBy("anchor", "content", "words").agg(F.min("doc_id").alias("owner"))
    total = stretches.agg(F.sum("length")).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_WORDS + 1))
    matched = (distinct.groupBy(shard.alias("shard"))
               .applyInArrow(match, "content binary, owner long, matched array<struct<start: int, end: int>>"))
    # A later document's equal stretch is a repeat as a whole.
    all_of_it = F.array(F.struct(F.lit(0).alias("start"), F.col("length").alias("end")))
    spans = (stretches.select("doc_id", "first", "length", "content").join(matched, "content")
             .select("doc_id", "first", F.explode(F.when(F.col("doc_id") > F.col("owner"), all_of_it)
                                                  .otherwise(F.col("matched"))).alias("s"))
             .select("doc_id", (F.col("first") + F.col("s.start")).alias("start"), (F.col("first") + F.col("s.end")).alias("end")))
    return (spans.union(copies.select("doc_id", F.lit(0), "n_words")).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """One row per document: (doc_id, n_words, n_removed, kept): ``kept`` is its remaining words joined by spaces.

    A null text has no words and an empty ``kept``.  Texts without an id, or that share one with another text, stay whole.
    """
    import pyarrow as pa

    def keep(batches: Iterator) -> Iterator:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or b"").split()
                change = np.zeros(len(words) + 1, np.int64)
                for span in spans or []:
                    change[span["start"]] += 1
                    change[span["end"]] -= 1
                kept = [w for w, covered in zip(words, np.cumsum(change).tolist(), strict=False) if not covered] if spans else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            kinds = [pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                ["doc_id", "n_words", "n_removed", "kept"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return (texts.join(repeated_passages(docs, window, id_column, text_column), "doc_id", "left")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))
