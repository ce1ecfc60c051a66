"""Phrase collocation mining with Rabin-Karp fingerprints.

Every run of up to four words has a 40-bit fingerprint, read off from prefix sums
of a polynomial over the words' hashes.  Counts are gathered length by length:
a task sends on a run only if both its parts that are one word shorter may be
frequent, which a bitmap of bounded size says.  A last pass over the texts turns
frequent fingerprints into phrases.  There each occurrence is compared with the
one that its fingerprint points to, and counts are added up by the text itself, so
different phrases with one fingerprint are told apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tokens import chunks
from .words import BASE, hashed, mixed, powers

CHUNK_BYTES = 1 << 21
FILTER_BITS = 1 << 26
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# What each byte is: 0 part of a word, 1 white space inside a piece, 2 the end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class Words:
    """The words of some texts: where each lies, its piece, its language and its hash."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        self.text = b"\n".join([b"", *texts, b""]).translate(LOWER)
        data = np.frombuffer(self.text, np.uint8)
        kinds = KINDS[data]
        word = kinds == 0
        self.starts = np.flatnonzero(~word[:-1] & word[1:]) + 1
        self.ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
        self.piece = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        self.lengths = self.ends - self.starts
        self.names = sorted(set(languages))
        number = {name: i for i, name in enumerate(self.names)}
        limits = np.cumsum([0, *(len(t) + 1 for t in texts)])
        counts = np.diff(np.searchsorted(self.starts, limits, "right"))
        self.language = np.repeat(np.array([number[x] for x in languages], np.int32), counts)
        self.hashes = hashed(data[word], self.lengths)

    def fingerprints(self, *sizes: int) -> list[np.ndarray]:
        """For each of ``sizes``: fingerprints of the runs of so many words from each word on, even across pieces."""
        n = len(self.hashes)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * powers(BASE, n)[:n], out=sums[1:])
        back = powers(pow(BASE, -1, 1 << 64), n)
        seeds = mixed(np.array([zlib.crc32(x.encode()) + 1 for x in self.names], np.uint64))
        # Short fingerprints keep the shuffle small; the few that meet are told apart in the end.
        return [mixed((sums[k:] - sums[:-k]) * back[:n + 1 - k] + seeds[self.language[:n + 1 - k]] + np.uint64(k)) >> np.uint64(24)
                if n >= k else np.zeros(0, np.uint64) for k in sizes]

    def within(self, length: int) -> np.ndarray:
        """Which words begin a run of ``length`` words of one piece."""
        return self.piece[length - 1:] == self.piece[:len(self.piece) + 1 - length]

    def codes(self) -> np.ndarray:
        """A number per word, equal if and only if the words are: their hashes, once compared with the text."""
        _, first, same = np.unique(self.hashes, return_index=True, return_inverse=True)
        pointed = first[same]
        alike = bool((self.lengths == self.lengths[pointed]).all())
        if alike and len(pointed):
            data = np.frombuffer(self.text, np.uint8)
            letters = data[KINDS[data] == 0]
            shift = (np.cumsum(self.lengths) - self.lengths).astype(np.int32)
            place = np.arange(len(letters), dtype=np.int32) + np.repeat(shift[pointed] - shift, self.lengths)
            alike = bool((letters == letters[place]).all())
        if alike:
            return self.hashes
        seen: dict[bytes, int] = {}
        return np.array([seen.setdefault(self.text[s:e], len(seen)) for s, e in zip(self.starts, self.ends, strict=True)],
                        np.uint64)


def may_hold(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = (fingerprints & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def bitmap_of(rows: DataFrame) -> np.ndarray:
    """A bit for each remainder of the column ``fingerprint``: FILTER_BITS / 8 bytes, however many rows there are."""
    place = F.pmod("fingerprint", F.lit(FILTER_BITS)) + 1
    pages = (rows.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pages:
        bitmap[(row.page - 1) * 4096:row.page * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def word_chunks(batches: Iterator) -> Iterator[Words]:
    """The words of Arrow batches of (language, text as binary), some texts at a time."""
    for batch in batches:
        languages, texts = batch.column(0), batch.column(1)
        for part in chunks(texts, CHUNK_BYTES, 1 << 14):
            yield Words([t or b"" for t in texts[part].to_pylist()], languages[part].to_pylist())


def frequent_fingerprints(texts: DataFrame, length: int, shorter: np.ndarray | None, least: int) -> DataFrame:
    """Fingerprints of runs of ``length`` words that occur ``least`` times or more."""
    import pyarrow as pa

    def count(batches: Iterator) -> Iterator:
        for words in word_chunks(batches):
            if len(words.hashes) < length:
                continue
            chosen = words.within(length)
            if shorter is not None:
                good = may_hold(shorter, words.fingerprints(length - 1)[0])
                chosen &= good[:-1] & good[1:]
            values, counts = np.unique(words.fingerprints(length)[0][chosen], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["fingerprint", "n"])

    return (texts.mapInArrow(count, "fingerprint long, n long")
            .groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def phrase_counts(texts: DataFrame, most_words: int, least: int) -> DataFrame:
    """(lang, phrase, words, n): phrases that occur ``least`` times or more, and per language, as phrase null, all words."""
    import pyarrow as pa

    bitmaps: list[np.ndarray] = []
    for length in range(1, most_words + 1):
        bitmaps.append(bitmap_of(frequent_fingerprints(texts, length, bitmaps[-1] if bitmaps else None, least)))

    def counted(words: Words) -> Iterator[tuple[bytes, int]]:
        """Counts of texts ``phrase, line end, language``; of the empty phrase, as often as there are words."""
        names = [b"\n" + name.encode() for name in words.names]
        yield from zip(names, np.bincount(words.language, minlength=len(names)).tolist(), strict=True)
        codes, found = words.codes(), words.fingerprints(*range(1, most_words + 1))
        for length in range(1, min(most_words, len(codes)) + 1):
            left = np.flatnonzero(words.within(length) & may_hold(bitmaps[length - 1], found[length - 1]))
            while len(left):
                # Each fingerprint points to its first occurrence; occurrences with another text wait for the next turn.
                _, first, same = np.unique(found[length - 1][left], return_index=True, return_inverse=True)
                pointed = left[first][same]
                alike = words.language[left] == words.language[pointed]
                for i in range(length):
                    alike &= codes[left + i] == codes[pointed + i]
                counts = np.bincount(same[alike], minlength=len(first)).tolist()
                starts, ends = words.starts[left[first]].tolist(), words.ends[left[first] + length - 1].tolist()
                for start, end, name, count in zip(starts, ends, words.language[left[first]].tolist(), counts, strict=True):
                    yield b" ".join(words.text[start:end].split()) + names[name], count
                left = left[~alike]

    def materialise(batches: Iterator) -> Iterator:
        for words in word_chunks(batches):
            # In order, neighbours share their beginnings, which compresses well.
            texts, counts = zip(*sorted(counted(words)), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(counts, pa.int64())], ["found", "n"])

    # A phrase has no line end.
    text = F.col("found").cast("string")
    phrase = F.substring_index(text, "\n", 1)
    return (texts.mapInArrow(materialise, "found binary, n long").groupBy("found").agg(F.sum("n").alias("n"))
            .select(F.substring(text, F.length(phrase) + 2, F.length(text)).alias("lang"), F.nullif(phrase, F.lit("")).alias("phrase"),
                    F.size(F.split(phrase, " ")).alias("words"), "n")
            .where((F.col("n") >= least) | F.col("phrase").isNull()))


def exact(number: str | Column) -> Column:
    """A whole number whose products don't overflow."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(20,0)")


def collocations(docs: DataFrame, most_words: int = 4, least: int = 30, covered_percent: int = 80, best: int = 2000,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``best`` phrases of 2 to ``most_words`` words of each language.

    Texts are cut into pieces at punctuation and line ends; a phrase lies within a
    piece, with A-Z in lower case.  Counts are of all occurrences in a language
    (null: ``und``).  A phrase with count ``a`` is cut into two parts with counts ``l``
    and ``r`` where floor(2000000 a / (l + r)) is least; this is its score, at most a
    million.  A phrase goes if a longer one that contains it occurs at least
    ``covered_percent`` as often.  Ties in score go to the larger count, then to the
    first phrase in byte order.  Null and empty texts, and tables without rows, add
    nothing.  Rows that repeat a document count each.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_column).cast("binary").alias("text"))
    counts = stored(phrase_counts(texts, most_words, least), "phrase-counts")
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    found = counts.where("phrase is not null")

    parts = F.split("phrase", " ", -1)
    cut = found.where("words > 1").select(
        "lang", "phrase", F.col("n").alias("a"), parts.alias("parts"),
        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"),
                     F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ").alias("rest"))
    first = found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cut.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumns(
        {"whole": exact("a") * 2_000_000, "both": exact("l") + exact("r")})
    scored = (scored.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr("whole div both").alias("score"), "k", "l", "r")).alias("cut")))

    inner = found.where("words > 2").select("lang", "n", "words", parts.alias("parts"),
                                            F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "n", "parts", "size",
                         F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    longer = (inner.groupBy("lang", F.array_join(F.slice("parts", F.col("start"), F.col("size")), " ").alias("phrase"))
              .agg(F.max("n").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * covered_percent)))
    ranked = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"),
                    "cut.score"))
