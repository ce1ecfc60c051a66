"""Near-duplicate classes by DartMinHash sketches and banded joins.

A document is the set of its distinct runs of five words.  Every element owns a
strip as wide as its weight; darts with hashed positions fall on it at rising
ranks, the same ones in each document.  A dart belongs to one of the sketch's
coordinates, and each coordinate keeps its earliest dart.  Two documents agree in
a coordinate with a probability equal to their weighted Jaccard similarity.  All
weights are 1 here, which makes it the plain Jaccard similarity that links need.

Documents with equal element sets are merged first.  The rest meet in buckets of
equal bands of coordinates.  Members of a bucket are compared on their full
element sets, each pair in the first band that it shares, and only links that
connect something new are reported: at most one for each member.  Large buckets
are cut into parts, and every two parts meet in a group of bounded size, so no
link is lost and no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .tokens import chunks
from .words import mixed, runs, word_hashes

BANDS, BAND_SIZE = 24, 5
PART_SIZE = 400
SHARD_ROWS = 5_000
FILTER_BITS = 1 << 27
SKETCH = "doc_id long, set_sum long, set_mix long, elements int, bands array<long>"
SETS = "rep long, bands array<long>, buckets array<struct<bucket: long, band: int, n: long>>, items array<int>"


def elements(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words; a shorter text is one run."""
    return np.unique(runs(words, min(length, len(words)))) if len(words) else np.zeros(0, np.uint64)


def checksum(items: np.ndarray) -> int:
    """A signed 64-bit sum of a set of hashes."""
    return int(items.sum(dtype=np.uint64).view(np.int64))


def dart_sketch(items: np.ndarray, owner: np.ndarray, weights: np.ndarray, coordinates: int) -> np.ndarray:
    """Sketches of weighted sets, one row of ``coordinates`` darts for each owner (0, 1, ...).

    ``items`` are element hashes, ``owner`` the set of each and ``weights`` positive numbers.
    """
    # An element of weight 2.5 owns two full strips of width 1 and half of a third one.
    strips = np.ceil(weights).astype(np.int64)
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.minimum(np.repeat(weights, strips) - strip, 1.0)
    seeds = mixed(np.repeat(items, strips) + strip.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    owner = np.repeat(owner, strips)
    n = int(owner.max()) + 1
    sketch = np.zeros(n * coordinates, np.uint64)
    missing = np.ones(n, bool)
    reach = coordinates * (np.log(coordinates) + 4) / np.bincount(owner, width, n)
    while missing.any():
        active = np.flatnonzero(missing[owner])
        rank, number = np.zeros(len(active)), 0
        slots, ranks, darts = [], [], []
        while len(active):
            number += 1
            thrown = mixed(seeds[active] + np.uint64(number * 0xA0761D6478BD642F % 2 ** 64))
            rank = rank - np.log(((thrown >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53)
            near = rank <= reach[owner[active]]
            active, rank, dart = active[near], rank[near], mixed(thrown[near] ^ np.uint64(0xE7037ED1A0B428DB))
            hit = (dart >> np.uint64(32)).astype(np.float64) / 2.0 ** 32 < width[active]
            slots.append((owner[active] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64))[hit])
            ranks.append(rank[hit])
            darts.append(dart[hit])
        slot, rank, dart = (np.concatenate(x) for x in (slots, ranks, darts))
        earliest = np.full(n * coordinates, np.inf)
        np.minimum.at(earliest, slot, rank)
        first = rank == earliest[slot]
        sketch[slot[first]] = dart[first]
        # A set with an empty coordinate is thrown at again, further out.
        missing &= np.isinf(earliest).reshape(n, coordinates).any(axis=1)
        reach = reach * 2
    return sketch.reshape(n, coordinates)


def sketches(docs: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """One row per document: two checksums of its element set, the set's size and the hash of each band."""
    import pyarrow as pa

    def sketch(batches: Iterator) -> Iterator:
        for batch in batches:
            for part in chunks(batch.column(1), 1 << 20):
                words, starts = word_hashes([t or b"" for t in batch.column(1)[part].to_pylist()])
                sets = [elements(words[a:b], length) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                bands: list = [None] * len(sets)
                if len(full):
                    items = np.concatenate(sets)
                    darts = dart_sketch(items, np.repeat(np.arange(len(full)), sizes[full]), np.ones(len(items)),
                                        BANDS * BAND_SIZE)
                    keys = np.stack([runs(row, BAND_SIZE) for row in darts.reshape(-1, BAND_SIZE)]).reshape(-1, BANDS)
                    for i, row in zip(full, (keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64), strict=True):
                        bands[i] = row
                sums = [(checksum(s), checksum(mixed(s))) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array([s[0] for s in sums], pa.int64()),
                     pa.array([s[1] for s in sums], pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(bands, pa.list_(pa.int64()))], [c.split()[0] for c in SKETCH.split(", ")])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(sketch, SKETCH))


def element_sets(docs: DataFrame, wanted: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """The rows of ``wanted`` (rep, set_sum, bands, buckets) with their elements as 32-bit hashes, ``items``.

    Of the documents that bear the id ``rep``, one with the checksum ``set_sum`` counts.
    """
    import pyarrow as pa

    def collect(batches: Iterator) -> Iterator:
        seen = set()
        for batch in batches:
            for part in chunks(batch.column("text"), 1 << 20):
                rows = batch.slice(part.start, part.stop - part.start)
                words, starts = word_hashes([t or b"" for t in rows.column("text").to_pylist()])
                sets = [elements(words[a:b], length) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                kept = []
                for i, key in enumerate(zip(rows.column("rep").to_pylist(), rows.column("set_sum").to_pylist(), strict=True)):
                    if key not in seen and checksum(sets[i]) == key[1]:
                        seen.add(key)
                        kept.append(i)
                items = [np.unique((sets[i] >> np.uint64(32)).astype(np.uint32).view(np.int32)) for i in kept]
                rows = rows.take(pa.array(kept, pa.int64()))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("rep", "bands", "buckets")),
                                                  pa.array(items, pa.list_(pa.int32()))], ["rep", "bands", "buckets", "items"])

    texts = docs.select(F.col(id_column).cast("long").alias("rep"), F.col(text_column).cast("binary").alias("text"))
    return among(texts, wanted, "rep").join(wanted, "rep").mapInArrow(collect, SETS)


def among(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose id may be in ``ids``: all that are, and few others while ``ids`` is much smaller than FILTER_BITS.

    The ids set bits of a map of at most 16 MB, whatever their number, which is small enough to broadcast.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    pages = (ids.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("page", F.bitmap_bucket_number(place)).join(F.broadcast(pages), "page")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def forest(sets: list[np.ndarray], bands: np.ndarray, band: int, left: np.ndarray, right: np.ndarray,
           similarity: float) -> list[tuple[int, int]]:
    """Links between rows of ``left`` and ``right`` that connect all rows which similar pairs connect.

    Pairs that agree in a band before ``band`` are left to that one.
    """
    sizes = np.array([len(s) for s in sets])
    a, b = (x.ravel() for x in np.meshgrid(left, right, indexing="ij"))
    a, b = a[a < b], b[a < b]
    near = np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b])
    a, b = a[near], b[near]
    earlier = np.zeros(len(a), bool)
    for i in range(band):
        earlier |= bands[a, i] == bands[b, i]
    a, b = a[~earlier], b[~earlier]
    if len(a) > 1:
        alike = np.zeros(len(a), np.int64)
        for i in range(band, bands.shape[1]):
            alike += bands[a, i] == bands[b, i]
        order = np.argsort(-alike, kind="stable")
        a, b = a[order], b[order]
    root, links = list(range(len(sets))), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if (p := find(x)) != (q := find(y)):
            both = np.concatenate([sets[x], sets[y]])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if common >= similarity * (len(both) - common):
                root[p] = q
                links.append((x, y))
    return links


def similar_links(members: DataFrame, shards: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect the similar ones of all members of each bucket.

    ``members`` has the columns bucket, band, n (the bucket's size), rep, bands and items.
    """
    import pyarrow as pa

    def compare(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("bucket", "ascending"), ("low", "ascending"), ("high", "ascending"), ("rep", "ascending")])
        bucket, low, high, band, part, rep = (np.asarray(shard.column(c).combine_chunks())
                                              for c in ("bucket", "low", "high", "band", "part", "rep"))
        bands = np.asarray(shard.column("bands").combine_chunks().flatten()).reshape(len(rep), -1)
        items = shard.column("items").combine_chunks()
        flat, ends = np.asarray(items.flatten()), np.cumsum([0, *np.asarray(items.value_lengths())])
        new = (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        limits = [0, *(np.flatnonzero(new) + 1).tolist(), len(rep)]
        links: list[tuple] = []
        for start, end in zip(limits[:-1], limits[1:], strict=True):
            sets = [flat[ends[i]:ends[i + 1]] for i in range(start, end)]
            if low[start] == high[start]:
                left = right = np.arange(end - start)
                pairs = forest(sets, bands[start:end], int(band[start]), left, right, similarity)
            else:
                # The rows of the lower part come first, so that each pair is met once.
                order = np.argsort(part[start:end], kind="stable")
                first = int((part[start:end] == low[start]).sum())
                pairs = forest([sets[i] for i in order], bands[start:end][order], int(band[start]), np.arange(first),
                               np.arange(first, end - start), similarity)
                pairs = [(order[x], order[y]) for x, y in pairs]
            links += [(rep[start + x], rep[start + y]) for x, y in pairs]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    parts = F.ceil(F.col("n") / PART_SIZE).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    rows = (members.withColumn("part", F.pmod(F.xxhash64("rep"), parts).cast("int")).withColumn("other", other)
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    shard = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(shards))
    return (rows.select("bucket", "band", "part", "low", "high", "rep", "bands", "items", shard.alias("shard"))
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(rep, root): the smallest id that each linked id can reach over ``links`` of (a, b)."""
    links = stored(links.select(F.col("a").alias("rep"), F.col("b").alias("other"))
                   .union(links.select("b", "a")).distinct(), "links")
    roots = stored(links.groupBy("rep").agg(F.least("rep", F.min("other")).alias("root")), "roots")
    while True:
        lower = (links.join(roots.withColumnRenamed("rep", "other"), "other").groupBy("rep")
                 .agg(F.min("root").alias("seen")))
        new = roots.join(lower, "rep").select("rep", "root", F.least("root", "seen").alias("new"))
        # The root of a root is reachable too, which halves long chains.
        jump = roots.select(F.col("rep").alias("new"), F.col("root").alias("next"))
        new = stored(new.join(jump, "new").select("rep", "root", F.least("new", "next").alias("new")), "roots")
        roots = new.select("rep", F.col("new").alias("root"))
        if new.where("new < root").isEmpty():
            return roots


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, length: int = 5, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """One row per document: (doc_id, class_id, elements).

    Documents are linked if the Jaccard similarity of their distinct runs of
    ``length`` words is at least ``similarity``; a class is what links connect, and
    its id is its smallest ``doc_id``.  Texts shorter than a run count as one run.
    Null texts and texts without words resemble nothing: each is its own class.
    Rows without an id are classed with their copies only, or get a null class.
    """
    rows = stored(sketches(docs, id_column, text_column, length), "sketches")
    same = ["set_sum", "set_mix", "elements"]
    sets = stored(rows.where("elements > 0").groupBy(*same)
                  .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "distinct-sets")

    keys = sets.where("rep is not null").select("rep", "set_sum", F.posexplode("bands").alias("band", "bucket"))
    shared = (keys.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.min("band").alias("band"), F.min("rep").alias("low"), F.max("rep").alias("high"),
                   F.bit_xor(F.xxhash64("rep")).alias("who")).where("n > 1"))
    # Similar documents share several bands; of buckets with the same members only the first band's is needed.
    shared = (shared.groupBy("n", "low", "high", "who").agg(F.min(F.struct("band", "bucket")).alias("first"))
              .select("n", "first.bucket"))
    members = stored(keys.join(shared, "bucket"), "buckets")
    shards = int(members.select(F.sum(F.ceil(F.col("n") / PART_SIZE))).first()[0] or 0) // SHARD_ROWS + 1
    wanted = stored(members.groupBy("rep", "set_sum").agg(F.collect_list(F.struct("bucket", "band", "n")).alias("buckets"))
                    .join(sets.select("rep", "set_sum", "bands"), ["rep", "set_sum"]), "candidates")
    items = element_sets(docs, wanted, id_column, text_column, length)
    members = items.select("rep", "bands", "items", F.inline("buckets"))
    roots = components(similar_links(members, shards, similarity))

    classes = sets.join(roots, "rep", "left").select(*same, F.coalesce("root", "rep").alias("class_id"))
    return (rows.join(classes, same, "left")
            .select("doc_id", F.when(F.col("elements") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
                    "elements"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, length: int = 5, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` without the documents whose class has a smaller id; columns unchanged, rows without an id kept."""
    classes = near_duplicate_classes(docs, similarity, length, id_column, text_column)
    dropped = classes.where("class_id < doc_id").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti")
