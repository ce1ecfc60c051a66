"""Mixes sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a target number of words: its weight's share of a budget,
capped at a number of epochs over the source; what a cap leaves over is shared
among the other sources by weight.  A source is taken whole as often as its
target allows.  The rest of its target is drawn without replacement: every
document gets an exponential key divided by its quality weight, keys are sorted
within the source, and documents are taken until their summed sizes meet the
rest.

The running sums are exact and never sort a whole source in one task: keys fall
into bins of equal probability, whole bins are summed first, and only the rows
of one bin are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[.,]?(?![^\x20\x09-\x0D])"
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plainness(text: Column, size: Column) -> Column:
    """Quality weight from 0.5 to 1.5: the share of words that are only letters, with an optional full stop or comma."""
    plain = F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0))
    return F.lit(0.5) + plain / F.greatest(size, F.lit(1))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, epochs: float) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, get ``weights`` in turn.  The targets
    sum to ``budget`` times all sizes, or to every source's cap if that is less.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(ordered) - 1) % len(weights) + 1)
    cap = F.col("source_size") * F.lit(float(epochs))
    return (sizes.withColumn("weight", weight)
            .withColumn("fill", cap / F.col("weight"))
            # A source is capped if an equal share of what the capped ones before it leave would exceed its cap.
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(budget))
                                  - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
            .withColumn("open_level", F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("fill") > F.col("level"), F.col("open_level") * F.col("weight"))
                        .otherwise(cap))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column | None = None, id_column: str = "doc_id",
                source_column: str = "source", weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                epochs: float = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, times, taken).

    ``size`` is a whole number per row and ``quality`` a positive weight (1 if not
    given; null and other values count as 1).  ``times`` counts the document's
    repeats and ``taken`` is ``times * size``.  Documents of size 0 are taken once
    per whole epoch.  Null sources form a source of their own.  The same rows and
    seed give the same mix; rows that repeat an id are documents of their own.
    """
    quality = F.lit(1.0) if quality is None else quality.cast("double")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                       size.cast("long").alias("size"), quality.alias("quality"), uniform.alias("uniform"))
    rows = (rows.withColumn("quality", F.when((F.col("quality") > 0) & (F.col("quality") < float("inf")),
                                              F.col("quality")).otherwise(F.lit(1.0)))
            .withColumn("key", -F.log("uniform") / F.col("quality"))
            .withColumn("bin", F.floor((F.lit(1.0) - F.exp(-F.col("key"))) * BINS).cast("int")))
    rows = stored(rows.drop("quality", "uniform"), "mix-sizes")

    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, budget, epochs)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before_bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    bins = (bins.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
            .select("b.source", "bin", "before_bin", "source_size", "target"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))

    in_bin = Window.partitionBy("r.source", "r.bin").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_bin") + F.coalesce(F.sum("size").over(in_bin), F.lit(0))
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    return (rows.alias("r")
            .join(bins.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.bin") == F.col("b.bin")))
            .withColumn("whole", whole)
            .withColumn("before", before)
            # The document on the border is taken if that brings the source closer to its target.
            .withColumn("times", (F.col("whole") + ((F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= rest))
                                  .cast("long")).cast("int"))
            .select("doc_id", "r.source", "size", "source_size", "target", "times",
                    (F.col("times") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with each row repeated as often as ``mix`` takes its document; columns unchanged.

    Rows that repeat an id are each repeated as often as the first of them, and
    rows without an id are taken once.
    """
    times = mix.groupBy("doc_id").agg(F.max("times").alias("times")).select(F.struct("doc_id", "times").alias("mix"))
    rows = docs.select(F.struct("*").alias("row")).join(times, F.col(f"row.{id_column}") == F.col("mix.doc_id"), "left")
    again = F.array_repeat(F.lit(0), F.coalesce("mix.times", F.lit(1)))
    return rows.select("row", F.explode(again)).select("row.*")
