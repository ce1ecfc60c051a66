"""Exact duplicates: texts that are identical once white space is deleted.

Rows are grouped by the 128-bit hash of the normalised text and by the text
itself, so Spark's aggregation compares the bytes of all texts that share a
hash, and a hash collision yields two groups.  Copies are combined in each map
task before anything is shuffled: a text copied a billion times reaches the
reducer as one row per task.

Of a group, the row with the most code points in its original text stays, then
the one with the smallest id.  A null text counts as empty, and empty texts
form one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")


def normalised(text: Column) -> Column:
    """``text`` without spaces, tabs and line ends; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def content_hash(content: Column) -> Column:
    """The 128-bit hash of a normalised text."""
    return F.unhex(F.md5(content))


def _standing(doc_id: Column, text: Column) -> Column:
    """Orders the rows of a group; the smallest one stays.  Rows without an id come last."""
    return F.struct(-F.char_length(F.coalesce(text, F.lit(""))), doc_id.isNull(), doc_id)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: (doc_id, keep_id, group_size, kept, text_sha256).

    ``keep_id`` is the id of the row that stays, ``group_size`` the number of
    rows with the same content and ``text_sha256`` the hash of the normalised
    text.  Rows that repeat an id are members of their own; ``kept`` is true for
    each row that bears the id that stays.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.select("doc_id", _standing(F.col("doc_id"), F.col("text")).alias("standing"),
                       normalised(F.col("text")).alias("content"))
    rows = rows.withColumn("content_hash", content_hash(F.col("content")))
    groups = (rows.groupBy("content_hash", "content")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("standing").alias("best"))
              .select("content_hash", F.sha2("content", 256).alias("text_sha256"), "group_size",
                      F.col("best.doc_id").alias("keep_id")))
    members = rows.select("doc_id", "content_hash", F.sha2("content", 256).alias("text_sha256"))
    return (members.join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of copies, all its columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), normalised(F.col(text_column)).alias("content"),
                       _standing(F.col(id_column), F.col(text_column)).alias("standing"))
    return (rows.groupBy(content_hash(F.col("content")).alias("content_hash"), "content")
            .agg(F.min_by("row", "standing").alias("row"))
            .select("row.*"))
