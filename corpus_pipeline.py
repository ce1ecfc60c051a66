"""From raw documents to packed training sequences, in five stages.

Documents of low quality go, then exact copies, then all but one of each class of
near-duplicates.  The rest is mixed to the sources' target weights and packed
into sequences of token ids.  Each stage is stored before the next one reads it,
so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressorlens.llm.exact_dedup import drop_copies
from stressorlens.llm.mixing import mix_sources, plainness, repeat_documents, word_count
from stressorlens.llm.near_dedup import drop_near_duplicates
from stressorlens.llm.packing import pack_documents
from stressorlens.llm.quality import fit_quality, score_quality
from stressorlens.llm.queries import table, tokenizer_path
from stressorlens.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half, by trees grown on all labels."""
    model = fit_quality(docs, table(spark, tables_dir, "labels"))
    return score_quality(docs, model, score="quality_score").where("quality_score >= 0.5").drop("quality_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    size = word_count(F.col("text"))
    return repeat_documents(docs, mix_sources(docs, size, plainness(F.col("text"), size)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 4096."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed sequences' pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
