"""The corpus operators over whole tables: functions of a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact_dedup import copy_groups
from .html_text import extract_text
from .language import fit_languages, identify_languages
from .mixing import mix_sources, plainness, word_count
from .near_dedup import near_duplicate_classes
from .packing import pack_documents
from .phrases import collocations
from .quality import fit_quality, score_quality
from .search import top_k
from .substring_dedup import remove_repeated_passages
from .token_output import token_matrices
from .urls import judge_urls
from .whitening import whiten

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def id_remainder(divisor: int) -> Column:
    """A fixed fold of each document: the checksum of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has seen four of five folds."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder(5) == 0
    model = fit_languages(docs.where(~held_out))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by trees grown on the labels of two of three folds."""
    docs = table(spark, tables_dir, "documents")
    held_out = id_remainder(3) == 1
    model = fit_quality(docs, table(spark, tables_dir, "labels").where(~held_out))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the url rules and the path templates learned from them allow."""
    return judge_urls(table(spark, tables_dir, "pages"), allow=["com/", "www.example.com/en/"],
                      block=["example.com/en/", "net/es/", "net/fr/"])


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(table(spark, tables_dir, "documents"))


def unrepeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return (remove_repeated_passages(table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies up to white space, and which one of each group stays."""
    return copy_groups(table(spark, tables_dir, "documents"))


def token_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids with segment bounds and positions."""
    return token_matrices(table(spark, tables_dir, "documents"), tokenizer_path())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_path(), with_ids=False).drop("ids")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product of every twentieth embedding."""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weights 3, 1, 2."""
    docs = table(spark, tables_dir, "documents")
    size = word_count(F.col("text"))
    mix = mix_sources(docs, size, plainness(F.col("text"), size))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, tables_dir, "pages"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, with unit variance."""
    return whiten(table(spark, tables_dir, "embeddings"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most often."""
    return collocations(table(spark, tables_dir, "documents"))
