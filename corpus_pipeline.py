"""From raw documents to packed training sequences.

Five stages: drop documents that a language model of trusted text finds unusual,
take out boilerplate lines, keep one document of each group of near duplicates, take
out passages that stand in several documents, and pack what is left into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlens.llm.boilerplate import drop_boilerplate
from boardlens.llm.language_model import classify, trusted_documents
from boardlens.llm.near_duplicates import drop_near_duplicates
from boardlens.llm.packing import pack_documents
from boardlens.llm.repeated_passages import drop_repeated_passages
from boardlens.llm.steps import written
from boardlens.sources.tables import table_path


def like_input(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the stage's input, with n_chars brought up to date."""
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(docs.columns)


def reject_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose perplexity is unusual for their language; the model learns from labelled good ones."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return classify(docs, trusted_documents(docs, labels)).where("kept").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that a source repeats on many of its documents."""
    return like_input(drop_boilerplate(docs), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    return drop_near_duplicates(docs)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages that stand more than once."""
    return like_input(drop_repeated_passages(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048, one row for each piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", reject_junk),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("substring dedup", drop_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
