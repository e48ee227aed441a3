"""Prepares a corpus for training, from raw documents to packed sequences.

Every stage takes ``(spark, docs, folder)`` and its result is written before the next one
reads it. All but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewatch.llm.bpe import read_vocabulary
from tidewatch.llm.decontamination import drop_contaminated
from tidewatch.llm.line_dedup import drop_repeated_passages
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.shared import read_table, stored
from tidewatch.llm.simhash import keep_one_of_each
from tidewatch.llm.toxicity import drop_toxic, train_on_folder


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are likely toxic; learns from the folder's labels."""
    return drop_toxic(docs, train_on_folder(spark, folder))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has, and counts characters anew."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs, distance=2, shingle=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into sequences of 2,048 tokens."""
    return pack_documents(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [("toxicity", toxicity), ("line_dedup", line_dedup), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
