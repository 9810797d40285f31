"""From raw documents to packed training sequences, one stage after another.

Each stage reads the documents that the stage before it kept, and its result is
written before the next one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelkit.llm.decontamination import remove_contaminated
from parcelkit.llm.near_duplicates import drop_near_duplicates
from parcelkit.llm.packing import pack_documents
from parcelkit.llm.privacy import sanitise
from parcelkit.llm.quality import keep_good_documents
from parcelkit.session import checkpoint_dir
from parcelkit.sources.tables import read_table

# Similarity, in percent, from which one of two documents adds too little to be trained on.
SIMILAR_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, SIMILAR_PERCENT)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and words that disclose it."""
    return sanitise(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result is the packing plan."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
