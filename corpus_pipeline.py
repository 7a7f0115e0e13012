"""The training-corpus pipeline: from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents left
by the step before, and the folder of input tables.  All but the last return
documents with their original columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.decontamination import remove_leaks
from cuvee.llm.jobs import tokenizer_file
from cuvee.llm.near_duplicates import drop_near_duplicates
from cuvee.llm.packing import pack_documents
from cuvee.llm.personal_data import remove_personal_data
from cuvee.llm.toxicity import drop_toxic
from cuvee.session import ensure_checkpoint_dir


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with n_chars as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that are mostly benchmark."""
    return _measured(remove_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return _measured(remove_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack similar documents into sequences of token ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents, each written as Parquet and read again by the next."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
