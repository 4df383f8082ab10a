"""The corpus pipeline: from raw `documents` to packed training sequences.

Each stage is a function of (spark, docs, data_dir) that works on all documents
the stage before kept; `data_dir` holds the labels and the benchmark. Between
stages the documents are written as Parquet and read again, so a lost executor
costs no earlier stage. All stages but the last return the columns of
`documents`; the last returns where each piece of text lies in the sequences.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from cargolens.llm.decontamination import drop_leaks
from cargolens.llm.near_duplicates import keep_one_of_each
from cargolens.llm.packing import pack_documents
from cargolens.llm.quality_rules import keep_good_documents
from cargolens.llm.secret_scan import fit_secret_net, redact_documents
from cargolens.sources.locations import materialize


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return redact_documents(docs, fit_secret_net(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the folder's `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
