"""Turn a folder of documents into training tokens, one stored stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run``
writes as Parquet and reads back as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinlake.llm import bpe, decontamination, quality, secrets, simhash
from clinlake.llm.queries import vocabulary
from clinlake.llm.text import read_table
from clinlake.session import checkpoint_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from ``labels``."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, folder, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document as little-endian unsigned 32-bit integers; ``bpe.decode_tokens`` reads them."""
    return bpe.encode_texts(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scans", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; their results stay in a new folder under the shared checkpoint folder."""
    target = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
