"""From raw documents to encoded training data.

Each stage works on all documents that the one before kept, and its result is
written under the cluster's shared folder and read again, so a lost executor
or a restarted driver never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import contamination, pieces, pseudonyms, quality, similarity
from paddock.session import work_dir

PSEUDONYM_KEY = "PSEUDONYM_KEY"


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(spark, docs, data_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-equal ones."""
    return similarity.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def hide_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data. The key comes from the environment variable ``PSEUDONYM_KEY``; without it, a random one is drawn."""
    return pseudonyms.pseudonymize_column(docs, os.environ.get(PSEUDONYM_KEY))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece numbers of every document."""
    return pieces.encode(docs, pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)))


STAGES = [
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("pseudonyms", hide_persons),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the id, ``tokens`` and ``n_tokens`` of those kept."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
