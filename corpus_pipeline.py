"""From raw documents to the tokens of a clean training corpus, in five stages.

Each stage takes (spark, docs, folder of the tables) and works on all documents that the one
before it kept; what it returns is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actigrid.llm.byte_pairs import encode_texts, rank_bytes
from actigrid.llm.decontamination import without_items
from actigrid.llm.language import documents_in_known_languages
from actigrid.llm.near_duplicates import without_near_duplicates
from actigrid.llm.quality import good_documents
from actigrid.llm.tables import discard, new_folder


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return documents_in_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_texts(docs, rank_bytes())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", no_benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table: each kept document's tokens.

    A stage's documents are deleted once the next stage has written its own.
    """
    docs, done = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if done:
            discard(spark, done)
        done = path
    return docs
