"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet before the next stage reads it. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import bpe, line_dedup, mixing, near_dedup, toxicity
from postlens.llm.shipping import ship_package
from postlens.sources.store import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model fitted on the labels in ``folder``."""
    ship_package(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; ``n_chars`` follows the text."""
    ship_package(spark)
    left = line_dedup.drop_repeated_lines(docs).select("row.*", "text")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id. Of equal rows one stays."""
    ship_package(spark)
    rest = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rest, "doc_id", "left_anti").select(docs.columns).dropDuplicates()


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small languages weigh more; every document stays."""
    ship_package(spark)
    mixer, _ = mixing.fit_mix(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")))
    return mixing.mix(docs, mixer)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to."""
    ship_package(spark)
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_languages),
    ("bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; results of stages go to the shared checkpoint folder."""
    ship_package(spark)
    work = os.path.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(work, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
