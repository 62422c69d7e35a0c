"""Cleaning a training corpus, stage by stage.

Toxic documents go first, then those of low quality; one document of each group of near
duplicates stays, documents with evaluation passages go, and what is left is encoded.  Each
stage works on everything its predecessor kept, returns the columns of ``documents`` (the
last adds token ids) and is written as Parquet before the next one reads it.

The classifiers are learned from the labelled documents in the folder, leaving out the rows
that their operators hold back for measuring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import bpe, decontamination, near_duplicates, quality, toxicity
from reelcat.operators.keys import materialise


def _labelled(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def _reject(docs: DataFrame, scored: DataFrame, rejected: Column) -> DataFrame:
    """Rows of ``scored`` that aren't rejected, under the names that ``docs`` has."""
    return scored.where(~rejected).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])


def _plain(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with numbered column names, which no result can clash with, and the name of its text."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), f"c{docs.columns.index('text')}"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    lexicon = toxicity.fit_lexicon(*_labelled(spark, folder), ~toxicity.held_out())
    plain, text = _plain(docs)
    return _reject(docs, toxicity.score_toxicity(plain, lexicon, text), F.col("toxicity") >= 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    network = quality.fit_network(*_labelled(spark, folder), ~quality.held_out())
    plain, text = _plain(docs)
    return _reject(docs, quality.score_quality(plain, network, text), F.col("quality") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode_texts(docs, bpe.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, folder))
    return docs
