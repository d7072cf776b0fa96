"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), where docs are the documents that the stage
before has kept and folder holds the other tables, and returns documents with the
same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropledger.llm.decontaminate import without_benchmark
from dropledger.llm.language import known_language
from dropledger.llm.mixing import mixed
from dropledger.llm.repeated_words import without_repeated_words
from dropledger.llm.similar import one_of_each_group
from dropledger.session import work_root


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; null texts and texts without letters go."""
    return known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document has; documents of which nothing is left go."""
    kept = without_repeated_words(docs).where("text != ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; documents may occur twice."""
    return mixed(docs)


STAGES = [
    ("language", language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written to the work folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
