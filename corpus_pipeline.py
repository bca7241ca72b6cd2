"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, documents, data folder) and returns what it keeps, with the columns of
the documents; the last one returns the pieces of the packed windows. The result of a stage is
stored before the next one starts, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.llm import decontaminate, language, ngram_join, packing, toxicity
from sensorcast.llm.tokens import read_tokenizer
from sensorcast.session import materialize
from sensorcast.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    labelled = spark.read.parquet(table_path(base_dir, "documents"))
    return language.drop_undetermined(docs, language.train(labelled))


def civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity.train(toxicity.labelled_documents(spark, base_dir)))


def distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest key."""
    return ngram_join.keep_one_of_each(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that give away benchmark passages."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents and pack their ids into windows of 4096 tokens."""
    return packing.pack(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", civil),
    ("near_duplicates", distinct),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name)
    return docs
