"""From raw documents to packed training sequences.

Documents of poor quality go, then all but one of each group of near duplicates, then
passages that an earlier document already holds. What is left is packed into sequences.
Each stage takes (spark, docs, data folder); the folder holds the quality labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import near_duplicates, packing, quality, repeats
from churnwise.llm.byte_bpe import default_vocabulary
from churnwise.llm.jobs import documents, new_folder
from churnwise.plans.tables import table_path
from churnwise.session import share_package


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    share_package(spark)
    network = quality.fit_network(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return (quality.with_quality(docs, network).where(F.col("score") >= quality.ACCEPTED)
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all but one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, new_folder(spark, "near_duplicates"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that a document with a smaller id already holds."""
    rest = repeats.remove_repeats(docs, new_folder(spark, "repeats")).withColumn("text", repeats.remaining_text())
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, new_folder(spark, "packing"), default_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before wrote."""
    docs, folder = documents(spark, sf_dir), new_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
