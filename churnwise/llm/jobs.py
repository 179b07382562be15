"""Corpus jobs: functions of (spark, data folder) over the tables of a training corpus.

``documents`` has doc_id, text, lang and source; ``labels`` marks some documents'
quality; ``embeddings`` has vec_id and embedding.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (exact_repeats, importance, inner_product, license_scan, near_duplicates, packing, pieces,
                           quality, repeats, token_files)
from churnwise.llm.byte_bpe import default_vocabulary
from churnwise.plans.tables import table_path
from churnwise.session import share_package, work_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run alone, on storage that all executors share."""
    share_package(spark)
    return work_path(spark, name, uuid.uuid4().hex)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files; return where each lies, read back from the files."""
    index = token_files.write_token_files(documents(spark, data_dir), new_folder(spark, "token_files"),
                                          default_vocabulary())
    placed = token_files.id_checksums(token_files.with_stream_start(spark, index))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "position")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), new_folder(spark, "packing"),
                                  default_vocabulary())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases, identifier expressions and the freedom to reuse each document."""
    return license_scan.scan_licenses(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return inner_product.top_products(embeddings, F.col("vec_id") % 50 == 0,
                                      new_folder(spark, "inner_products"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a network fitted on labels outside the held-out fifth."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    texts = documents(spark, data_dir).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = quality.with_quality(texts, quality.fit_network(texts, labels))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate component; the smallest id of a component is kept."""
    found = near_duplicates.near_duplicate_groups(documents(spark, data_dir), new_folder(spark, "near_duplicates"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once 50-byte repeats of earlier documents are gone."""
    rest = repeats.remove_repeats(documents(spark, data_dir).select("doc_id", "text"),
                                  new_folder(spark, "repeats"))
    lengths = F.transform("removed", lambda run: run.length)
    return rest.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, with the digest of the text that they decode to."""
    found = pieces.encode_and_decode(documents(spark, data_dir), pieces.default_pieces())
    return found.select("doc_id", "n_tokens", "ids_crc32", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space; the smallest id stays.

    The corpus grows by ascending ids: the lower half of the ids is indexed first, and
    the upper half arrives as the next delivery.
    """
    docs = documents(spark, data_dir)
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    found = exact_repeats.mark_repeats(docs, new_folder(spark, "exact_repeats"), F.col("doc_id") <= F.lit(middle))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark texts."""
    target = spark.read.parquet(table_path(data_dir, "benchmark"))
    return importance.draw(documents(spark, data_dir), target, new_folder(spark, "importance"))
