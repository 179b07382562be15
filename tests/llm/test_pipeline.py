"""The corpus pipeline from raw documents to sequences, with odd rows in every stage."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_pack_what_is_left(spark, tiny_dir, tmp_path):
    given = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    # Made-up odd rows: no text, an empty text, and exact copies of some documents.
    odd = given.limit(2).withColumns({"doc_id": F.col("doc_id") + 10_000_000, "text": F.lit(None).cast("string")})
    empty = odd.withColumns({"doc_id": F.col("doc_id") + 100, "text": F.lit("")})
    copies = given.withColumn("doc_id", F.col("doc_id") + 20_000_000)
    docs, sizes = given.unionByName(odd).unionByName(empty).unionByName(copies), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, tiny_dir).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == given.columns
            assert docs.join(before.select("doc_id"), "doc_id", "left_anti").isEmpty()
            sizes.append(docs.count())
    good, single, _ = sizes
    assert 0 < single <= good / 2 + 4
    assert docs.select("doc_id").distinct().count() == before.count()
    for _, pieces in docs.toPandas().sort_values("offset").groupby("sequence_id"):
        assert pieces["length"].sum() <= 2048
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()][:-1]


def test_stages_take_an_empty_table(spark, tiny_dir):
    none = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, tiny_dir).count() == 0, name
