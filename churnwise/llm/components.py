"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Rows (node, component), the component being its smallest node, for each node of an edge.

    ``edges`` has two longs, a and b. Alternating large-star and small-star steps hang
    every node on the smallest one it can see until all hang on their component's
    smallest. Each step is written under ``folder``. No neighbourhood is gathered in
    one row, so a component may hold any share of the nodes.
    """
    spark, before = edges.sparkSession, None
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    for number in range(100):
        links.write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = seen.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = hung.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        links = (hung.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    raise RuntimeError("components did not settle")
