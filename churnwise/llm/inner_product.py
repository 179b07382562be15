"""Exact top-k search by integer inner product.

Candidates and queries are dealt into blocks of bounded size; each pair of blocks is one
task group. Inside, candidates come by descending length. Vectors are rotated onto the
singular directions of all candidates, so a few leading dimensions hold most of a
product, and Cauchy-Schwarz bounds the rest. Only pairs whose bound reaches a query's
k-th best score so far are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
STEP = 1024
HITS = "query_row long, query_id long, vec_id long, score long"


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Rows (vec_id, vector) with floor(scale * x) for each component x, taken as double.

    Null vectors and those with a null or non-finite component are left out.
    """
    x = lambda value: value.cast("double")
    usable = F.forall("embedding", lambda value: F.coalesce(
        ~F.isnan(x(value)) & (F.abs(x(value)) < float("inf")), F.lit(False)))
    return (embeddings.where(F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda value: F.floor(x(value) * scale)).alias("vector")))


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all rows, from one width x width matrix per partition."""
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = as_matrix(batch.column("vector"), width).astype(float)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.repeat(np.arange(width), width)),
                               pa.array(np.tile(np.arange(width), width)), pa.array(total.ravel())],
                              names=["i", "j", "value"])

    sums = vectors.mapInArrow(gram, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value"))
    matrix = np.zeros((width, width))
    for i, j, value in sums.collect():
        matrix[i, j] = value
    return np.linalg.eigh(matrix)[1][:, ::-1]


def best_in_block(queries: pa.Table, candidates: pa.Table, directions: np.ndarray, k: int) -> pa.Table:
    """The k best candidates of each query within one pair of blocks."""
    width, lead = len(directions), max(1, len(directions) // 2)
    q, c = as_matrix(queries["vector"], width), as_matrix(candidates["vector"], width)
    lengths = np.linalg.norm(c.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    c, lengths = c[order], lengths[order]
    c_rows, c_ids = candidates["row"].to_numpy()[order], candidates["vec_id"].to_numpy()[order]
    q_rows, q_lengths = queries["row"].to_numpy(), np.linalg.norm(q.astype(float), axis=1)
    # Products of doubles are exact below 2^53.
    exact = float if (q_lengths.max(initial=0) + 1) * (lengths.max(initial=0) + 1) < 2 ** 52 else np.int64
    q_exact, c_exact = q.astype(exact), c.astype(exact)
    q_turned, c_turned = q @ directions, c @ directions
    rest = lambda turned: np.linalg.norm(turned[:, lead:], axis=1)
    q_rest, c_rest = rest(q_turned), rest(c_turned)
    slack = 1e-9 * (q_lengths + 1) * (lengths.max(initial=0) + 1)
    least = np.full(len(q), -np.inf)
    held = (np.zeros(0, np.int64),) * 3          # query, candidate id, score
    for at in range(0, len(c), STEP):
        active = np.flatnonzero(q_lengths * lengths[at] + slack >= least)
        if not len(active):
            break
        part = slice(at, at + STEP)
        bound = (q_turned[active, :lead] @ c_turned[part, :lead].T
                 + np.outer(q_rest[active], c_rest[part]) + slack[active, None])
        open_pair = (bound >= least[active, None]) & (q_rows[active, None] != c_rows[part])
        columns = np.flatnonzero(open_pair.any(axis=0))
        scores = q_exact[active] @ c_exact[part][columns].T
        open_pair = open_pair[:, columns] & (scores >= least[active, None])
        row, column = np.nonzero(open_pair)
        query = np.concatenate([held[0], active[row]])
        ids = np.concatenate([held[1], c_ids[part][columns][column]])
        score = np.concatenate([held[2], scores[row, column].astype(np.int64)])
        by_rank = np.lexsort((ids, -score, query))
        query, ids, score = query[by_rank], ids[by_rank], score[by_rank]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < k
        least[query[rank == k - 1]] = score[rank == k - 1]
        held = query[keep], ids[keep], score[keep]
    return pa.table({"query_row": q_rows[held[0]], "query_id": queries["vec_id"].to_numpy()[held[0]],
                     "vec_id": held[1], "score": held[2]})


def top_products(embeddings: DataFrame, is_query: Column, folder: str, k: int = 5) -> DataFrame:
    """The k highest inner products of each query row with all other rows, ties to smaller ids.

    ``embeddings`` has vec_id and embedding; ``is_query`` is a condition on vec_id. Rows
    that share an id are searched and found one by one, rows without an id are left out,
    and other columns are ignored. The integer vectors are written under ``folder``.
    """
    spark = embeddings.sparkSession
    (integer_vectors(embeddings).where("vec_id is not null")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/vectors"))
    vectors = spark.read.parquet(f"{folder}/vectors")
    n, n_queries, width = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector"))).first()
    directions = principal_directions(vectors, width or 1)
    blocks = lambda rows, size: max(1, -(-rows // size))
    c_blocks, q_blocks = blocks(n, CANDIDATES_PER_BLOCK), blocks(n_queries, QUERIES_PER_BLOCK)
    dealt = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = vectors.select("*", dealt(c_blocks).alias("c_block"), every(q_blocks).alias("q_block"))
    queries = vectors.where(is_query).select("*", dealt(q_blocks).alias("q_block"), every(c_blocks).alias("c_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_in_block(left, right, directions, k)

    hits = (queries.groupBy("c_block", "q_block").cogroup(candidates.groupBy("c_block", "q_block"))
            .applyInArrow(search, HITS))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
