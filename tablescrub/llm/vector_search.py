"""Exact search for the k vectors of highest inner product with each query.

The components of all vectors are split into two parts, so each score is the sum of two
partial scores. Phase one ranks every block by one partial score and resolves the local
leaders; the best k-th score of any block is a cutoff that the answer cannot fall below.
Phase two takes the cutoff to all blocks and collects each entry whose score in either part
reaches half of it: no other entry can reach the sum. Phase three resolves those exactly
and ranks what the blocks return. Queries meet the rows block by block; nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.llm.tables import materialise
from tablescrub.sources.tables import read_table

#: Rows and queries per block.
ROWS, QUERIES = 8192, 1024

PACKED = "dims int, block int, ids binary, vectors binary, cutoffs binary"


def _pack(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of about ``size`` vectors of one length, as contiguous numbers."""
    blocks = max(1, -(-vectors.count() // size))
    keyed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("dims", F.size("vector"))

    def pack(table: pa.Table) -> pa.Table:
        column = lambda c: table.column(c).combine_chunks()
        flat = column("vector").flatten().to_numpy()
        row = {
            "dims": column("dims")[0].as_py(), "block": column("block")[0].as_py(), "ids": column("id").to_numpy().tobytes(),
            "vectors": flat.tobytes(), "cutoffs": column("cutoff").to_numpy(zero_copy_only=False).astype(np.float64).tobytes(),
        }
        return pa.Table.from_pylist([row], pa.schema([("dims", pa.int32()), ("block", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("cutoffs", pa.binary())]))

    return keyed.groupBy("dims", "block").applyInArrow(pack, PACKED)


def _arrays(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, ...]:
    """Query ids, query vectors, cutoffs, row ids and row vectors of a pair of blocks."""
    get = lambda c, kind: np.frombuffer(batch.column(c)[row].as_buffer(), kind)
    dims = batch.column("dims")[row].as_py()
    q, x = (get(c, np.int64).reshape(-1, dims) for c in ("query_vectors", "vectors"))
    bound = float(np.abs(q).max()) * float(np.abs(x).max()) * max(dims, 1) if dims else 0.0
    if bound < 2**53:  # then floating-point sums of the products are exact, and much faster
        q, x = q.astype(np.float64), x.astype(np.float64)
    return get("query_ids", np.int64), q, get("query_cutoffs", np.float64), get("ids", np.int64), x


def local_cutoffs(ids: np.ndarray, q: np.ndarray, row_ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that at least k other rows of the block reach; minus infinity if there are fewer."""
    half = q.shape[1] // 2
    partial = (q[:, :half] @ x[:, :half].T).astype(np.float64)
    own = ids[:, None] == row_ids[None, :]
    partial[own] = -np.inf
    if len(row_ids) - own.sum(1).max(initial=0) < k:
        return np.full(len(ids), -np.inf)
    take = min(len(row_ids), 4 * k)
    leaders = np.argpartition(partial, len(row_ids) - take, 1)[:, -take:]
    scores = np.matmul(x[leaders], q[:, :, None])[:, :, 0].astype(np.float64)
    scores[np.take_along_axis(own, leaders, 1)] = -np.inf
    return np.partition(scores, take - k, 1)[:, take - k]


def entries_above(ids: np.ndarray, q: np.ndarray, cutoffs: np.ndarray, row_ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, row, score) of the block's best k entries per query that reach its cutoff."""
    half = q.shape[1] // 2
    first, second = q[:, :half] @ x[:, :half].T, q[:, half:] @ x[:, half:].T
    share = cutoffs[:, None] / 2
    a, b = np.nonzero((first >= share) | (second >= share))
    score = first[a, b] + second[a, b]
    keep = (score >= cutoffs[a]) & (ids[a] != row_ids[b])
    a, b, score = a[keep], b[keep], score[keep].astype(np.int64)
    order = np.lexsort((row_ids[b], -score, a))
    a, b, score = a[order], b[order], score[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    return a[rank < k], b[rank < k], score[rank < k]


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, id, score): the k best rows for each query by integer inner product.

    Both tables hold (id long, vector array<long>). A row with the query's own id does not
    count; ties go to the smaller id; a query with fewer rows to compare gets them all.
    Vectors meet only those of their length; null ids, null and empty vectors, and vectors holding null take no part;
    exact repeats of a row count once. Empty tables give an empty result.
    """
    usable = lambda df: df.where("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)").select("id", "vector").distinct()
    queries, rows = materialise(usable(queries), "search-queries"), materialise(usable(rows), "search-rows")
    packed = materialise(_pack(rows.withColumn("cutoff", F.lit(0.0)), ROWS), "search-blocks")

    def paired(queries: DataFrame) -> DataFrame:
        """Every block of queries beside every block of rows of the same length."""
        own = _pack(queries, QUERIES).select("dims", *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "cutoffs")])
        aims = own.join(packed.select("dims", "block"), "dims")
        return aims.repartition("dims", "block", F.xxhash64("query_ids")).join(packed.drop("cutoffs"), ["dims", "block"])

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, q, _, row_ids, x = _arrays(batch, row)
                dims = pa.array(np.full(len(ids), q.shape[1], np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(ids), dims, pa.array(local_cutoffs(ids, q, row_ids, x, k))], ["id", "dims", "cutoff"])

    cutoffs = paired(queries.withColumn("cutoff", F.lit(0.0))).mapInArrow(bounds, "id long, dims int, cutoff double").groupBy("id", "dims").agg(
        # A query id may stand for several vectors; the lowest bound is safe for all.
        F.max("cutoff").alias("cutoff")
    )
    several = queries.groupBy("id", F.size("vector").alias("dims")).agg(F.count("*").alias("n"))
    safe = cutoffs.join(several, ["id", "dims"]).select("id", "dims", F.when(F.col("n") == 1, F.col("cutoff")).otherwise(F.lit(float("-inf"))).alias("cutoff"))
    aimed = materialise(queries.withColumn("dims", F.size("vector")).join(safe, ["id", "dims"]).select("id", "vector", "cutoff"), "search-cutoffs")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, q, cut, row_ids, x = _arrays(batch, row)
                a, b, score = entries_above(ids, q, cut, row_ids, x, k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(row_ids[b]), pa.array(score)], ["query_id", "id", "score"])

    found = paired(aimed).mapInArrow(entries, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantised(vectors: DataFrame, steps: int = 64) -> DataFrame:
    """(id, vector) with each component x as floor(steps * x); vectors with null or non-finite components are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(steps)) * x.cast("double")).cast("long"))
    return vectors.where(F.col("embedding").isNotNull() & ~odd).select(F.col("vec_id").alias("id"), whole.alias("vector"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best partners, among all vectors, of each vector whose id is divisible by 20."""
    vectors = quantised(read_table(spark, base_dir, "embeddings"))
    found = top_k(vectors.where("id % 20 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
