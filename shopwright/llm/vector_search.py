"""Exact search for the vectors with the highest inner product.

Vectors are cut into blocks of consecutive rows. Each block keeps its vectors as one matrix
(its forward index) and, for every component, the smallest and the largest value in the
block. The sum over components of the larger of query x smallest and query x largest bounds
every score in the block. A query visits its blocks in descending order of this bound and
stops when the bound falls below its k-th best score so far.

Queries are packed into bounded groups and vectors into bounded shards; each pair of group
and shard is one task-sized unit of work, whose best scores are then ranked per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 256
#: A shard is one stretch of vectors that a query group visits in one task.
SHARD_BLOCKS = 16
GROUP_QUERIES = 1024
#: Scaled components are held within this size, and scores within 64 bits.
LARGEST = 1 << 62
#: Products of whole numbers are exact in floating point below this sum.
EXACT_SUM = 1 << 53

#: The five best candidates of each query by comparing all pairs.
NEAREST_VECTORS_SQL = """
WITH scaled AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM scaled q JOIN scaled c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``vec_id, v`` with whole-number components; vectors that are null or hold a null or non-finite component are left out."""
    x = F.col(vector_column).cast("array<double>")
    usable = F.forall(x, lambda c: F.coalesce(c - c == F.lit(0.0), F.lit(False)))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), c * scale))))
    return vectors.where(F.col(id_column).isNotNull() & usable).select(F.col(id_column).cast("long").alias("vec_id"), F.size(x).alias("dims"), whole.alias("v"))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Consecutive vectors of equal dimension as blocks of up to ``size`` rows: ``dims, ids, matrix``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for d in np.unique(dims):
                own = batch.filter(pa.array(dims == d))
                for at in range(0, own.num_rows, size):
                    part = own.slice(at, size)
                    ids, values = (np.asarray(x, "<i8").tobytes() for x in (part.column(0), part.column(2).flatten()))
                    yield pa.RecordBatch.from_arrays([pa.array([d], pa.int32()), pa.array([ids], pa.binary()), pa.array([values], pa.binary())], ["dims", "ids", "matrix"])

    return rows.mapInArrow(pack, "dims int, ids binary, matrix binary")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in floating point where that is exact, and one by one where 64 bits may not hold them."""
    largest = np.outer(np.abs(a).max(1, initial=0).astype("f8"), np.abs(b).max(1, initial=0).astype("f8")) * a.shape[1]
    if largest.max(initial=0) < EXACT_SUM:
        return (a.astype("f8") @ b.T.astype("f8")).astype("i8")
    found, limits = a @ b.T, np.iinfo("i8")
    for i, j in zip(*np.nonzero(largest >= LARGEST), strict=True):
        exact = sum(x * y for x, y in zip(a[i].tolist(), b[j].tolist(), strict=True))
        found[i, j] = min(max(exact, limits.min + 2), limits.max)
    return found


def best_in_shard(q_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> pd.DataFrame:
    """The k best candidates of each query in one shard, visiting blocks in the order of their bounds."""
    low, high = (np.stack([f(m, axis=0) for _, m in blocks]).astype("f8") for f in (np.min, np.max))
    positive, negative = np.maximum(queries, 0).astype("f8"), np.minimum(queries, 0).astype("f8")
    # A little slack covers the rounding of very large sums.
    bounds = positive @ high.T + negative @ low.T + (positive @ np.abs(high).T - negative @ np.abs(low).T) * 1e-12
    bounds = np.maximum(bounds, float(np.iinfo("i8").min))
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo("i8").min + 1
    score, found = np.full((len(q_ids), k), none), np.full((len(q_ids), k), np.iinfo("i8").max)
    going = np.arange(len(q_ids))
    for step in range(len(blocks)):
        visit = order[going, step]
        open_ = (score[going, -1] == none) | (bounds[going, visit] >= score[going, -1])
        going, visit = going[open_], visit[open_]
        for b in np.unique(visit):
            rows, (ids, matrix) = going[visit == b], blocks[b]
            new = products(queries[rows], matrix)
            new_ids = np.broadcast_to(ids, new.shape)
            new = np.where(new_ids == q_ids[rows, None], none, new)
            every, every_ids = np.hstack([score[rows], new]), np.hstack([found[rows], new_ids])
            best = np.lexsort((every_ids, -every), axis=1)[:, :k]
            score[rows], found[rows] = np.take_along_axis(every, best, 1), np.take_along_axis(every_ids, best, 1)
    row, place = np.nonzero(score > none)
    return pd.DataFrame({"query_id": q_ids[row], "vec_id": found[row, place], "score": score[row, place]})


def unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, "<i8"), np.frombuffer(row.matrix, "<i8").reshape(-1, row.dims) if row.dims else np.zeros((len(row.ids) // 8, 0), "i8")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query.

    Components become ``floor(scale * x)``, held within 62 bits; scores are exact, and held within 64 bits. Equal scores go to the smaller id; a query never
    meets rows with its own id, and has fewer than ``k`` rows where there are fewer
    candidates. Vectors that are null, have no id or hold a null or non-finite component
    take no part, and vectors meet only others of their own length. A repeated candidate
    counts as often as it occurs; of a repeated query id the smallest vector is used.
    """
    asked = scaled_vectors(queries, id_column, vector_column, scale).groupBy("vec_id").agg(F.min(F.struct("dims", "v")).alias("q"))
    asked = asked.select("vec_id", "q.dims", "q.v").persist()
    n_groups = max(1, -(-asked.count() // GROUP_QUERIES))
    n_shards = max(1, -(-vectors.count() // (BLOCK_ROWS * SHARD_BLOCKS)))
    groups = packed(asked.repartition(n_groups), GROUP_QUERIES).select("*", F.spark_partition_id().alias("query_group"), F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
    blocks = packed(scaled_vectors(vectors, id_column, vector_column, scale), BLOCK_ROWS)
    blocks = blocks.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(n_shards)).cast("int")).select("*", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("query_group"))

    def visit(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        for group in asked.itertuples():
            own = [unpacked(row) for row in stored[stored.dims == group.dims].itertuples()]
            found += [best_in_shard(*unpacked(group), own, k)] if own else []
        return pd.concat(found)

    keys = ["query_group", "shard"]
    best = groups.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(visit, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best candidates among all embeddings for every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
