"""The vectors with the highest inner products, found exactly for many queries at once.

Scores are never stored or sorted as a whole. Every pass scores all rows against the queries and counts the
scores of each query in a few hundred bins. The counts of all tasks together tell which bin holds the
query's k-th best score; the next pass cuts only that bin into finer ones, until it holds a single value. A last
pass then returns the rows at or above that value. A task reports at most k bins or rows per query, so neither
many rows nor many equal ones gather anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsift.llm.storage import stage, table
from barsift.session import scratch_path

#: Bins that one pass cuts a range of scores into, as a power of two.
BIN_BITS = 8
#: Scores computed at a time within a task.
SCORES_AT_ONCE = 1 << 21
#: Below every score: marks the query's own row.
OWN = -(1 << 62)


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``embedding`` as ``vector``: every component times ``scale``, rounded down.

    Rows whose embedding is null or holds a null or non-finite component are left out.
    """
    usable = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.where(usable).select("vec_id", whole.alias("vector"))


def matrix(vectors: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), kind)
    out[np.arange(width) < sizes[:, None]] = values
    return out


class Narrowing:
    """One block of queries with what is known of each one's k-th best score: it is ``low`` or up to the
    width of the bins above it, and ``rank`` scores of that range are still wanted."""

    def __init__(self, queries: pa.Table, width: int, reach: float, k: int):
        ids = queries["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        self.k, self.width, self.ids = k, width, ids[order]
        # doubles add up whole numbers exactly below 2^53 and are much faster
        self.kind = np.float64 if reach < 2**53 else np.int64
        self.vectors = matrix(queries["vector"].combine_chunks(), width, self.kind)[order]
        span = min(int(reach) + 1, -OWN - 2)
        self.low = np.full(len(ids), -span)
        self.rank = np.full(len(ids), k)
        self.shift = (2 * span).bit_length()

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Blocks of (queries, ids of rows, scores); the score of a query with its own row is ``OWN``."""
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1), self.width, self.kind)
            step = max(1, SCORES_AT_ONCE // len(ids))
            for first in range(0, len(self.ids), step):
                part = slice(first, first + step)
                found = (self.vectors[part] @ rows.T).astype(np.int64)
                own = np.flatnonzero(np.isin(ids, self.ids[part]))
                if len(own):
                    found[self.ids[part][:, None] == ids] = OWN
                yield part, ids, found

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of scores by query and bin, from the highest bin down to where a query's rank is reached."""
        bins = self.bins
        counts = np.zeros((len(self.ids), bins), np.int64)
        for part, _, found in self.scores(batches):
            at = (found - self.low[part, None]) >> self.shift
            query = np.arange(len(found))[:, None] * bins
            inside = (at >= 0) & (at < bins)
            counts[part] += np.bincount((at + query)[inside], minlength=len(found) * bins).reshape(-1, bins)
        above = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
        query, at = np.nonzero((counts > 0) & (above < self.rank[:, None]))
        yield pa.record_batch([pa.array(query), pa.array(at), pa.array(counts[query, at]), pa.array(self.rank[query])],
                              ["query", "bin", "n", "rank"])

    def narrow(self, rows: DataFrame) -> None:
        """One pass over all rows that cuts every query's range into bins and keeps the one with its k-th score."""
        bits = min(self.shift, BIN_BITS)
        self.shift, self.bins = self.shift - bits, 1 << bits
        counts = rows.mapInArrow(self.histogram, "query long, bin long, n long, rank long")
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        kth = (
            counts.groupBy("query", "bin").agg(F.sum("n").alias("n"), F.first("rank").alias("rank"))
            .withColumn("above", F.sum("n").over(down) - F.col("n"))
            .where("above < rank and above + n >= rank").select("query", "bin", "above").toArrow()
        )
        query = kth["query"].to_numpy()
        self.low[query] += kth["bin"].to_numpy() << self.shift
        self.rank[query] -= kth["above"].to_numpy()

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows at or above each query's k-th score, at most k of a task per query."""
        kept = np.zeros((3, 0), np.int64)
        for part, ids, found in self.scores(batches):
            query, row = np.nonzero((found >= self.low[part, None]) & (found > OWN))
            new = np.stack([query + part.start, -found[query, row], ids[row]])
            kept = np.concatenate([kept, new], 1)
            if kept.shape[1] > SCORES_AT_ONCE:
                kept = self.first_of_each(kept)
        query, score, row = self.first_of_each(kept)
        yield pa.record_batch([pa.array(self.ids[query]), pa.array(row), pa.array(-score)], ["query_id", "vec_id", "score"])

    def first_of_each(self, kept: np.ndarray) -> np.ndarray:
        kept = kept[:, np.lexsort(kept[::-1])]
        start = np.searchsorted(kept[0], kept[0])
        return kept[:, np.arange(kept.shape[1]) - start < self.k]


def most_similar(queries: DataFrame, rows: DataFrame, k: int = 5, block: int = 16_384) -> DataFrame:
    """The ``k`` rows of the highest inner product with each query, as query_id, rank, vec_id, score.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers). A query isn't compared with
    rows of its own vec_id. Equal scores go to the smaller vec_id; a query with fewer rows gets them all. A shorter
    vector counts as ending in zeros. Scores must lie within 2^62 of 0. Other columns are ignored, and so are
    rows without vec_id or vector. A repeated row counts each time; queries must have different vec_ids.

    Queries are sent to the tasks in blocks of about ``block``, so their number isn't bounded by memory.
    """
    spark = rows.sparkSession
    given = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows = rows.where(given).select("vec_id", "vector")
    queries = queries.where(given).select("vec_id", "vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest, width = rows.agg(F.max(length), F.max(F.size("vector"))).first()
    count, reach, wide = queries.agg(F.count("*"), F.max(length), F.max(F.size("vector"))).first()
    path, blocks = scratch_path(spark, "similar"), -(-count // block)
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    found.write.parquet(path)
    for number in range(blocks if longest is not None else 0):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if not mine.num_rows:
            continue
        search = Narrowing(mine, max(width, wide), longest * reach, k)
        while search.shift:
            search.narrow(rows)
        rows.mapInArrow(search.best, found.schema).write.mode("append").parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        spark.read.schema(found.schema).parquet(path).withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def similar_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The nearest embeddings of every row whose vec_id ``every`` divides."""
    vectors = stage(integer_vectors(table(spark, folder, "embeddings")), "vectors")
    return most_similar(vectors.where(F.col("vec_id") % every == 0), vectors, k)
