"""Shards whose files hold narrow ranges of several metadata columns at once.

Each column is cut into ranges of about equal numbers of rows. A Hilbert curve through the grid of
these ranges visits neighbouring cells one after the other, so equal runs along it stay compact in
every column and a reader can skip most files by their minimum and maximum values.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsift.llm.storage import stage, table
from barsift.operators.ordering import with_global_position


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates below 2 to the ``bits``.

    From the coarsest bit down, the orientation of the cell that holds the point is undone in the lower
    bits; the remaining bits, read across the dimensions as a Gray code, are the position.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            flip = (x[axis] & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[axis] ^= swap
    gray = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            gray = gray << 1 | x[axis] >> level & 1
    shift = 1
    while shift < bits * len(x):
        gray ^= gray >> shift
        shift *= 2
    return gray


def text_cuts(rows: DataFrame, name: str, cells: int) -> list[str]:
    """Values at which a text column is cut into at most ``cells`` ranges of about equal numbers of rows.

    If it has no more values than that, each is a range of its own. Equal values are counted before they are moved;
    only the cuts reach the driver.
    """
    counts = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    counts = stage(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-counts")
    few = [r.value for r in counts.select("value").limit(cells).collect()]
    if len(few) < cells:
        return sorted(few)
    before = Window.orderBy("part")
    parts = counts.groupBy("part").agg(F.sum("n").alias("all")).withColumn("start", F.sum("all").over(before) - F.col("all"))
    total = parts.agg(F.sum("all")).first()[0]
    end = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = counts.join(F.broadcast(parts), "part").select("value", "n", end.alias("end"))
    cell = lambda rank: F.floor(rank * cells / total)
    return sorted(r.value for r in placed.where(cell(F.col("end") - 1) > cell(F.col("end") - F.col("n") - 1)).select("value").collect())


def text_cells(values: pa.Array, cuts: list[str]) -> np.ndarray:
    """The range of each text; null is in the first."""
    coded = values.dictionary_encode()
    cells = np.array([bisect_right(cuts, v) for v in coded.dictionary.to_pylist()] + [0])
    return cells[coded.indices.fill_null(len(cells) - 1).to_numpy(zero_copy_only=False)]


def hilbert_shards(rows: DataFrame, dimensions: list[str], shards: int, bits: int = 6, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Rows are put in order of the Hilbert curve through ``dimensions`` (numbers or texts; null comes
    first), then of ``ties``, and cut into runs whose lengths differ by one at most. Fewer rows than
    shards leave the last shards empty. The order is found on the cluster; only the ranges' bounds,
    2 to the ``bits`` values per dimension, reach the driver.
    """
    kinds = dict(rows.dtypes)
    texts = [kinds[d] == "string" for d in dimensions]
    dims = [f"_d{k}" for k in range(len(dimensions))]
    ranked = rows.withColumns({k: F.col(d) if text else F.col(d).cast("double") for k, d, text in zip(dims, dimensions, texts)})
    parts = [k / 2**bits for k in range(1, 2**bits)]
    numbers = [k for k, text in zip(dims, texts) if not text]
    found = ranked.agg(F.count("*"), *(F.percentile_approx(k, parts, 10_000).alias(k) for k in numbers)).first()
    cuts = [text_cuts(ranked, k, 2**bits) if text else np.unique(np.array(found[k] or [], float)) for k, text in zip(dims, texts)]
    own = rows.columns

    def cells(column: pa.Array, cuts: np.ndarray | list[str], text: bool) -> np.ndarray:
        if text:
            return text_cells(column, cuts)
        values = column.to_numpy(zero_copy_only=False)
        return np.where(np.isnan(values), 0, np.searchsorted(cuts, values, "right"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = [cells(batch.column(k), c, text) for k, c, text in zip(dims, cuts, texts)]
            curve = pa.array(hilbert_index(np.stack(grid, 1), bits))
            yield pa.record_batch([*(batch.column(c) for c in own), curve], [*own, "_curve"])

    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes) + ", _curve long"
    order = [F.col("_curve"), *(F.col(t) for t in ties)]
    placed = with_global_position(ranked.mapInArrow(place, schema), order, "_position")
    size, longer = divmod(found[0], shards)
    at, edge = F.col("_position") - 1, longer * (size + 1)
    cut = lambda long, short: F.when(at < edge, long).otherwise(short).cast("long")
    after = at - edge
    return placed.withColumns({
        "shard": cut(F.floor(at / (size + 1)), longer + F.floor(after / max(size, 1))).cast("int"),
        "slot": cut(at % (size + 1), after % max(size, 1)),
    }).drop("_position", "_curve")


def write_shards(docs: DataFrame, placed: DataFrame, key: str, path: str) -> None:
    """Write ``docs`` as Parquet, one folder per shard, in the order of the slots given by ``placed``."""
    (
        docs.join(placed.select(key, "shard", "slot"), key)
        .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shards for all documents of a data folder by source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang",
    )
    placed = hilbert_shards(docs, ["source", "lang", "size"], shards, ties=("text_crc32", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang")
