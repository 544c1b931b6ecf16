"""A bar table kept current by adding delivery batches to it.

Under ``root``, ``bars`` holds of every batch at least the latest valid delivery of each of its bars, and
``quarantine`` a folder for every merge with the lines that it rejected. The table is the latest delivery of every bar over
all batches. That is a maximum, so it doesn't matter in which order batches are merged, or whether one is
merged again after a stop: nothing has to be remembered about past merges, and no merge reads or
rewrites stored bars.

Bars are laid out by a hash of their ticker, so reading a few tickers reads a few folders. The lines that a merge rejects
get a folder of their own beside them, so that one pass over a batch stores all of it.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.schemas import BAR_COLUMNS, PRICE_FIELDS, PRICE_NUMBER_FIELDS
from barsift.session import complete_versions, new_version_path, path_exists
from barsift.sources.prices import DELIVERY_ORDER, checked_price_rows, parse_price_bars, quarantine_price_rows

KEY = ["ticker", "trade_date"]
STORED_SCHEMA = (
    "ticker string, trade_date date, " + ", ".join(f"{c} double" for c in PRICE_NUMBER_FIELDS)
    + ", received_at timestamp, source_file string, line_no long, batch string, merge string, bucket int"
)
REJECTED_SCHEMA = (
    "rejected struct<" + ", ".join(f"{c}: string" for c in [*PRICE_FIELDS, "reason"])
    + ">, received_at timestamp, source_file string, line_no long, batch string, merge string"
)


def latest_delivery(parsed: DataFrame, *also: str, values: list[str] | None = None) -> DataFrame:
    """Latest delivery per (ticker, trade_date) and any further key: its ``values`` (default: all of a bar) and delivery columns."""
    values = [c for c in BAR_COLUMNS if c not in KEY] if values is None else values
    best = F.max(F.struct(*DELIVERY_ORDER, *values)).alias("best")
    return parsed.groupBy(*KEY, *also).agg(best).select(
        *KEY, *also, *[F.col(f"best.{c}").alias(c) for c in values + DELIVERY_ORDER]
    )


class BarStore:
    """A mergeable bar table at ``root`` (any Hadoop-compatible path), in ``buckets`` ticker folders.

    ``buckets`` must stay the same for the life of a store.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.lines_path = f"{self.root}/bars"
        # folders of bars have numbers from 0, those of rejected lines negative ones
        self.bars_path = f"{self.lines_path}/bucket=[0-9]*"
        self.quarantine_path = f"{self.root}/quarantine"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("ticker"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        if not any(path_exists(self.spark, f"{self.lines_path}/bucket={n}") for n in range(self.buckets)):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", self.lines_path).parquet(self.bars_path)

    def latest(self, tickers: DataFrame | None = None, values: list[str] | None = None) -> DataFrame:
        """Every bar's latest delivery; with ``tickers`` (a column of that name), only theirs.

        ``values`` names the columns to read besides those of the delivery; few of them move far less data.
        """
        stored = self._stored()
        if tickers is not None:
            folders = [r[0] for r in tickers.select(self._bucket()).distinct().collect()]
            stored = stored.where(F.col("bucket").isin(folders)).join(tickers, "ticker", "left_semi")
        return latest_delivery(stored, values=values)

    def bars(self, tickers: DataFrame | None = None) -> DataFrame:
        """The bar table: ticker, trade_date, open..volume, received_at."""
        return self.latest(tickers).select(*BAR_COLUMNS, "received_at")

    def quarantine(self) -> DataFrame | None:
        """Rejected lines with their reason and batch; None before any merge.

        Only finished folders count. A batch that was merged again has its lines in several; one of them is read.
        """
        merges = complete_versions(self.spark, self.quarantine_path, "merge=")
        if not merges:
            return None
        lines = self.spark.read.option("basePath", self.quarantine_path).parquet(*merges)
        one = lines.groupBy("batch").agg(F.max("merge").alias("merge"))
        return lines.join(one, ["batch", "merge"], "left_semi").drop("merge")

    def merge(self, rows: DataFrame, batch: Column) -> DataFrame:
        """Merge raw price lines and return the bars (their key) that a line of theirs now fills.

        ``batch`` names each line's batch; lines of many batches can be merged by one job, and each batch
        is still combined and stored by itself. A batch that was stopped half-way, or merged before, can be merged
        again: its bars and rejected lines count once.
        """
        return self._filled_by(self.merge_lines(rows, batch, combine=True))

    def merge_lines(self, rows: DataFrame, batch: Column, combine: bool = False) -> Column:
        """Merge raw price lines as ``merge`` does, but return only the merge's name, for ``brought_by``.

        Every task stores the valid lines that it read. Which delivery of a bar counts is found when the table is read, over
        all batches at once, so each line moves between tasks only then. ``combine`` stores the latest delivery of each
        bar of a batch only. That moves all lines once more, and pays where bars are delivered many times and read often.

        Without ``combine``, the batch is read once: its rejected lines are stored beside its bars, and copied from there to
        the quarantine. If that stops in between, the batch is merged again, under a new name.
        """
        rows = rows.withColumn("batch", batch)
        quarantine = new_version_path(self.quarantine_path, "merge=")
        name = quarantine.rpartition("=")[2]
        merge, rejected = F.lit(name), -1 - (zlib.crc32(name.encode()) >> 1)
        if combine:
            quarantine_price_rows(rows).write.parquet(quarantine)
            lines, bucket = latest_delivery(parse_price_bars(rows, "batch"), "batch"), self._bucket()
        else:
            lines = checked_price_rows(rows, "batch")
            # with a folder for each merge, copying its rejected lines reads no bar and no earlier merge
            bucket = F.when(F.col("rejected").isNull(), self._bucket()).otherwise(rejected)
        # every task writes its part of each folder, so that the bars aren't moved to be written
        lines.withColumns({"merge": merge, "bucket": bucket}).write.mode("append").partitionBy("bucket").parquet(self.lines_path)
        if not combine:
            self._rejected_lines(f"{self.lines_path}/bucket={rejected}", merge).write.parquet(quarantine)
        return merge

    def _rejected_lines(self, folder: str, merge: Column) -> DataFrame:
        """The rejected lines that a merge stored in ``folder``, if any, as ``quarantine_price_rows`` gives them."""
        found = path_exists(self.spark, folder)
        stored = self.spark.read.schema(REJECTED_SCHEMA).parquet(folder) if found else self.spark.createDataFrame([], REJECTED_SCHEMA)
        return stored.where(F.col("merge") == merge).select(
            *[f"rejected.{c}" for c in PRICE_FIELDS], *DELIVERY_ORDER, "batch", "rejected.reason")

    def brought_by(self, merge: Column) -> DataFrame:
        """The bars (their key, maybe repeated) that came with a merge, also where a later delivery of them was stored already.

        Only the merge's own bars are read. To tell which of them count, ``merge`` compares all stored bars of their tickers.
        """
        return self._stored().where(F.col("merge") == merge).select(*KEY)

    def _filled_by(self, merge: Column) -> DataFrame:
        """The bars whose latest delivery came with a merge; the last one counts if several brought it."""
        tickers = self.brought_by(merge).select("ticker").distinct()
        return self.latest(tickers, ["merge"]).where(F.col("merge") == merge).select(*KEY)

    def compacted(self, root: str) -> BarStore:
        """A new store at ``root`` with only the latest delivery of each bar, as one batch."""
        new = BarStore(self.spark, root, self.buckets)
        new.add(self.latest(), "compacted")
        return new

    def add(self, latest: DataFrame, batch: str) -> None:
        """Add bars that already carry their delivery columns."""
        rows = latest.withColumn("batch", F.lit(batch)).withColumn("bucket", self._bucket())
        rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(self.lines_path)
