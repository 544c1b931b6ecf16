"""Dense global positions over a sorted table without funnelling it through one task.

``row_number()`` over an unpartitioned window moves every row into a single task. Instead the
table is range-partitioned on the sort keys (Spark samples the key distribution, so a value
shared by a third of the rows is still split on the later keys), sorted within partitions and
checkpointed, which pins the partitioning. A tiny per-partition count, one row per partition,
gives each partition its starting offset; it is the only thing broadcast, and its size is the
partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` (BIGINT, 1..N) numbering the rows in ``order``.

    ``order`` should be a total order (end with enough tie-breakers); rows tied on every key get
    distinct but arbitrary positions. The table is checkpointed into the session's checkpoint
    folder so the count pass and the numbering pass see the same partitions.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, position)
        .drop("_pid", "_mid", "_first", "_offset")
    )
