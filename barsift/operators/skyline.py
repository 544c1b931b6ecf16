"""Rows that no other row beats on several numbers at once."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unbeaten_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unbeaten rows of a stream sorted by its last three columns, of which less is better.

    Rows that could beat the current one have come before it. Of their second and third numbers only the
    lowest combinations matter: a staircase that falls in the third as it rises in the second.
    """
    second, third, last, stays = [], [], None, True
    for batch in batches:
        keep = []
        for row in zip(*(batch.column(k).to_pylist() for k in (-3, -2, -1))):
            if row != last:  # equal rows don't beat each other
                _, b, c = last = row
                at = bisect_right(second, b)
                stays = at == 0 or third[at - 1] > c
                if stays:
                    first = bisect_left(second, b)
                    end = first
                    while end < len(third) and third[end] >= c:
                        end += 1
                    second[first:end], third[first:end] = [b], [c]
            keep.append(stays)
        yield batch.filter(pa.array(keep, pa.bool_()))


def unbeaten(rows: DataFrame, high: str, low: tuple[str, str]) -> DataFrame:
    """Rows that no other row beats: none is at least as high in ``high`` and as low in both of ``low``, and
    better in one. Rows with a null or NaN among the three are left out; rows equal in all three stay together.

    Every task first drops what its own rows beat. What is left, usually a few rows per task, is then compared
    in one sorted stream.
    """
    order = ["_high", "_low0", "_low1"]
    numbers = {"_high": -F.col(high).cast("double"), **{f"_low{k}": F.col(c).cast("double") for k, c in enumerate(low)}}
    left = rows.withColumns(numbers)
    for name in order:
        left = left.where(F.col(name).isNotNull() & ~F.isnan(name))
    own = left.sortWithinPartitions(*order).mapInArrow(unbeaten_in_order, left.schema)
    return own.repartition(1).sortWithinPartitions(*order).mapInArrow(unbeaten_in_order, left.schema).drop(*order)
