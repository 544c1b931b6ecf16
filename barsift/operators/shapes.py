"""Earlier stretches of any price history that look most like a ticker's latest one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsift.operators.features import DEFAULT_AS_OF

PIECE = 400_000  # stretches that a task looks at together
GROUP = 500  # stretches that are compared or left out together
LEADING = 6  # coordinates that hold most of a shape's differences

MATCH_SCHEMA = "ticker string, last_bar int, match_ticker string, match_end int, distance double, next_return double"


def price_series(bars: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ticker its days (since 1970) and its closes above 0 up to ``as_of``, in order."""
    used = bars.where((F.col("close") > 0) & (F.col("trade_date") <= F.lit(as_of).cast("date")))
    series = used.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "close"))).alias("s"))
    return series.select("ticker", F.col("s.day").alias("days"), F.col("s.close").alias("closes"))


def shapes(parts: np.ndarray) -> np.ndarray:
    """Each row of closes with mean 0 and standard deviation 1; NaN where all are equal."""
    off = parts - parts.mean(1, keepdims=True)
    spread = np.sqrt((off * off).mean(1, keepdims=True))
    spread[(parts == parts[:, :1]).all(1)] = np.nan
    return off / spread


def waves(length: int) -> np.ndarray:
    """Cosine waves of growing frequency as columns. Shapes keep their distances in these coordinates, and the first tell most."""
    at, frequency = np.arange(length)[:, None] + 0.5, np.arange(1, length)
    return np.sqrt(2 / length) * np.cos(np.pi * at * frequency / length)


def near_groups(points: np.ndarray, size: int = GROUP) -> list[np.ndarray]:
    """Row numbers in groups of at most ``size`` that lie close together, from halving along the widest coordinate."""
    waiting, groups = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            groups.append(rows)
            continue
        own, half = points[rows], len(rows) // 2
        order = np.argpartition(own[:, np.argmax(own.max(0) - own.min(0))], half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return groups


class BestMatches:
    """The most similar stretch seen so far for each of some wanted shapes, which start on the days ``first``."""

    def __init__(self, wanted: np.ndarray, first: np.ndarray, ahead: int):
        self.wanted, self.first, self.ahead = wanted, first, ahead
        self.length = wanted.shape[1]
        self.waves = waves(self.length)
        self.points = (wanted @ self.waves).astype("float32")
        self.leading = np.ascontiguousarray(self.points[:, :LEADING].T)
        self.slack = 5e-6 * self.length  # more than single precision and rounded distances can hide
        self.distance = np.full(len(wanted), np.inf)
        self.end, self.change = np.zeros(len(wanted), int), np.zeros(len(wanted))
        self.ticker = np.full(len(wanted), "", object)

    def gaps(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Squared distance of every wanted shape from bounds on the leading coordinates."""
        total = np.zeros(len(self.wanted), "float32")
        for values, least, most in zip(self.leading, low, high):
            off = np.maximum(least - values, values - most)
            np.maximum(off, 0, out=off)
            off *= off
            total += off
        return total

    def in_reach(self, low: np.ndarray, high: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The wanted shapes that may have a match as good as their ``best`` product within the bounds."""
        return np.flatnonzero(self.length - self.gaps(low, high) / 2 >= best - self.slack)

    def add(self, tickers: np.ndarray, sizes: np.ndarray, days: np.ndarray, closes: np.ndarray) -> None:
        """Look at the series of ``tickers``, which follow one another in ``days`` and ``closes``.

        Stretches are grouped by shape. A group whose bounds are farther from a wanted shape than its best match is left out.
        """
        length, ahead = self.length, self.ahead
        starts = np.flatnonzero(np.arange(len(closes)) + length + ahead <= np.repeat(np.cumsum(sizes), sizes))
        if not len(starts):
            return
        windows = np.lib.stride_tricks.sliding_window_view(closes, length)
        points = (shapes(windows[starts]) @ self.waves).astype("float32")
        uneven = ~np.isnan(points[:, 0])
        starts, points = starts[uneven], points[uneven]
        after = days[starts + length - 1 + ahead]
        # two shapes' squared distance is 2 * length - 2 * their product, so the greatest product wins
        best = length - self.distance**2 / 2
        found = []

        def compare(group: np.ndarray, chosen: np.ndarray) -> None:
            products = points[group] @ self.points[chosen].T
            good = np.flatnonzero(products.max(0) >= best[chosen] - self.slack)
            chosen, products = chosen[good], products[:, good]
            products[after[group][:, None] >= self.first[chosen]] = -np.inf
            peak = products.max(0)
            good = np.flatnonzero((peak >= best[chosen] - self.slack) & (peak > -np.inf))
            chosen, products = chosen[good], products[:, good]
            best[chosen] = np.maximum(best[chosen], peak[good])
            at, query = np.nonzero(products >= best[chosen] - self.slack)
            found.append((chosen[query], group[at], products[at, query]))

        groups = near_groups(points[:, :LEADING]) if len(points) else []
        bounds = [(points[g, :LEADING].min(0), points[g, :LEADING].max(0)) for g in groups]

        new = np.flatnonzero(best == -np.inf)
        if len(new):  # a first match from the nearest group, so that most others can be left out
            least, nearest = np.full(len(new), np.inf), np.zeros(len(new), int)
            for k, (low, high) in enumerate(bounds):
                gap = self.gaps(low, high)[new]
                closer = gap < least
                least[closer], nearest[closer] = gap[closer], k
            for k in np.unique(nearest) if groups else ():
                compare(groups[k], new[nearest == k])
        for group, (low, high) in zip(groups, bounds):
            chosen = self.in_reach(low, high, best)
            if len(chosen):
                compare(group, chosen)
        if not found:
            return

        query, at, product = (np.concatenate(column) for column in zip(*found))
        near = product >= best[query] - self.slack
        query, start = query[near], starts[at[near]]
        distance = np.round(np.sqrt(((shapes(windows[start]) - self.wanted[query]) ** 2).sum(1)), 6)
        end, ticker = start + length - 1, tickers[np.searchsorted(np.cumsum(sizes), start, "right")]
        place = np.unique(ticker, return_inverse=True)[1]
        order = np.lexsort((place, -days[end], distance, query))
        order = order[np.unique(query[order], return_index=True)[1]]
        q, d, e, t = query[order], distance[order], end[order], ticker[order]
        same = d == self.distance[q]
        wins = (d < self.distance[q]) | same & ((days[e] > self.end[q]) | (days[e] == self.end[q]) & (t < self.ticker[q]).astype(bool))
        q, e = q[wins], e[wins]
        self.distance[q], self.end[q], self.ticker[q] = d[wins], days[e], t[wins]
        self.change[q] = (closes[e + ahead] - closes[e]) / closes[e]


def similar_past_stretches(series: DataFrame, length: int = 20, ahead: int = 5, block: int = 50_000) -> DataFrame:
    """For each ticker's last ``length`` closes the most similar earlier stretch of any ticker, and what came next.

    ``series`` comes from ``price_series``. Stretches are compared by shape: mean 0 and standard deviation 1; those
    of equal closes have none. A match and the ``ahead`` bars after it lie before the latest stretch. ``distance`` is
    Euclidean, to 6 decimals; the latest end wins among equals, then the first ticker. ``next_return`` is the change from
    the match's last close to that ``ahead`` bars later.

    The latest stretches, ``length`` numbers per ticker, go to all tasks in blocks of about ``block`` tickers. A
    task keeps only the best match of each, so series are read once per block and never meet.
    """
    blocks = -(-series.count() // block)
    latest = series.where(F.size("closes") >= length).select(
        "ticker", F.element_at("days", -length).alias("first"), F.element_at("days", -1).alias("last"),
        F.slice("closes", -length, length).alias("closes"))
    found = series.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for number in range(blocks):
        rows = latest.where(F.pmod(F.xxhash64("ticker"), F.lit(blocks)) == number).toArrow()
        wanted = shapes(rows["closes"].combine_chunks().flatten().to_numpy().reshape(-1, length))
        usable = np.flatnonzero(~np.isnan(wanted[:, 0]))
        names, first, last = (rows[c].to_numpy()[usable] for c in ("ticker", "first", "last"))

        def best(batches: Iterator[pa.RecordBatch], names=names, wanted=wanted[usable], first=first, last=last) -> Iterator[pa.RecordBatch]:
            top = BestMatches(wanted, first, ahead)
            for batch in batches:
                sizes = pc.list_value_length(batch.column("closes")).to_numpy()
                piece = np.cumsum(sizes) // PIECE
                for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(piece)) + 1) if len(sizes) else ():
                    part = batch.slice(rows[0], len(rows))
                    days, closes = (part.column(c).flatten().to_numpy() for c in ("days", "closes"))
                    top.add(part.column("ticker").to_numpy(zero_copy_only=False), sizes[rows], days, closes)
            hits = np.flatnonzero(top.distance < np.inf)
            columns = [names[hits], last[hits], top.ticker[hits], top.end[hits], top.distance[hits], top.change[hits]]
            types = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.float64(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in MATCH_SCHEMA.split(", ")])

        if len(names):
            found = found.union(series.mapInArrow(best, MATCH_SCHEMA))
    order = Window.partitionBy("ticker").orderBy("distance", F.desc("match_end"), "match_ticker")
    return found.withColumn("_n", F.row_number().over(order)).where("_n = 1").select(
        "ticker", F.date_from_unix_date("last_bar").alias("last_bar"), "match_ticker",
        F.date_from_unix_date("match_end").alias("match_end"), "distance", "next_return")
