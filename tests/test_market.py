"""Skyline, close names, co-movement, falls, level shifts, reversals and outages against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from barsift.operators import comovement, events, names, shapes, skyline
from barsift.operators.series import daily_returns
from barsift.plans import ingest, market
from tests.compare import assert_same


def bars_of(spark, series):
    """Bars with the given closes on successive days; the prices are made up for the test."""
    rows = [(t, dt.date(2018, 1, 1) + dt.timedelta(k), float(c)) for t, closes in series.items() for k, c in enumerate(closes) if c is not None]
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


def test_unbeaten_rows(spark):
    rng = random.Random(3)
    rows = [(k, *(float(rng.randrange(6)) for _ in range(3))) for k in range(300)] + [(900, None, 1.0, 1.0), (901, 9.0, float("nan"), 0.0)]
    beats = lambda a, b: a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3] and a[1:] != b[1:]
    want = {r[0] for r in rows[:300] if not any(beats(o, r) for o in rows[:300])}
    df = spark.createDataFrame(rows, "id long, gain double, risk double, price double")
    for parts in (1, 7):
        assert {r.id for r in skyline.unbeaten(df.repartition(parts), "gain", ("risk", "price")).collect()} == want
    assert skyline.unbeaten(df.limit(0), "gain", ("risk", "price")).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_close_names_equal_all_pairs(spark):
    rng = random.Random(8)
    found = {"".join(rng.choice("ab é") for _ in range(rng.randrange(26))) for _ in range(150)}
    for name in list(found)[:80]:  # and the same with a few letters changed
        at = sorted(rng.randrange(len(name) + 1) for _ in range(3))
        found |= {name[: at[0]] + "b" + name[at[0] :], name[: at[1]] + name[at[1] + 1 :], name[: at[0]] + "a" + name[at[1] + 1 :]}
    want = {(a, b, d) for a, b in itertools.combinations(sorted(found), 2) if (d := edits(a, b)) <= max(len(a), len(b)) // 5}
    got = [tuple(r) for r in names.close_names(spark.createDataFrame([(n,) for n in [*found, None]], "name string")).collect()]
    assert {(*sorted(r[:2]), r[2]) for r in got} == want and len(got) == len(want) > 50


def test_similar_company_names(spark, data_root):
    folder = str(data_root / "sf0.1")
    records = spark.read.parquet(f"{folder}/asset_records.parquet").select("name", "symbol").distinct().collect()
    key = lambda r: (r.name, r.symbol is not None, r.symbol or "")
    plain = lambda n: re.sub(r"\s+", " ", n.lower()).strip()
    entries = sorted((r for r in records if r.name is not None), key=key)
    want = []
    for a, b in itertools.combinations(entries, 2):
        x, y = plain(a.name), plain(b.name)
        limit = max(len(x), len(y)) // 5
        if abs(len(x) - len(y)) <= limit and (d := edits(x, y)) <= limit:
            want.append((a.symbol, a.name, b.symbol, b.name, d))
    got = market.similar_company_names(spark, folder)
    assert_same((got.columns, [tuple(r) for r in got.collect()]), (["symbol_a", "name_a", "symbol_b", "name_b", "distance"], want))
    assert want


def test_most_correlated_equal_all_pairs(spark, data_root):
    bars = ingest.load_price_bars(spark, str(data_root / "sf0.01"))
    rows = bars.where("trade_date <= '2020-04-01'").select("ticker", "trade_date", "close").collect()
    days = sorted({r.trade_date for r in rows})[-251:]
    returns = {}
    for ticker in {r.ticker for r in rows}:
        own = {r.trade_date: r.close for r in rows if r.ticker == ticker}
        prices = [next((own[d] for d in sorted(own, reverse=True) if d <= day and own[d] > 0), None) for day in days]
        change = [(b - a) / a for a, b in zip(prices, prices[1:])] if prices[0] is not None else []
        if sum(d in own for d in days) >= 200 and len(set(change)) > 1:
            returns[ticker] = change
    want = []
    for t in returns:
        others = sorted((-np.corrcoef(returns[t], returns[o])[0, 1], o) for o in returns if o != t)[:10]
        want += [(t, n + 1, o, -c) for n, (c, o) in enumerate(others)]
    vectors = comovement.return_vectors(bars)
    for block in (2000, 7):
        got = comovement.most_correlated(vectors, block=block)
        assert_same((got.columns, [tuple(r) for r in got.collect()]), (["ticker", "position", "other_ticker", "correlation"], want))
    assert len(returns) > 10 and comovement.most_correlated(vectors.limit(0)).count() == 0


def test_falls_are_the_same_however_a_series_is_cut(spark):
    rng = random.Random(1)
    series = {f"T{n}": [rng.choice([None, 0, 1, 2, 3, 4, 5, 6]) for _ in range(rng.choice([1, 5, 40]))] for n in range(40)}
    series |= {"UP": [1, 2, 2, 3], "DOWN": [4, 2, 1], "LEVEL": [5, 3, 5, 1, 5, 6]}
    bars = bars_of(spark, series)
    whole = events.merge_highs(events.highs_and_lows(bars))
    want = sorted(map(tuple, whole.collect()))
    for size in (3, 11):
        cut = events.highs_and_lows(bars).withColumn("piece", F.floor(F.unix_date("high_date") / size))
        pieces = events.merge_highs(cut, "piece").withColumn("larger", F.floor(F.col("piece") / 2))
        assert sorted(map(tuple, events.merge_highs(events.merge_highs(pieces.drop("piece"), "larger").drop("larger")).collect())) == want
    day = lambda k: dt.date(2018, 1, 1) + dt.timedelta(k)
    found = {r.ticker: tuple(r)[1:] for r in events.deepest_falls(bars).collect()}
    assert found["UP"] == (0.0, None, None, None) and found["DOWN"] == (-0.75, day(0), day(2), None)
    assert found["LEVEL"] == (-0.8, day(0), day(3), day(4))


def cost(values):
    return 1 + float(((values - values.mean()) ** 2).sum())


def test_cheapest_division_equals_full_search():
    rng = np.random.default_rng(2)
    for size in [1, 2, 3, 8, 30, 60] * 4:
        values = np.cumsum(rng.choice([0, 0, 0, 0, 1.5, -2], size)) + rng.normal(0, rng.choice([0.1, 0.8]), size)
        best = [0.0]
        for end in range(1, size + 1):
            best.append(min(best[start] + cost(values[start:end]) for start in range(end)))
        cuts = events.cheapest_division(values)
        assert abs(sum(cost(part) for part in np.split(values, cuts)) - best[-1]) < 1e-9
    assert events.cheapest_division(np.array([])) == []


def test_a_split_is_a_level_shift(spark):
    bars = bars_of(spark, {"SPLIT": [100, 101, 99, 100] * 5 + [0] + [50, 51, 49, 50] * 5, "CALM": [10, 10.1] * 9})
    (row,) = events.level_shifts(bars).collect()
    assert (row.ticker, row.shift_date, round(row.level_before), round(row.level_after), row.day_change) == ("SPLIT", dt.date(2018, 1, 22), 100, 50, -0.5)


def test_reversals_equal_a_search_by_pattern(spark):
    rng = random.Random(6)
    series = {}
    for n in range(60):
        price, closes = 100.0, [100.0]
        for _ in range(120):
            price *= 1 + rng.choice([-0.05, 0.001, 0.001, -0.002, 0.0, 0.05, 0.02])
            closes.append(price)
        series[f"T{n}"] = closes
    series["ZERO"] = [10, 0, 5, 4, 4, 4, 4, 5]
    want = []
    for t, c in series.items():
        r = [(b - a) / a if a else None for a, b in zip(c, c[1:])]
        kinds = "".join("-" if x is None else "F" if x <= -0.03 else "C" if -0.01 <= x <= 0.01 else "R" if x >= 0.03 else "-" for x in r)
        for m in re.finditer("(F+)(C{3,})(R+)", kinds):
            a, b, d, e = m.start(1), m.start(2), m.start(3), m.end(3)
            day = lambda k: dt.date(2018, 1, 2) + dt.timedelta(k)
            want.append((t, day(a), day(b), day(d), day(e - 1), (c[b] - c[a]) / c[a], (c[e] - c[d]) / c[d]))
    got = events.price_reversals(bars_of(spark, series))
    assert_same((got.columns, [tuple(r) for r in got.collect()]), (got.columns, want))
    assert len(want) > 20


def test_most_similar_stretches_equal_a_full_search(spark):
    rng = random.Random(12)
    series = {f"T{n}": [rng.choice([0, 1, 1, 2, 3, 4]) for _ in range(rng.choice([3, 12, 40, 60]))] for n in range(12)}
    series |= {"FLAT": [2] * 30, "COPY": [5 * c for c in series["T1"]]}
    bars = bars_of(spark, series)
    length, ahead, rows = 4, 2, {}
    for r in bars.where("close > 0").orderBy("trade_date").collect():
        rows.setdefault(r.ticker, []).append((r.trade_date, r.close))

    def shape(part):
        values = np.array([c for _, c in part])
        return (values - values.mean()) / values.std() if values.std() else None

    want = []
    for t, s in rows.items():
        mine = shape(s[-length:]) if len(s) >= length else None
        matches = []
        for o, other in rows.items() if mine is not None else ():
            for k in range(len(other) - length - ahead + 1):
                theirs, after = shape(other[k : k + length]), other[k + length - 1 + ahead]
                if theirs is not None and after[0] < s[-length][0]:
                    end = other[k + length - 1]
                    matches.append((round(float(np.linalg.norm(mine - theirs)), 6), -end[0].toordinal(), o, end[0], (after[1] - end[1]) / end[1]))
        if matches:
            distance, _, o, end, change = min(matches)
            want.append((t, s[-1][0], o, end, distance, change))
    for block in (10_000, 3):
        got = shapes.similar_past_stretches(shapes.price_series(bars, dt.date(2030, 1, 1)).repartition(3), length, ahead, block)
        assert_same((got.columns, [tuple(r) for r in got.collect()]), (got.columns, want))
    assert len(want) > 5


def test_few_stretches_are_compared_in_full(monkeypatch):
    rng = np.random.default_rng(4)  # random walks made up for the test
    closes = np.exp(np.cumsum(rng.normal(0, 0.02, (60, 1000)), 1)) * 50
    wanted = shapes.shapes(np.exp(np.cumsum(rng.normal(0, 0.02, (40, 20)), 1)))
    best = shapes.BestMatches(wanted, np.full(40, 990), 5)
    groups, in_reach, compared = shapes.near_groups, best.in_reach, []
    monkeypatch.setattr(shapes, "near_groups", lambda points: groups(points, 50))
    monkeypatch.setattr(best, "in_reach", lambda *bounds: compared.append(in_reach(*bounds)) or compared[-1])
    names = np.array([f"T{n:02}" for n in range(60)], object)
    for part in (slice(0, 30), slice(30, 60)):
        best.add(names[part], np.full(30, 1000), np.tile(np.arange(1000), 30), closes[part].ravel())
    every = np.concatenate([shapes.shapes(np.lib.stride_tricks.sliding_window_view(c, 20)[:966]) for c in closes])
    want = [np.sqrt(((every - w) ** 2).sum(1)).min() for w in wanted]
    assert np.abs(best.distance - want).max() < 1e-6
    assert 0 < sum(map(len, compared)) * 50 < 0.3 * len(every) * len(wanted)


def test_return_vectors_make_no_object_per_bar(spark):
    bars = bars_of(spark, {f"T{n}": [5 + (k * n) % 7 for k in range(300)] for n in range(1, 4)})  # made up for the test
    vectors = comovement.return_vectors(bars)
    assert vectors.count() == 3 and "MapInArrow" in vectors._jdf.queryExecution().toString()
