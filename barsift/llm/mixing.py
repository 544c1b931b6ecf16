"""A training mix that takes a target number of words from each source.

Documents are grouped by the sources they belong to. A minimum-cost flow routes the groups' words to
the sources' quotas: taking a document once is free, and each repetition costs more than the last,
so documents are repeated only where a quota can't be met otherwise, and evenly.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsift.llm.storage import stage, table

WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: dict, weights: dict, most_repeats: int = 3) -> dict:
    """Divide the total of ``sizes`` by weight. Nothing gets more than ``most_repeats`` times its own
    size; what is over goes to the rest by weight."""
    left, open_, targets = float(sum(sizes.values())), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most_repeats * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def min_cost_flow(edges: list[tuple], source, sink) -> list[int]:
    """The flow on each edge (from, to, capacity, cost) of a cheapest flow as large as possible."""
    out: dict = {}
    room, cost, head = [], [], []
    for a, b, capacity, price in edges:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(x, []).append(len(head))
            head.append(y)
            room.append(r)
            cost.append(c)
    while True:
        distance, via, queue = {source: 0}, {}, deque([source])
        while queue:
            x = queue.popleft()
            for e in out.get(x, ()):
                if room[e] > 0 and distance[x] + cost[e] < distance.get(head[e], float("inf")):
                    distance[head[e]], via[head[e]] = distance[x] + cost[e], e
                    queue.append(head[e])
        if sink not in via:
            return room[1::2]
        path, x = [], sink
        while x != source:
            path.append(via[x])
            x = head[via[x] ^ 1]
        step = min(room[e] for e in path)
        for e in path:
            room[e] -= step
            room[e ^ 1] += step


def route(groups: dict[tuple, int], quotas: dict, most_repeats: int = 3) -> dict[tuple, int]:
    """Words to take from each group of documents, given the group's sources and size.

    The nth time that a document is taken costs n - 1 more than the time before.
    """
    edges = [("in", ("group", g), size, n * (n + 1) // 2) for g, size in groups.items() for n in range(most_repeats)]
    edges += [(("group", g), ("source", s), most_repeats * size, 0) for g, size in groups.items() for s in g]
    edges += [(("source", s), "out", quota, 0) for s, quota in quotas.items()]
    taken = dict.fromkeys(groups, 0)
    for (_, to, _, _), flow in zip(edges[: most_repeats * len(groups)], min_cost_flow(edges, "in", "out")):
        taken[to[1]] += flow
    return taken


def mix_sources(docs: DataFrame, weights=(1, 2, 3), most_repeats: int = 3, seed: int = 17, bins: int = 4096) -> DataFrame:
    """Words to take from each document of ``docs`` (doc_id, text, sources: an array of strings).

    Sources in code point order, null last, weigh ``weights`` in turn and share the size of the whole
    collection. Returns doc_id, size, source_size and target (of the first of the document's sources)
    and taken. Each group of documents with the same sources is taken whole as often as its routed
    words allow, then once more in a seeded order up to the last word, so one document at most is
    taken in part. Texts without words, or null, have size 0 and are taken 0 times; a document without
    sources belongs to the null source; repeated rows are documents of their own.

    Sizes by set of sources are summed on the cluster and only they reach the driver.
    """
    sources = F.array_sort(F.array_distinct(F.coalesce("sources", F.array(F.lit(None).cast("string")))))
    rows = stage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.when(F.size(sources) == 0, F.array(F.lit(None).cast("string"))).otherwise(sources).alias("sources"),
        ).withColumn("turn", F.xxhash64("doc_id", "size", F.lit(seed))),
        "sizes",
    )
    groups = {tuple(r[0]): r[1] for r in rows.groupBy("sources").agg(F.sum("size")).collect()}
    sizes: dict = {}
    for group, size in groups.items():
        for s in group:
            sizes[s] = sizes.get(s, 0) + size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total = sum(groups.values())
    targets = share_out(sizes, weigh, most_repeats)
    if (asked := sum(targets.values())) > total:  # a document of several sources counts in each of them
        targets = {s: t * total / asked for s, t in targets.items()}
    taken = route(groups, {s: round(t) for s, t in targets.items()}, most_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(list(g), sizes[g[0]], targets[g[0]], *divmod(taken[g], max(size, 1))) for g, size in groups.items()],
        "sources array<string>, source_size long, target double, whole long, rest long",
    )
    rows = rows.withColumn("bin", F.pmod("turn", F.lit(bins)))
    before = Window.partitionBy("sources").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("sources", "bin").agg(F.sum("size").alias("n")).select(
        "sources", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("sources", "bin").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    once_more = F.greatest(F.lit(0), F.least("size", F.col("rest") - reached))
    return (
        rows.join(offsets, ["sources", "bin"]).join(F.broadcast(plan), "sources")
        .select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + once_more).alias("taken"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document of a data folder for a mix of all its sources."""
    docs = table(spark, folder, "documents")
    return mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
