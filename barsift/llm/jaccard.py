"""Near-duplicate documents: a chosen-path join on the Jaccard similarity of word n-grams.

Each distinct set of n-grams gets a min-hash sketch. From a common root, every set follows the
branches that two sampled sketch positions name, so similar sets tend to take the same branches.
Sets that end up in one bucket are compared exactly. Buckets that stay large are split further
as long as that sets pairs apart. Independent runs are added until the target recall is reached.

What still shares a large bucket is mostly copies of one text with small changes. They form a family: all lie so
near a common centre that every two of them must be similar, so their links are counted, not compared. Only the
other sets of such a bucket meet all its members, block by block.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsift.llm.storage import stage, table
from barsift.llm.words import BASE, mix, run_hashes, word_hashes

POSITIONS = 64
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (POSITIONS, 1), dtype=np.uint64) | np.uint64(1)


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted 64-bit hashes; a shorter text is one n-gram."""
    return np.unique(run_hashes(word_hashes(text), words))


def sketch(ngrams: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(ngrams), 4096):
        least = np.minimum(least, (ngrams[None, start : start + 4096] * _SEEDS).min(1))
    return (least >> np.uint64(32)).astype(np.uint32)


def branch(paths: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Follow two branches from each path: (sets, paths) becomes (sets, 2 * paths).

    The path itself samples the two positions; their values in the set's sketch name the branches.
    """
    first = paths % np.uint64(POSITIONS)
    second = (first + np.uint64(1) + (paths >> np.uint64(33)) % np.uint64(POSITIONS - 1)) % np.uint64(POSITIONS)
    out = []
    for position in (first, second):
        value = np.take_along_axis(sketches, position.astype(np.int64), 1).astype(np.uint64)
        out.append(mix(mix(paths + position) * np.uint64(BASE) + value))
    return np.concatenate(out, 1)


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    A pair stays together below a node unless both branches fail; s solves s = 1 - (1 - similarity * s)^2.
    """
    met = (2 * similarity - 1) / similarity**2
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def _sketches(batch: pa.RecordBatch) -> np.ndarray:
    raw = b"".join(batch.column("sketch").to_pylist())
    return np.frombuffer(raw, np.uint32).reshape(-1, POSITIONS)


def centre(members: pa.Table) -> pa.Table:
    """The n-grams that more than half of a family's sampled sets hold."""
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in members.column("ngrams")]
    grams, times = np.unique(np.concatenate(sets), return_counts=True)
    return pa.table({"family": members.column("family")[:1], "centre": pa.array([grams[2 * times > len(sets)].tobytes()], pa.binary())})


def _links(rows: Iterator[dict], similarity: float) -> Iterator[tuple[int, int, int]]:
    """Compare the sets of one bucket: (node, least node linked to it here, documents it links to).

    Pairs that also share an earlier bucket are left to that one, so every pair counts once. Pairs of one family
    are counted elsewhere.
    """
    rows = list({r["node"]: r for r in rows}.values())
    n, here = len(rows), rows[0]["path"]
    sets = [np.frombuffer(r["ngrams"], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        common = np.zeros((2, 2))
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        common = np.zeros((n, n), np.float32)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(n), sizes)
        shared = times[column] > 1
        row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
            a, b = np.searchsorted(column, (start, start + 2048))
            part = np.zeros((n, 2048), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    block = np.array([r["block"] for r in rows])
    if rows[0]["low"] != rows[0]["high"]:
        linked &= block[:, None] != block[None, :]
    counted: dict[tuple, list[int]] = {}
    for k, r in enumerate(rows):
        for path in r["paths"]:
            if path < here:
                counted.setdefault(("path", path), []).append(k)
        if r["family"] is not None:
            counted.setdefault(("family", r["family"]), []).append(k)
    for members in counted.values():
        if len(members) > 1:
            linked[np.ix_(members, members)] = False
    if not linked.any():
        return
    nodes = np.array([r["node"] for r in rows])
    count = linked @ np.array([r["copies"] for r in rows])
    label = nodes.copy()
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            break
        label = least
    for k in np.flatnonzero(count).tolist():
        yield int(nodes[k]), int(label[k]), int(count[k])


def components(links: DataFrame) -> DataFrame:
    """The least node of each node's connected component: (node, other) becomes (node, label).

    Labels spread along links and then jump to their own label's label, which halves the distance.
    """
    both = stage(links.union(links.select("other", "node")).distinct(), "links")
    labels = both.groupBy("node").agg(F.min("other").alias("label")).select("node", F.least("node", "label").alias("label"))
    labels = stage(labels, "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("around"))
        spread = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "around").alias("mid"))
        above = labels.select(F.col("node").alias("mid"), F.col("label").alias("above"))
        moved = stage(spread.join(above, "mid", "left").select("node", "old", F.least("mid", "above").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.999,
                    depth: int = 4, deepest: int = 7, bucket: int = 1000) -> DataFrame:
    """Classes of documents (doc_id, text) linked by a similarity of at least ``similarity``.

    Returns doc_id, class_id (the least doc_id reached through links) and n_links (other documents
    that reach the similarity). Case and punctuation don't count. Texts without a word are one
    another's copies; a null text counts as empty. Rows without doc_id get a null class and no links.
    Rows that share a doc_id are copies or, where texts differ, members of one class.
    """
    runs = runs_for(recall, similarity)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                sets = [ngram_set(t.as_py(), words) for t in part.column("text")]
                keys = [int(mix(s * np.uint64(BASE)).sum(dtype=np.uint64) ^ np.uint64(len(s))) - (1 << 63) for s in sets]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "set_key": pa.array(keys, pa.int64()),
                                       "sketch": pa.array([sketch(s).tobytes() for s in sets], pa.binary())})

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketches(batch)
            paths = np.tile(mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(BASE)), (len(sketches), 1))
            for _ in range(depth):
                paths = branch(paths, sketches)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(paths.ravel().view(np.int64)), paths.shape[1])
            yield pa.record_batch({"node": batch.column("node"), "paths": lists.cast(pa.list_(pa.int64()))})

    def deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = branch(batch.column("path").to_numpy().view(np.uint64)[:, None], _sketches(batch))
            yield pa.record_batch({"node": pa.array(np.repeat(batch.column("node").to_numpy(), 2)),
                                   "parent": pa.array(np.repeat(batch.column("path").to_numpy(), 2)),
                                   "path": pa.array(paths.ravel().view(np.int64))})

    def with_ngrams(rows: DataFrame) -> DataFrame:
        """``rows`` (node and more) with the n-grams of their documents."""
        names = [*rows.columns, "ngrams"]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    sets = pa.array([ngram_set(t.as_py(), words).tobytes() for t in part.column("text")], pa.binary())
                    yield pa.record_batch([*part.columns[:-1], sets], names)

        named = docs.join(rows, docs.doc_id == rows.node).select(*rows.columns, "text")
        return named.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField("ngrams", T.BinaryType())]))

    def near_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for own, middle in zip(batch.column("ngrams"), batch.column("centre")):
                own, middle = (np.frombuffer(x.as_py(), np.uint64) for x in (own, middle))
                common = len(np.intersect1d(own, middle, assume_unique=True))
                # distances add up at most, so two sets within half the allowed distance are similar
                near.append(common >= (1 + similarity) / 2 * (len(own) + len(middle) - common))
            yield batch.select(["node", "family"]).filter(pa.array(near, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for k in range(0, batch.num_rows, 100) for r in batch.slice(k, 100).to_pylist())
        found = []
        for _, members in itertools.groupby(rows, lambda r: (r["path"], r["low"], r["high"])):
            found += _links(members, similarity)
            if len(found) > 10_000:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "other", "links"])
                found = []
        if found:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "other", "links"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stage(docs.mapInArrow(read, "doc_id long, set_key long, sketch binary"), "prints")
    sets = stage(
        prints.where("doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch")),
        "sets",
    )
    level = sets.select("node", "sketch").mapInArrow(start, "node long, paths array<long>").select("node", F.explode("paths").alias("path"))
    found = []
    for at in range(depth, deepest + 1):
        sizes = stage(
            level.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1"),
            "buckets",
        )
        large = sizes.where(F.col("n") > bucket)
        last = at == deepest or large.isEmpty()
        ready = sizes
        if not last:
            parts = level.join(large.select("path"), "path").join(sets.select("node", "sketch"), "node").mapInArrow(
                deeper, "node long, parent long, path long")
            pairs = parts.groupBy("parent", "path").count().groupBy("parent").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs"))
            # splitting near copies only multiplies the work: they stay in one bucket, compared in blocks
            apart = stage(pairs.join(large, F.col("parent") == F.col("path")).where("pairs < 0.6 * n * n").select("parent"), "apart")
            ready = sizes.join(apart, F.col("parent") == F.col("path"), "left_anti")
        # buckets with the same members would compare the same pairs: one of them is enough
        ready = ready.groupBy("n", "who").agg(F.min("path").alias("path"))
        found.append(level.join(ready.select("path", "n"), "path"))
        if last or apart.isEmpty():
            break
        level = parts.join(apart, "parent").select("node", "path")
    met = stage(reduce(DataFrame.union, [f.select("node", "path", "n") for f in found]), "met")
    crowded = met.where(F.col("n") > bucket)
    # the largest bucket of a set names the family that it may belong to; some 50 of its sets give the centre
    # ids are written first: Spark then knows their size and need not shuffle the texts to meet a short list
    homes = crowded.groupBy("node").agg(F.max(F.struct("n", "path")).alias("home"))
    homes = stage(homes.select("node", F.col("home.path").alias("family"), "home.n"), "homes")
    some = stage(homes.where(F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), F.floor(F.col("n") / 50))) == 0).drop("n"), "some")
    centres = stage(with_ngrams(some).groupBy("family").applyInArrow(centre, "family long, centre binary"), "centres")
    families = stage(
        with_ngrams(homes.drop("n")).join(centres, "family").select("node", "family", "ngrams", "centre")
        .mapInArrow(near_centre, "node long, family long").distinct(),
        "families",
    )
    main = crowded.join(families, "node").groupBy("path", "family").count()
    main = stage(main.groupBy("path").agg(F.max(F.struct("count", "family")).alias("main")), "main")
    placed = met.join(families, "node", "left").join(main, "path", "left")
    # blocks of other sets come first and meet all blocks; those of the bucket's main family meet only them
    inside = F.coalesce(F.col("family") == F.col("main.family"), F.lit(False))
    size = F.coalesce("main.count", F.lit(0))
    others, own = (F.ceil(x / bucket).cast("int") for x in (F.col("n") - size, size))
    place = F.xxhash64("node")
    block = F.when(inside, others + F.pmod(place, F.greatest(own, F.lit(1)))).otherwise(F.pmod(place, F.greatest(others, F.lit(1)))).cast("int")
    members = (
        placed.select("node", "family", "path", block.alias("block"), F.when(inside, others).otherwise(others + own).alias("meets"))
        .where("meets > 0").groupBy("node", "family").agg(F.collect_set(F.struct("path", "block", "meets")).alias("buckets"))
        .join(sets.select("node", "copies"), "node")
    )
    rows = (
        with_ngrams(members)
        .select("node", "family", "copies", "ngrams", F.col("buckets.path").alias("paths"), F.explode("buckets").alias("b"))
        .select("node", "family", "copies", "ngrams", "paths", "b.path", "b.block", F.explode(F.sequence(F.lit(0), F.col("b.meets") - 1)).alias("with"))
        .select("node", "family", "copies", "ngrams", "paths", "path", "block",
                F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
        .repartition("path", "low", "high").sortWithinPartitions("path", "low", "high")
    )
    links = stage(rows.mapInArrow(compare, "node long, other long, links long"), "found")
    kin = families.join(sets.select("node", "copies"), "node")
    kin = kin.join(kin.groupBy("family").agg(F.min("node").alias("least"), F.sum("copies").alias("all")), "family")
    near = links.select("node", "other").union(kin.select("node", "least"))
    labels = components(near.where("node <> other"))
    known = (
        sets.select("set_key", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(labels, "node", "left").join(kin.select("node", "all"), "node", "left")
        .select("set_key", F.coalesce("label", "node").alias("class_id"),
                (F.coalesce("all", "copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    own = F.col("doc_id").isNotNull()
    return prints.select("doc_id", "set_key").join(known, "set_key", "left").select(
        "doc_id", F.when(own, F.col("class_id")).alias("class_id"), F.when(own, F.col("n_links")).otherwise(0).alias("n_links")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents of a data folder."""
    return near_duplicates(table(spark, folder, "documents"))
