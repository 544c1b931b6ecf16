"""Ranked full-text search over all documents for a set of search texts.

A document's score for a search text is the sum over the text's words of the word's weight (rare words weigh
more) times how much the document is about the word (its frequency, damped and set against the document's
length). The product is the word's impact on the document.

Documents are cut into blocks. Within a block, every word has a list of the documents that hold it, highest impact
first. A search reads the lists of its words from the top, some way at a time. What it has read of a document is
the least that the document can score; adding the next impact of every list in which the document hasn't turned up
gives the most. Reading stops once no unread document can reach the k-th best score and the least and most of all
that still can are equal. The best of every block are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsift.llm.storage import stage, table
from barsift.llm.words import span_hashes, word_spans

#: Bytes of text whose words are hashed at a time, and list entries that one block of documents may have.
TEXT_AT_ONCE, BLOCK_ENTRIES = 1 << 20, 1 << 21
#: Entries read from each list at first; every further reading is twice as long.
FIRST_READ = 512
#: Stands for a missing doc_id.
NO_ID = np.iinfo(np.int64).min


def term_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every term: a run of ASCII letters, digits and other characters' bytes.
    Only the letters A to Z are read as small ones."""
    starts, ends = word_spans(data)
    return span_hashes(data.lower(), starts, ends), starts


def count_terms(wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its number of terms, and which of the ``wanted`` ones (sorted hashes) it has how often."""
    for batch in batches:
        texts = batch.column(1).fill_null("")
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.unique(np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), TEXT_AT_ONCE), "right"))
        for first, last in zip([0, *cuts[cuts > 0]], [*cuts[cuts > 0], len(sizes)]):
            if first == last:
                continue
            data = "\n".join(texts.slice(first, last - first).to_pylist()).encode("utf-8", "surrogatepass")
            begins = np.cumsum(np.append(0, sizes[first:last] + 1))
            hashes, starts = term_hashes(data)
            doc = np.searchsorted(begins, starts, "right") - 1
            term = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            hit = wanted[term] == hashes
            pairs, times = np.unique(doc[hit] * len(wanted) + term[hit], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(last - first + 1) * len(wanted)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, v.astype(np.int32)) for v in (pairs % len(wanted), times)]
            n = np.bincount(doc, minlength=last - first)
            yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(n), *lists], ["doc_id", "n", "terms", "times"])


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, ties included, and their exact scores.

    ``lists`` has every term's documents and impacts, highest first; impacts count ``weights`` times. Only scores
    from ``least`` (above 0) on matter.
    """
    low, met = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    read, step = np.zeros(len(lists), np.int64), FIRST_READ
    ahead = weights * [impacts[0] for _, impacts in lists]  # the highest impact that is still unread
    needed = np.ones(len(lists), bool)
    while True:
        for t in np.flatnonzero(needed & (ahead > 0)):
            docs, impacts = lists[t]
            part = slice(read[t], read[t] + step)
            low[docs[part]] += weights[t] * impacts[part]
            met[t, docs[part]] = True
            read[t] += step
            ahead[t] = weights[t] * impacts[read[t]] if read[t] < len(impacts) else 0
        step *= 2
        kth = max(least, np.partition(low, size - k)[size - k]) if size >= k else least
        if ahead.sum() >= kth:  # a document that no list has shown yet could still get in
            continue
        open_ = np.flatnonzero(low >= kth - ahead.sum())
        unmet = ~met[:, open_] & (ahead > 0)[:, None]
        rest = ahead @ unmet
        inside = low[open_] + rest >= kth
        if not rest[inside].any():
            return open_[inside], low[open_[inside]]
        needed = unmet[:, inside].any(1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents with at most about BLOCK_ENTRIES list entries: ids, lengths, then document, term and times of each entry."""
    def joined(part: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        t = pa.Table.from_batches(part).combine_chunks()
        terms, times = t["terms"].combine_chunks(), t["times"].combine_chunks()
        doc = np.repeat(np.arange(t.num_rows), terms.value_lengths().to_numpy(zero_copy_only=False))
        ids = pc.fill_null(t["doc_id"], int(NO_ID)).to_numpy()
        return ids, t["n"].to_numpy(), doc, terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)

    part, entries = [], 0
    for batch in batches:
        part.append(batch)
        entries += len(batch.column(2).flatten())
        if entries >= BLOCK_ENTRIES:
            yield joined(part)
            part, entries = [], 0
    if part and sum(b.num_rows for b in part):
        yield joined(part)


def search_blocks(searches: list[tuple[np.ndarray, np.ndarray]], n_terms: int, docs: int, words: int, k: int,
                  batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each search, given as its terms and their weights."""
    best = [np.zeros((2, 0), np.int64)] * len(searches)
    for ids, n, doc, term, times in blocks(batches):
        m = 75 + 25 * n * docs // words
        impact = 1_000_000_000 * times // (1000 * times + 12 * m[doc])
        order = np.lexsort((-impact, term))
        edges = np.searchsorted(term[order], np.arange(n_terms + 1))
        doc, impact = doc[order], impact[order]
        for s, (terms, weights) in enumerate(searches):
            here = edges[terms + 1] > edges[terms]
            if not here.any():
                continue
            lists = [(doc[a:b], impact[a:b]) for a, b in zip(edges[terms[here]], edges[terms[here] + 1])]
            known = best[s]
            least = -known[0, k - 1] if known.shape[1] == k else 1
            found, score = read_lists(lists, weights[here], len(ids), k, max(1, least))
            known = np.concatenate([known, [-score, ids[found]]], 1)
            best[s] = known[:, np.lexsort(known[::-1])[:k]]
    search = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
    score, doc_id = np.concatenate(best, 1) if best else np.zeros((2, 0), np.int64)
    yield pa.record_batch([pa.array(search), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(-score)], ["search", "doc_id", "score"])


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block: int = 20_000) -> DataFrame:
    """The ``k`` documents of the highest score above 0 for each item, as item_id, rank, doc_id, score.

    ``docs`` has doc_id (long) and text, ``items`` item_id and text; other columns are ignored. Equal scores go to
    the smaller doc_id, a missing one first. Null and empty texts match nothing, and items without a known term
    get no rows. Repeated documents count and are ranked each time; repeated items count once.

    Items are taken in blocks of about ``block``, whose words every task gets. Each block reads all documents once.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    parts = -(-items.count() // block)
    kind = dict(items.dtypes)["item_id"]
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        texts = [Counter(term_hashes(r.text.encode("utf-8", "surrogatepass"))[0].tolist()) for r in mine]
        wanted = np.array(sorted(set().union(*texts)), np.uint64)
        if not len(wanted):
            continue
        counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches, wanted=wanted: count_terms(wanted, batches), "doc_id long, n long, terms array<int>, times array<int>")
        counted = stage(counted.where("n > 0"), "terms")
        n_docs, n_words = counted.agg(F.count("*"), F.sum("n")).first()
        holders = np.zeros(len(wanted), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()])
        searches = []
        for text in texts:
            terms = np.searchsorted(wanted, np.array(list(text), np.uint64))
            weights = np.array(list(text.values()), np.int64) * weight[terms]
            searches.append((terms[weights > 0], weights[weights > 0]))
        found = counted.mapInArrow(
            lambda batches, given=(searches, len(wanted), n_docs, n_words, k): search_blocks(*given, batches),
            "search long, doc_id long, score long")
        order = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame([(s, r.item_id) for s, r in enumerate(mine)], f"search long, item_id {kind}")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.union(best.join(names, "search").select("item_id", "rank", "doc_id", "score"))
    return ranked


def ranked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that say most about each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
