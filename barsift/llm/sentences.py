"""Passages repeated across documents, found as runs of successive sentences or as single long ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.llm.storage import stage, table
from barsift.llm.words import VISIBLE, span_hashes, word_spans

END_MARKS = np.isin(np.arange(256), list(b".!?"))
CLEANED = "doc_id long, text string, n_sentences long, removed array<struct<start:long,end:long>>"


def sentence_spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and number of words of each sentence.

    A sentence ends with a word that ends in a full stop, question or exclamation mark, or at a line's end.
    """
    starts, ends = word_spans(data, VISIBLE)
    if not len(starts):
        return starts, ends, starts
    raw = np.frombuffer(data, np.uint8)
    lines = np.cumsum(raw == 10)
    last = END_MARKS[raw[ends - 1]]
    last[:-1] |= lines[starts[1:]] > lines[starts[:-1]]
    last[-1] = True
    final = np.flatnonzero(last)
    first = np.concatenate([[0], final[:-1] + 1])
    return starts[first], ends[final], final - first + 1


def sentence_runs(data: bytes, length: int, least_words: int, long: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the first sentence, number of sentences, and hash, of each run.

    Runs are ``length`` sentences, or all of a text that has fewer, with at least ``least_words`` words,
    and single sentences of at least ``long`` words.
    """
    starts, ends, words = sentence_spans(data)
    total = np.concatenate([[0], np.cumsum(words)])
    length = max(1, min(length, len(starts)))
    count = max(0, len(starts) - length + 1)
    at = np.flatnonzero(total[length:][:count] - total[:count] >= least_words)
    size = np.full(len(at), length)
    if length > 1:
        single = np.flatnonzero(words >= long)
        at, size = np.concatenate([at, single]), np.concatenate([size, np.ones(len(single), int)])
    return at, size, span_hashes(data, starts[at], ends[at + size - 1]).view(np.int64)


def without(text: str, runs: list[dict], length: int, least_words: int, long: int, passage: int, whole: int) -> tuple[str, int, list[dict]]:
    """A text without the passages that the given runs make up, its number of sentences, and the code points
    removed.

    Of equal runs that are ``mine``, the first stays. Runs that the text doesn't have at that place are passed over.
    Runs that overlap or touch are one passage. It goes if it has ``passage`` words, or ``whole`` and is the whole text.
    """
    data = text.encode("utf-8", "surrogatepass")
    starts, _, words = sentence_spans(data)
    own = {(at, key): size for at, size, key in zip(*(x.tolist() for x in sentence_runs(data, length, least_words, long)))}
    first: dict[int, int] = {}
    for run in runs:
        if run["mine"]:
            first[run["hash"]] = min(run["at"], first.get(run["hash"], run["at"]))
    gone = np.zeros(len(starts) + 2, bool)
    for run in runs:
        if first.get(run["hash"]) != run["at"] or not run["mine"]:
            gone[run["at"] + 1 : run["at"] + 1 + own.get((run["at"], run["hash"]), 0)] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
    total = np.concatenate([[0], np.cumsum(words)])
    size = total[edges[:, 1]] - total[edges[:, 0]]
    edges = edges[(size >= passage) | (size >= whole) & (size == total[-1])]
    bounds = np.append(starts, len(data))
    points = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    kept, removed, at = [], [], 0
    for a, b in bounds[edges].tolist():
        kept.append(data[at:a])
        removed.append({"start": int(points[a]), "end": int(points[b])})
        at = b
    kept.append(data[at:])
    return b"".join(kept).decode("utf-8", "surrogatepass"), len(starts), removed


def remove_repeated_sentences(docs: DataFrame, length: int = 2, least_words: int = 6, long: int = 50, passage: int = 16,
                              whole: int = 12) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) passages of repeated runs of sentences, other than the first of each.

    Runs are ``length`` sentences, or all of a text that has fewer, with at least ``least_words`` words;
    a sentence of at least ``long`` words is a run of its own. The first of equal runs, by doc_id and
    place, stays. The others of a document are removed where they make up a passage of at least ``passage`` words,
    since texts share short phrases by chance, or a whole text of at least ``whole``. Returns every row as doc_id, text (what is left), n_sentences (before)
    and removed (code points, from each removed passage to the sentence that follows). A null text
    stays null. Rows without doc_id keep their text and don't count as occurrences; rows that share
    a doc_id are one document, so they don't repeat each other.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [sentence_runs((t or "").encode("utf-8", "surrogatepass"), length, least_words, long)
                         for t in part.column("text").to_pylist()]
                doc_ids = np.repeat(part.column("doc_id").to_numpy(), [len(at) for at, _, _ in found])
                yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()),
                                       "at": pa.array(np.concatenate([a for a, _, _ in found]), pa.int32()),
                                       "hash": pa.array(np.concatenate([h for _, _, h in found]), pa.int64())})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = []
                for doc_id, text, gone in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                    left, n, removed = without(text or "", gone or [], length, least_words, long, passage, whole)
                    rows.append((doc_id, None if text is None else left, n, removed))
                spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                kinds = (pa.int64(), pa.string(), pa.int64(), spans)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["doc_id", "text", "n_sentences", "removed"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stage(docs.where("doc_id is not null").mapInArrow(runs, "doc_id long, at int, hash long"), "sentence-runs")
    # a common run is counted before it is moved, and nothing needs all its places together: the join may be split
    repeated = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    run = F.struct("at", "hash", (F.col("doc_id") == F.col("first")).alias("mine"))
    gone = found.join(repeated, "hash").groupBy("doc_id").agg(F.collect_set(run).alias("runs"))
    return docs.join(gone, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(clean, CLEANED)


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a data folder without passages that an earlier document has."""
    return remove_repeated_sentences(table(spark, folder, "documents"))
