"""Benchmark questions in documents, found even where numbers, names and units were changed.

Texts become templates: numbers, names and units turn into typed placeholders. Documents are
searched for windows of the benchmark's templates. A match counts if it covers enough of an item and
its placeholders were filled consistently: one name always stands for the same other name, and most
numbers and units for the same other value, as different ones may become equal by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.llm.storage import table
from barsift.llm.words import LETTERS, run_hashes, span_hashes, word_spans

NUMBER, NAME, UNIT = 1, 2, 3
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms tonne
tonnes ounce ounces pound pounds ml l litre litres liter liters gallon gallons second seconds minute
minutes hour hours day days week weeks month months year years percent degree degrees euro euros
dollar dollars cent cents
""".split()
SENTENCE_MARKS = np.isin(np.arange(256), list(b".!?:\n\""))


class Template(NamedTuple):
    """Tokens of a text: their hash, the kind of placeholder (0: a plain word), the hash of their own words. Also
    the hash of every single word."""

    tokens: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    words: np.ndarray


def _known(words: list[str]) -> np.ndarray:
    data = " ".join(words).encode()
    return np.sort(span_hashes(data, *word_spans(data)))


_UNIT_HASHES = _known(UNITS)


def template(text: str | None) -> Template:
    """A text's template. Case and punctuation don't count.

    A name is a capitalised word inside a sentence, a unit a word of UNITS right after a number.
    Successive words of one kind, as in 1,250.50 or in full names, make one placeholder.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    starts, ends = word_spans(data)
    words = span_hashes(data.lower(), starts, ends)
    if not len(words):
        return Template(words, np.zeros(0, np.int8), words, words)
    raw = np.frombuffer(data + b"\0", np.uint8)
    digits = np.concatenate([[0], np.cumsum((raw >= 48) & (raw <= 57))])
    marks = np.concatenate([[0], np.cumsum(SENTENCE_MARKS[raw])])
    number = digits[ends] - digits[starts] == ends - starts
    first, second = raw[starts], raw[starts + 1]
    capital = (first >= 65) & (first <= 90) & ~((second >= 65) & (second <= 90))
    capital |= (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    inside = np.zeros(len(words), bool)
    inside[1:] = marks[starts[1:]] == marks[ends[:-1]]
    kinds = np.where(number, NUMBER, np.where(capital & inside, NAME, 0)).astype(np.int8)
    after = np.flatnonzero(number[:-1] & (kinds[1:] == 0)) + 1
    kinds[after[np.isin(words[after], _UNIT_HASHES)]] = UNIT
    begins = np.ones(len(words), bool)
    begins[1:] = (kinds[1:] == 0) | (kinds[1:] != kinds[:-1])
    at = np.flatnonzero(begins)
    nth = np.arange(len(words)) - np.repeat(at, np.diff(np.append(at, len(words))))
    values = np.add.reduceat(words * (2 * nth + 1).astype(np.uint64), at)
    return Template(np.where(kinds[at] > 0, kinds[at].astype(np.uint64), words[at]), kinds[at], values, words)


class Index:
    """The windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int, least_plain: int):
        self.window = window
        self.items = [(item_id, template(text)) for item_id, text in items]
        hashes, owners, places, self.size = [], [], [], []
        for k, (_, t) in enumerate(self.items):
            own = run_hashes(t.tokens, window) if len(t.tokens) >= window else t.tokens[:0]
            plain = np.concatenate([[0], np.cumsum(t.kinds == 0)])
            use = np.flatnonzero(plain[window:][: len(own)] - plain[: len(own)] >= least_plain)
            hashes.append(own[use])
            owners.append(np.full(len(use), k))
            places.append(use)
            self.size.append(len(use))
        hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners, self.places = (np.concatenate([*x, np.zeros(0, int)]).astype(int)[order] for x in (owners, places))
        #: Items without a telling window, by the number and hash of their first words.
        self.literal: dict[int, dict[int, list[int]]] = {}
        for k, (_, t) in enumerate(self.items):
            if not self.size[k] and len(t.words):
                opening = min(window, len(t.words))
                self.literal.setdefault(opening, {}).setdefault(int(run_hashes(t.words, opening)[0]), []).append(k)
        self.openings = {n: np.array(list(known), np.uint64) for n, known in self.literal.items()}
        self.filter = np.zeros(1 << 22, bool)
        self.filter[(self.hashes & np.uint64((1 << 22) - 1)).astype(int)] = True

    def search(self, text: str | None) -> Iterator[tuple[int | None, float, int, bool]]:
        """Items found in a text: item_id, covered share of its windows, placeholders, and whether
        every placeholder holds the item's own value."""
        found = template(text)
        yield from self.search_words(found.words)
        if len(found.tokens) < self.window:
            return
        own = run_hashes(found.tokens, self.window)
        at = np.flatnonzero(self.filter[(own & np.uint64((1 << 22) - 1)).astype(np.int64)])
        low, high = np.searchsorted(self.hashes, own[at]), np.searchsorted(self.hashes, own[at], "right")
        matches: dict[int, list[tuple[int, int]]] = {}
        for place, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
            for k in range(a, b):
                matches.setdefault(int(self.owners[k]), []).append((place, int(self.places[k])))
        for k, pairs in matches.items():
            item_id, item = self.items[k]
            slots, consistent = _slots(found, item, pairs, self.window)
            if consistent:
                yield item_id, len({q for _, q in pairs}) / self.size[k], len(slots), all(a == b for a, b in slots)


    def search_words(self, words: np.ndarray) -> Iterator[tuple[int | None, float, int, bool]]:
        """Items without a telling window that stand in a text word for word."""
        for opening, known in self.openings.items():
            if len(words) < opening:
                continue
            own, met = run_hashes(words, opening), set()
            for place in np.flatnonzero(np.isin(own, known)).tolist():
                for k in self.literal[opening][int(own[place])]:
                    item_id, item = self.items[k]
                    if k not in met and np.array_equal(words[place : place + len(item.words)], item.words):
                        met.add(k)
                        yield item_id, 1.0, int((item.kinds > 0).sum()), True


def _slots(found: Template, item: Template, pairs: list[tuple[int, int]], window: int) -> tuple[set, bool]:
    """The (item value, document value) of each placeholder in the matched windows, and whether they were
    filled consistently. Each stretch of the document is an asking of its own, judged by its shift.

    Names pair off one to one. Of the places of numbers and units, at most half may hold a pair both of
    whose values also stand in other pairs: two numbers may become one, and one may become two.
    """
    shifts: dict[int, set[int]] = {}
    for p, q in pairs:
        shifts.setdefault(p - q, set()).update(range(q, q + window))
    shift = max(shifts, key=lambda s: (len(shifts[s]), -s))
    # a placeholder at the edge of the stretch may have taken in a neighbouring word, so its value is open
    places = np.array([q for q in sorted(shifts[shift]) if item.kinds[q] > 0 and {q - 1, q + 1} <= shifts[shift]], int)
    pairs_at = list(zip(item.values[places].tolist(), found.values[places + shift].tolist()))
    named = item.kinds[places] == NAME
    names = {p for p, name in zip(pairs_at, named) if name}
    others = [p for p, name in zip(pairs_at, named) if not name]
    left, right = (Counter(p[side] for p in set(others)) for side in (0, 1))
    mixed = sum(left[a] > 1 and right[b] > 1 for a, b in others)
    paired = len({a for a, _ in names}) == len(names) == len({b for _, b in names})
    return set(pairs_at), paired and 2 * mixed <= len(others)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_plain: int = 4,
                         coverage: float = 0.5, block: int = 100_000) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    An item counts as contained if ``coverage`` of its template windows occur in the document and its
    placeholders are filled consistently. Windows have ``window`` tokens, ``least_plain`` of them plain
    words. Shorter items, and others without such a window, say too little once their values are open: they are found
    only word for word, but for case and punctuation. Returns doc_id,
    item_id, coverage, n_slots and same_values. Null texts contain nothing; null ids are passed on.

    The benchmark is searched for in blocks of about ``block`` items, which bounds what each task holds.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.count() // block) or 1

    def search(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == part).distinct()
        index = spark.sparkContext.broadcast(Index([tuple(r) for r in own.collect()], window, least_plain))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    rows += [(doc_id.as_py(), *r) for r in index.value.search(text.as_py()) if r[1] >= coverage]
                if rows:
                    yield pa.record_batch([pa.array(c) if k > 1 else pa.array(c, pa.int64()) for k, c in enumerate(zip(*rows))],
                                          ["doc_id", "item_id", "coverage", "n_slots", "same_values"])

        return docs.mapInArrow(scan, "doc_id long, item_id long, coverage double, n_slots long, same_values boolean")

    return reduce(DataFrame.union, [search(part) for part in range(blocks)])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in all documents of a data folder."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
