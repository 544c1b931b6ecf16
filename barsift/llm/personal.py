"""Personal data in texts: strict formats, and looser candidates that boosted trees accept.

E-mail addresses, IP addresses, card and phone numbers in their strict formats are always found. Looser
generators propose further, overlapping spans: obfuscated addresses, numbers without a country code or
with other separators. Trees judge each by its format and its context. They are trained on strict
matches that were rewritten in such looser forms where they stand.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.llm.boosting import BoostedTrees
from barsift.llm.storage import table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATES = {
    "email": re.compile(
        r"(?<![\w.+-])[\w.+-]{2,64}(?:\s?(?:@|\(at\)|\[at\])\s?(?:[\w-]{1,63}(?:\.|\s?(?:\(dot\)|\[dot\])\s?)){1,4}"
        r"|\sat\s(?:[\w-]{1,63}\sdot\s){1,4})[a-z]{2,12}(?!\w)", re.I),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\s?\.\s?[0-9]{1,3}){3}(?![\w.])"),
    "card": re.compile(r"(?<!\w)[0-9]{4}(?:[ ./_-]{0,2}[0-9]{3,6}){2,4}(?!\w)"),
    "phone": re.compile(r"(?<!\w)(?:\+|00)?\(?[0-9]{1,4}\)?(?:[ ./()-]{1,3}[0-9]{2,5}){1,5}(?!\w)"),
}
#: What a text must contain for a generator to find anything.
SIGNS = {"email": re.compile(r"@|[(\[]at[)\]]|\sdot\s", re.I)} | dict.fromkeys(("ip", "card", "phone"), re.compile("[0-9]"))
CUES = re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|phone|tel|call|fax|mobile|ip|host|server|card|visa|account|pay)\b")


#: Dates, and ranges of years.
DATE = re.compile(r"(?:19|20)[0-9]{2}[ ./-]{1,3}(?:[0-9]{1,2}[ ./-][0-9]{1,2}|(?:19|20)[0-9]{2})|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](?:19|20)[0-9]{2}")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: around each @, the longest local part after the last match."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """All strict matches, by kind in the order of KINDS, then by start."""
    found = [Span(0, a, b) for a, b in strict_emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span(1, *m.span()))
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span(2, *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append(Span(3, *m.span()))
    return found


def candidate_spans(text: str) -> list[Span]:
    """What the loose generators propose; spans of different kinds may overlap."""
    return [Span(k, *m.span()) for k, kind in enumerate(KINDS) if SIGNS[kind].search(text)
            for m in CANDIDATES[kind].finditer(text)]


def possible(kind: int, own: str) -> bool:
    """Whether a candidate's digits can be what its kind stands for; if not, it is clearly something else."""
    digits = "".join(re.findall("[0-9]", own))
    if KINDS[kind] == "ip":
        return all(int(p) <= 255 for p in re.findall("[0-9]+", own))
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return KINDS[kind] == "email" or 7 <= len(digits) <= 15 and not DATE.match(own)


def loosened(kind: int, own: str, pick: random.Random) -> str:
    """A strict match in one of the looser forms that people write."""
    if KINDS[kind] == "email":
        at, dot = pick.choice([(" (at) ", " (dot) "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("[at]", "[dot]"),
                               (" at ", " dot "), (" (at) ", "."), (" @ ", ".")])
        name, host = own.split("@")
        return name + at + host.replace(".", dot)
    if KINDS[kind] == "ip":
        return pick.choice([" . ", ". ", " ."]).join(own.split("."))
    if KINDS[kind] == "card":
        digits = re.sub("[ -]", "", own)
        return pick.choice([".", "/", "_", "  ", " - "]).join(digits[k : k + 4] for k in range(0, 12, 4)) + pick.choice("./_") + digits[12:]
    groups = re.findall("[0-9]+", own)
    if len(groups) < 3:
        digits = "".join(groups)
        groups = [digits[:-9], digits[-9:-6], digits[-6:-3], digits[-3:]] if len(digits) > 9 else [digits[:-6], digits[-6:-3], digits[-3:]]
    form = pick.randrange(4)
    if form == 0 and len(own) > len("".join(groups)) + 1:
        return own[1:]
    if form == 1 and sum(map(len, groups[1:])) >= 7:
        groups = groups[1:]
    return ("00" if form == 2 else "") + pick.choice([" ", "-", ".", "/"]).join(groups)


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    own, before, after = text[span.start : span.end], text[max(0, span.start - 30) : span.start], text[span.end : span.end + 15]
    digits = sum(c.isdigit() for c in own)
    groups = [len(g) for g in re.findall(r"\d+", own)] or [0]
    return [
        span.kind, len(own), digits, sum(c.isalpha() for c in own), len(groups), groups[0], groups[-1], max(groups),
        own.count("."), own.count("-"), own.count(" "), own.count("("), own.count("@"), own[0] == "+",
        len(set(own)), bool(CUES.search(before)), sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
        before[-1:].isspace(), after[:1].isspace(), possible(span.kind, own),
    ]


class Taken:
    """The characters that spans take up, as separate stretches in order, so that looking one up is a bisection."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((s.start, s.end) for s in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def place(self, span: Span) -> int | None:
        """Where ``span`` belongs among the stretches; None if it overlaps one."""
        at = bisect_right(self.ends, span.start)
        return at if at == len(self.starts) or span.end <= self.starts[at] else None

    def take(self, span: Span) -> bool:
        """Add ``span`` if it overlaps nothing."""
        at = self.place(span)
        if at is not None:
            self.starts.insert(at, span.start)
            self.ends.insert(at, span.end)
        return at is not None


class Judge(NamedTuple):
    """Trees that judge candidates, and the least probability to accept one of each kind."""

    trees: BoostedTrees | None
    least: tuple[float, ...]

    def accepted(self, text: str, strict: list[Span]) -> list[Span]:
        """Candidates that reach their threshold, the most probable first where they overlap; none
        overlaps a strict match."""
        taken = Taken(strict)
        free = [c for c in candidate_spans(text) if taken.place(c) is not None] if self.trees else []
        if not free:
            return []
        chances = self.trees.predict(np.array([features(text, c) for c in free], float))
        return [c for chance, c in sorted(zip(-chances, free)) if -chance >= self.least[c.kind] and taken.take(c)]


def examples(text: str, pick: random.Random) -> Iterator[tuple[list[float], bool]]:
    """Features of candidates, and whether each is personal data of its kind.

    Right ones are strict matches rewritten in place in a looser form. Wrong ones are candidates of
    another kind in the same place, and those that are clearly something else. Other candidates that
    aren't strict matches may be either, so they teach nothing.
    """
    strict = strict_spans(text)
    for s in strict:
        for _ in range(3):
            new = loosened(s.kind, text[s.start : s.end], pick)
            before = text[max(0, s.start - 100) : s.start]
            around, start, end = before + new + text[s.end : s.end + 100], len(before), len(before) + len(new)
            for c in candidate_spans(around):
                if c.start < end and start < c.end:
                    whole = c.start <= start + 1 and end - 1 <= c.end
                    if c.kind != s.kind or whole:
                        yield features(around, c), c.kind == s.kind
    taken = Taken(strict)
    for c in candidate_spans(text):
        if not possible(c.kind, text[c.start : c.end]) and taken.place(c) is not None:
            yield features(text, c), False


def train_judge(texts: list[str], precision: float = 0.98, least_examples: int = 30) -> Judge:
    """Learn from examples in the texts which candidates are personal data.

    Two thirds of the texts train the trees. On the rest, each kind's threshold is set to the lowest at
    which ``precision`` of the accepted candidates are right, but not under one half; without
    ``least_examples`` accepted there, none of that kind is accepted.
    """
    pick = random.Random(6)
    rows, labels, parts = [], [], []
    for k, text in enumerate(texts):
        for row, label in examples(text, pick):
            rows.append(row)
            labels.append(label)
            parts.append(k % 3)
    none = (float("inf"),) * len(KINDS)
    if len(set(labels)) < 2:
        return Judge(None, none)
    rows, labels, parts = np.array(rows, float), np.array(labels, float), np.array(parts)
    trees = BoostedTrees().fit(rows[parts < 2], labels[parts < 2])
    least = list(none)
    for k in range(len(KINDS)):
        own = (parts == 2) & (rows[:, 0] == k)
        chance, right = trees.predict(rows[own]), labels[own]
        order = np.argsort(-chance, kind="stable")
        rate = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
        fits = np.flatnonzero((rate >= precision) & (np.append(np.diff(chance[order]), -1) < 0))
        if len(fits) and fits[-1] + 1 >= least_examples:
            # half way to the next less probable example, as new texts vary more than the sample
            least[k] = max(0.5, float(np.append(chance[order], 0)[fits[-1] : fits[-1] + 2].mean()))
    return Judge(trees, tuple(least))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def find_personal_data(docs: DataFrame, sample: int = 4000) -> DataFrame:
    """Personal data in every document (doc_id, text).

    Returns doc_id, the number of strict matches of each kind, base_sha256 (of their list) and spans
    (the list of all spans: kind:start:end in code points, end exclusive, by kind, then start). A null
    text is empty; the list of no spans is empty. Repeated rows get equal results. The trees learn from
    about ``sample`` documents with digits or @, chosen by a hash of doc_id; only these reach the driver.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    likely = docs.where(F.col("text").rlike("[0-9@]"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("personal data sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = likely.where(draw < sample / max(1, likely.count())).select("doc_id", "text").collect()
    texts = [r.text for r in sorted(chosen, key=lambda r: (r.doc_id is None, r.doc_id, r.text))]
    shared = docs.sparkSession.sparkContext.broadcast(train_judge(texts))
    names = [f"n_{kind}" for kind in KINDS]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, lists = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strict = strict_spans(text)
                counts.append([sum(s.kind == k for s in strict) for k in range(len(KINDS))])
                sums.append(hashlib.sha256(written(strict).encode()).hexdigest())
                lists.append(written(strict + shared.value.accepted(text, strict)))
            columns = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).reshape(-1, len(KINDS)).T]
            yield pa.record_batch([batch.column("doc_id"), *columns, pa.array(sums, pa.string()), pa.array(lists, pa.string())],
                                  ["doc_id", *names, "base_sha256", "spans"])

    schema = f"doc_id long, {', '.join(f'{n} long' for n in names)}, base_sha256 string, spans string"
    return docs.mapInArrow(find, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a data folder."""
    return find_personal_data(table(spark, folder, "documents"))
