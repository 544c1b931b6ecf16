"""Document quality from many weak rules, weighed by how far they agree with one another.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates from all documents'
votes how often each rule is right about good and about bad documents, without any labels. A
document is kept if its votes make it more likely good than bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.llm.storage import stage, table
from barsift.llm.words import LETTERS, VISIBLE, run_hashes, span_hashes, word_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct",
          "n_letters", "n_plain")
SYMBOLS = "#*$%&|<>"
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])


def rules() -> dict[str, tuple[Column, tuple[float, float] | None, tuple[float, float]]]:
    """Each rule's measure, the range in which it votes good, and the range outside which it votes bad.

    Between the two it abstains. A rule without a first range only ever finds fault.
    """
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    top = float("inf")
    return {
        "symbols": (share("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
        "letters": (share("n_letters", "word_chars"), (0.93, 1), (0.87, 1)),
        "plain_words": (share("n_plain", "n_words"), (0.93, 1), (0.8, 1)),
        "length": (F.col("n_words").cast("double"), None, (50, top)),
        "repeated_lines": (share("n_dup_lines", "n_words"), None, (0, 0.05)),
        "repeated_words": (share("n_repeat_words", "n_words"), None, (0, 0.35)),
        "word_length": (share("word_chars", "n_words"), None, (2.5, 14)),
        "capitals": (share("n_capitals", "word_chars"), None, (0, 0.4)),
        "variety": (share("n_distinct", "n_words"), None, (0.1, 1)),
    }


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS of a text. Words are separated by ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    starts, ends = word_spans(data, VISIBLE)
    if not len(starts):
        return (0,) * len(COUNTS)
    raw = np.frombuffer(data, np.uint8)
    hashes = span_hashes(data, starts, ends)
    repeated = np.zeros(len(starts), bool)
    if len(starts) >= 3:
        _, which, times = np.unique(run_hashes(hashes, 3), return_inverse=True, return_counts=True)
        twice = times[which] > 1
        for k in range(3):
            repeated[k : k + len(twice)] |= twice
    odd = np.concatenate([[0], np.cumsum(~LETTERS[raw])])
    odd = odd[ends] - odd[starts]
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\r\v\f")]
    return (
        len(starts), int((VISIBLE[raw] & ((raw & 0xC0) != 0x80)).sum()), sum(text.count(s) for s in SYMBOLS),
        len(lines) - len(set(lines)), int(repeated.sum()), int(CAPITALS[raw].sum()), len(np.unique(hashes)),
        int((LETTERS[raw] & ((raw & 0xC0) != 0x80)).sum()), int(((odd <= 1) & (odd < ends - starts)).sum()),
    )


def agreement(votes: np.ndarray, documents: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Estimate from vote patterns (1 good, 0 bad, -1 abstained) and their numbers of documents the
    probability that each pattern's documents are good; also each rule's accuracy.

    It starts from the share of good votes. Every rule is taken to be right more often than not about
    either kind, so that the two kinds can't change places.
    """
    good, bad = votes == 1, votes == 0
    cast = (good | bad).sum(1)
    posterior = np.where(cast > 0, (good.sum(1) + 0.5) / (cast + 1), 0.5)
    for _ in range(rounds):
        weight = np.stack([documents * posterior, documents * (1 - posterior)])
        said_good, said_bad = weight @ good, weight @ bad
        right_good = np.clip((said_good[0] + 1) / (said_good[0] + said_bad[0] + 2), 0.5, 1 - 1e-6)
        right_bad = np.clip((said_bad[1] + 1) / (said_good[1] + said_bad[1] + 2), 0.5, 1 - 1e-6)
        prior = np.clip(weight[0].sum() / max(weight.sum(), 1), 0.01, 0.99)
        odds = np.log(prior / (1 - prior)) + good @ np.log(right_good / (1 - right_bad)) + bad @ np.log((1 - right_good) / right_bad)
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - posterior).max(initial=0) < 1e-9:
            break
        posterior = new
    return posterior, (right_good + right_bad) / 2


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, least_quality: float = 0.5) -> DataFrame:
    """Judge every document (doc_id, text): its COUNTS, base_failed, quality and kept.

    base_failed: fewer than ``least_words`` words, or more than ``most_repeated`` of them in repeated
    three-word windows. quality is the probability, given all rules' votes, that the text is good; kept
    documents pass the base and reach ``least_quality``. A null text has no words. Repeated rows are
    judged alike. Only the numbers of documents by vote pattern, at most 3 to the number of rules, reach
    the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c) for c in rows.T)], ["doc_id", *COUNTS])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = docs.mapInArrow(count, ", ".join(f"{c} long" for c in ("doc_id", *COUNTS)))
    votes = [
        F.when(measure.between(*(good or (2, 1))), 2).when(measure.between(*fair), 0).otherwise(1) * 3**k
        for k, (measure, good, fair) in enumerate(rules().values())
    ]
    counted = stage(counted.withColumn("pattern", sum(votes[1:], votes[0])), "quality")
    patterns = np.array([tuple(r) for r in counted.groupBy("pattern").count().orderBy("pattern").collect()], np.int64).reshape(-1, 2)
    cast = patterns[:, :1] // 3 ** np.arange(len(votes)) % 3 - 1
    posterior, _ = agreement(np.where(cast < 0, -1, cast), patterns[:, 1])
    known = docs.sparkSession.createDataFrame(
        list(zip(patterns[:, 0].tolist(), posterior.tolist())), "pattern int, quality double"
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        counted.join(F.broadcast(known), "pattern").withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= least_quality))
        .select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of all documents of a data folder."""
    return judge_quality(table(spark, folder, "documents"))
