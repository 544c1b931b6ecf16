"""The stages of the corpus pipeline: what each keeps, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barsift.llm import tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start, count):
    """Made-up words that no other text of a test has."""
    return " ".join(f"w{k}x" for k in range(start, start + count))


QUESTION = "If every second apple falls from the old tree in the garden, how many of them are left on it in the end?"
TEXTS = {1: words(0, 300), 2: words(0, 299) + " other", 3: words(0, 300), 4: words(1000, 200), 5: f"{words(2000, 80)} {QUESTION} {words(3000, 80)}",
         6: None, 7: "", 8: " \n"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "abc"[k % 3], len(t or "")) for k, t in TEXTS.items()] + [(None, TEXTS[4], None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(r.doc_id or 0 for r in df.collect())


def test_one_document_of_each_group_stays(spark, docs):
    # texts without words are copies of one another; rows without doc_id can't be told apart and stay
    assert kept(corpus_pipeline.one_of_each_group(spark, docs, "")) == [0, 0, 1, 4, 5, 6]


def test_documents_with_benchmark_items_go(spark, docs, scratch):
    items = [(1, QUESTION), (2, None), (3, words(9000, 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(scratch / "benchmark.parquet"))
    assert kept(corpus_pipeline.without_benchmark(spark, docs, str(scratch))) == [0, 0, 1, 2, 3, 4, 6, 7, 8]


def test_mix_repeats_whole_documents(spark):
    # equal sources of weights 1, 2 and 3: half of the first goes, the last is taken one and a half times
    rows = [(k, f"some {k} words", "en", "abc"[k % 3], 10) for k in range(600)] + [(700, "", "en", "a", 0), (None, "x", "en", None, 1)]
    taken = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), "")
    counts = {r.source: r["count"] for r in taken.where("doc_id < 700").groupBy("source").count().collect()}
    assert abs(counts["b"] - 200) <= 15 and abs(counts["a"] - 100) <= 15 and abs(counts["c"] - 300) <= 15
    assert taken.where("doc_id = 700 or doc_id is null").count() == 2


def test_tokens_of_every_document(spark, docs):
    plain = Tokenizer.from_str(tokens.tokenizer_definition())
    found = corpus_pipeline.token_files(spark, docs.where("doc_id is not null"), "").orderBy("doc_id").collect()
    sizes = [len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS.values()]
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == list(zip(TEXTS, (np.cumsum(sizes) - sizes).tolist(), sizes))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_without_documents(spark, docs, scratch, name):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(scratch / "benchmark.parquet"))
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.where(F.lit(False)), str(scratch)).count() == 0
