"""Every operator on nulls, empty and very long texts, ties, repeated rows, empty tables and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsift.llm.jaccard import near_duplicates
from barsift.llm.languages import identify_languages
from barsift.llm.mixing import mix_sources
from barsift.llm.personal import find_personal_data
from barsift.llm.quality import judge_quality
from barsift.llm.sentences import remove_repeated_sentences
from barsift.llm.shards import hilbert_shards
from barsift.llm.templates import find_benchmark_items
from barsift.llm.tokens import token_index, tokenizer_definition, write_token_files
from barsift.llm.warc import read_archives, write_archives

LONG = " ".join(f"word{k % 5000}" for k in range(60_000))
TEXT = "This text was made up for the test. It has three sentences of several words. All of them repeat elsewhere."
ROWS = [(1, TEXT, "en", "a"), (2, None, None, None), (3, "", "en", None), (4, " \n\t", "xx", "b"), (5, LONG, "en", "a"),
        (None, TEXT, "en", "a"), (None, None, None, None), (7, TEXT, "en", "b"), (7, TEXT, "en", "b"), (8, "!!! 123 \x00", "en", "a"),
        (9, "Ünï ćode 漢字 🎉", None, "c")]
CLASHING = ("node", "label", "hash", "at", "runs", "size", "turn", "bin", "pattern", "quality", "kept", "score", "n", "path",
            "payload", "shard", "slot", "links", "copies", "start", "sketch", "digest", "original", "target", "taken")


def run(spark, name, docs, scratch):
    if name == "tokens":
        write_token_files(docs, str(scratch / "t"), tokenizer_definition())
        return token_index(spark, str(scratch / "t"))
    if name == "warc":
        write_archives(docs.select("*", F.col("doc_id").alias("page_id"), F.col("source").alias("url"), F.col("text").alias("html")), str(scratch / "w"))
        return read_archives(spark, str(scratch / "w"))
    return {
        "jaccard": near_duplicates,
        "languages": lambda d: identify_languages(d, d),
        "mixing": lambda d: mix_sources(d.withColumn("sources", F.array("source"))),
        "personal": find_personal_data,
        "quality": judge_quality,
        "sentences": remove_repeated_sentences,
        "shards": lambda d: hilbert_shards(d, ["source", "doc_id", "lang"], 4),
        "templates": lambda d: find_benchmark_items(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    }[name](docs)


NAMES = ["jaccard", "languages", "mixing", "personal", "quality", "sentences", "shards", "templates", "tokens", "warc"]


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, scratch, name):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({c: F.lit("x") for c in CLASHING})
    found = run(spark, name, docs, scratch).collect()
    if name != "templates":
        assert len(found) == len(ROWS)
    if name == "jaccard":
        links = {r.doc_id: (r.class_id, r.n_links) for r in found if r.doc_id is not None}
        assert links[1] == links[7] == (1, 2) and links[5] == (5, 0)
        assert links[2] == links[3] == links[4] == (2, 2)
    if name == "languages":
        assert {r.doc_id for r in found if r.lang_pred == "und" and r.doc_id} == {2, 3, 4, 8}
    if name == "sentences":
        kept = [(r.doc_id, r.text) for r in found if r.doc_id in (1, 2, 7, None)]
        assert sorted(kept, key=str) == sorted([(1, TEXT), (2, None), (None, TEXT), (None, None), (7, ""), (7, "")], key=str)
    if name == "templates":
        assert {(r.doc_id, r.item_id) for r in found} == {(a, b) for a in (1, 7, None) for b in (1, 7, None)} | {(5, 5), (8, 8), (9, 9)}


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, scratch, name):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert run(spark, name, docs, scratch).collect() == []
