"""From raw documents to token files: the stages that prepare a training corpus, in order.

Every stage takes the documents that the one before it kept. Their columns are doc_id, text, lang,
source and n_chars; only the last stage returns something else, the index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.llm.jaccard import near_duplicates
from barsift.llm.languages import identify_languages
from barsift.llm.mixing import mix_sources
from barsift.llm.storage import stage, table
from barsift.llm.templates import find_benchmark_items
from barsift.llm.tokens import encode_documents


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected doc_ids. Rows that have no doc_id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the languages that the labels name, in one or in several of them.

    Texts without letters go, and those whose spelling is mostly strange to all these languages. Without
    labels there is nothing to compare with, so all documents stay.
    """
    return without(docs, identify_languages(docs, docs).where("familiar < 0.5"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least doc_id of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id <> class_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_benchmark_items(docs, table(spark, folder, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, to the nearest whole number.

    Documents without words or without doc_id aren't counted in the mix and stay once.
    """
    taken = (
        mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
        .where("doc_id is not null and size > 0").groupBy("doc_id")
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
    )
    times = F.coalesce(F.col("_times"), F.lit(1))
    return (
        docs.join(taken, "doc_id", "left").where(times > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(docs.columns)
    )


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, and the index read back from them."""
    return encode_documents(spark, docs)


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("tokens", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each on what the one before it wrote."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
