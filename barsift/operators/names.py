"""Names that differ by a few characters, found without comparing every name with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space, of any script, that separates words.
SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]+"


def compared_name(name: Column) -> Column:
    """Lower case, with one space for each run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), SPACE, " "))


def close_names(names: DataFrame, share: int = 5) -> DataFrame:
    """Pairs of different ``name`` values whose edit distance is at most a ``share``-th of the longer one's length.

    Returns a, b and distance, each pair once. A shorter name of n characters may be cut into one piece more than
    there can be edits; one piece at least then occurs unchanged in the longer name, near its own place. Names are
    joined on such pieces, and only names that share one are measured.
    """
    names = names.select("name").where("name is not null").distinct().withColumn("n", F.char_length("name"))

    def pieces(rows: DataFrame, length: Column) -> DataFrame:
        """For every piece of names of ``length`` characters: its number, first character (from 0) and size."""
        edits = F.floor(length / (share - 1)).cast("int")
        rows = rows.withColumn("length", length).withColumn("edits", edits)
        rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
        size, longer = F.floor(F.col("length") / (F.col("edits") + 1)).cast("int"), F.col("length") % (F.col("edits") + 1)
        after = F.greatest(F.lit(0), F.col("piece") - (F.col("edits") + 1 - longer))  # the last pieces are one longer
        return rows.withColumn("first", F.col("piece") * size + after).withColumn(
            "size", size + (F.col("piece") >= F.col("edits") + 1 - longer).cast("int"))

    short = pieces(names, F.col("n")).select(
        F.col("name").alias("short"), "length", "piece", F.expr("substring(name, first + 1, size)").alias("part"))
    limit = F.floor(F.col("n") / share).cast("int")
    other = names.withColumn("limit", limit).withColumn("other", F.explode(F.sequence(F.col("n") - F.col("limit"), F.col("n"))))
    other = pieces(other, F.col("other"))
    longer = F.col("n") - F.col("length")
    low = F.greatest(F.lit(0), F.col("first") - F.floor((F.col("limit") - longer) / 2)).cast("int")
    high = F.least(F.col("n") - F.col("size"), F.col("first") + F.floor((F.col("limit") + longer) / 2)).cast("int")
    places = F.when(low <= high, F.sequence(low, high))
    long = other.withColumn("at", F.explode(places)).select(
        F.col("name").alias("long"), "limit", "length", "piece", F.expr("substring(name, at + 1, size)").alias("part")).distinct()

    once = (F.col("length") < F.char_length("long")) | (F.col("short") < F.col("long"))
    near = F.levenshtein("short", "long") <= F.col("limit")
    return (
        short.join(long, ["length", "piece", "part"]).where(once & near)
        .select(F.col("short").alias("a"), F.col("long").alias("b")).distinct()
        .select("a", "b", F.levenshtein("a", "b").cast("int").alias("distance"))
    )


def similar_company_names(records: DataFrame, share: int = 5) -> DataFrame:
    """Pairs of company records (distinct symbol and name) whose names are equal or nearly so.

    Names are compared without regard to case and white space, as ``compared_name`` does. ``distance`` is the
    number of characters to insert, delete or replace, at most a ``share``-th of the longer name. The first of
    each pair is the one whose name, then symbol, comes first.
    """
    entries = records.select("symbol", "name").where("name is not null").distinct().withColumn("as", compared_name(F.col("name")))
    pairs = close_names(entries.select(F.col("as").alias("name")), share)
    a, b = (entries.select(F.struct("name", "symbol").alias(x), F.col("as").alias(f"as_{x}")) for x in ("a", "b"))
    near = pairs.withColumnsRenamed({"a": "as_a", "b": "as_b"}).join(a, "as_a").join(b, "as_b").select("a", "b", "distance")
    same = a.join(b, F.col("as_a") == F.col("as_b")).where(F.col("a") < F.col("b")).select("a", "b", F.lit(0).alias("distance"))
    both = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance").union(same)
    return both.select(F.col("a.symbol").alias("symbol_a"), F.col("a.name").alias("name_a"),
                       F.col("b.symbol").alias("symbol_b"), F.col("b.name").alias("name_b"), "distance")


def ticker_spellings(bars: DataFrame, records: DataFrame) -> DataFrame:
    """Tickers of bars and symbols of company records that are equal but for case (a to z) or white space at the ends.

    ``main_spelling`` is the one of a group with the most bars, then the most records, then first in order.
    """
    spelled = bars.groupBy(F.col("ticker").alias("spelling")).agg(F.count("*").alias("n_bars"), F.lit(0).cast("bigint").alias("n_records"))
    listed = records.where("symbol is not null").groupBy(F.col("symbol").alias("spelling")).agg(F.lit(0).cast("bigint").alias("n_bars"), F.count("*").alias("n_records"))
    counts = spelled.union(listed).groupBy("spelling").agg(F.sum("n_bars").alias("n_bars"), F.sum("n_records").alias("n_records"))
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.regexp_replace("spelling", r"\A[ \t\n\r]+|[ \t\n\r]+\z", ""), small, large)
    keyed = counts.withColumn("_plain", plain)
    groups = keyed.groupBy("_plain").agg(
        F.count("*").alias("_n"), F.min(F.struct(-F.col("n_bars"), -F.col("n_records"), "spelling")).getField("spelling").alias("main_spelling"))
    return keyed.join(groups.where("_n > 1"), "_plain").select("spelling", "main_spelling", "n_bars", "n_records")
