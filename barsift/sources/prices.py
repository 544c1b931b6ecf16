"""Raw price lines to typed daily bars.

A delivered line is eight text fields plus delivery metadata (``received_at``, ``source_file``,
``line_no``). A line is *valid* when no field is null, the date is a real ``yyyy-MM-dd`` date
and the six numbers read as finite values. Valid lines become bars; for each
``(ticker, trade_date)`` the latest delivery wins, so corrections and late lines replace older
ones and intraday snapshots collapse to the last one received.

All checks are native column expressions, so they run inside whole-stage code generation and
the de-duplication aggregates map-side before the shuffle: a hot ticker delivered as many
intraday snapshots per day is reduced to one row per day within each input task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsift.schemas import (
    BAR_COLUMNS,
    PRICE_FIELDS,
    PRICE_LINE_SCHEMA,
    PRICE_NUMBER_FIELDS,
    PRICE_ROW_SCHEMA,
)

# A strict calendar date: four, two and two ASCII digits joined by '-'.
DATE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Letters the JVM's number parser accepts but plain or exponent notation never contains:
# hexadecimal floats (0x1p3) and type suffixes (1.5d, 2f). 'e'/'E' stay allowed.
NON_DECIMAL_CHARS = "[xXpPdDfF]"
LARGEST_DOUBLE = 1.7976931348623157e308

#: Bytes of a file that one task reads at least; Spark's own smallest part is 4 MB.
SMALLEST_PART = 4096

DELIVERY_ORDER = ["received_at", "source_file", "line_no"]


def read_price_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed price-line table (Parquet) with the declared all-text schema."""
    return spark.read.schema(PRICE_ROW_SCHEMA).parquet(path)


def read_price_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read headerless price CSV files as eight text fields plus delivery metadata.

    An unquoted empty field is null, a quoted one empty text; quotes within quotes are doubled and fields
    keep their white space and line breaks. Files follow one another by name, whenever they were written,
    so ``received_at`` is the same instant for all. ``line_no`` grows with a line's place in its file.

    If no field holds a line break, ``line_breaks=False`` lets several tasks share a large file.
    """
    raw = (
        spark.read.schema(PRICE_LINE_SCHEMA).option("header", False).option("mode", "PERMISSIVE")
        .option("multiLine", line_breaks).option("quote", '"').option("escape", '"').option("lineSep", "\n")
        .option("nullValue", None).option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    # a task numbers its lines in order, but may read the parts of a file in any: the part's place comes first
    part = F.floor(F.col("_metadata.file_block_start") / SMALLEST_PART)
    line_no = F.shiftleft(part, 33) + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return raw.select(
        *PRICE_FIELDS,
        F.lit("1970-01-01 00:00:00+00:00").cast("timestamp").alias("received_at"),
        F.col("_metadata.file_path").alias("source_file"),
        line_no.alias("line_no"),
    )


def parsed_number(c: Column) -> Column:
    """The finite double a text field denotes, else null.

    Plain or exponent notation with surrounding white space is accepted; 'null', 'NaN', blanks,
    overflowing values such as 1e999, hexadecimal floats and type suffixes are not.
    """
    value = c.try_cast("double")
    return F.when(~c.rlike(NON_DECIMAL_CHARS) & (F.abs(value) <= F.lit(LARGEST_DOUBLE)), value)


def parsed_date(c: Column) -> Column:
    """The date a strict ``yyyy-MM-dd`` text denotes, else null (2019-02-30, 2019-6-3...)."""
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("date"))


def rejection_reason() -> Column:
    """First validity rule a raw line breaks: null_field, bad_date, bad_number; null if valid."""
    any_null = F.lit(False)
    for name in PRICE_FIELDS:
        any_null = any_null | F.col(name).isNull()
    bad_number = F.lit(False)
    for name in PRICE_NUMBER_FIELDS:
        bad_number = bad_number | parsed_number(F.col(name)).isNull()
    return (
        F.when(any_null, F.lit("null_field"))
        .when(parsed_date(F.col("trade_date")).isNull(), F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )


def lines_on_or_before(rows: DataFrame, as_of) -> DataFrame:
    """Raw lines whose date text is on or before ``as_of``, as a filter the Parquet scan can use.

    Valid dates are exactly ``yyyy-MM-dd`` text, whose string order is date order, so comparing
    the text loses no valid line and lets row groups or files beyond the date be skipped.
    """
    return rows.filter(F.col("trade_date") <= F.lit(str(as_of)[:10]))


def drop_null_price_rows(rows: DataFrame) -> DataFrame:
    """Drop lines with a null in any of the eight price fields, used or not.

    Text such as ``'null'`` or ``'NaN'`` is not null and stays; repeats stay.
    """
    return rows.na.drop("any", subset=PRICE_FIELDS)


def quarantine_price_rows(rows: DataFrame) -> DataFrame:
    """Every line the bar load rejects, unchanged, with the first rule it breaks."""
    return rows.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


def _typed(rows: DataFrame, keep: list[str]) -> DataFrame:
    return rows.select(
        F.col("ticker"),
        parsed_date(F.col("trade_date")).alias("trade_date"),
        *[parsed_number(F.col(name)).alias(name) for name in PRICE_NUMBER_FIELDS],
        *keep,
    )


def parse_price_bars(rows: DataFrame, *also: str) -> DataFrame:
    """Type every valid line, keeping all deliveries (repeats, corrections and snapshots) and columns ``also``."""
    valid = rows.filter(rejection_reason().isNull())
    return _typed(valid, [*DELIVERY_ORDER, *also])


def checked_price_rows(rows: DataFrame, *also: str) -> DataFrame:
    """Every line, read and parsed once: the columns of ``parse_price_bars`` and, last, ``rejected``.

    ``rejected`` is null for a valid line; else it holds the eight fields as delivered and the ``reason``.
    """
    as_delivered = [F.col(name).alias(f"{name}_text") for name in PRICE_FIELDS]
    typed = _typed(rows, [*DELIVERY_ORDER, *also, *as_delivered])
    reason = (
        F.when(F.greatest(*[F.col(f"{name}_text").isNull() for name in PRICE_FIELDS]), F.lit("null_field"))
        .when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(F.greatest(*[F.col(name).isNull() for name in PRICE_NUMBER_FIELDS]), F.lit("bad_number"))
    )
    line = F.struct(*[F.col(f"{name}_text").alias(name) for name in PRICE_FIELDS], reason.alias("reason"))
    return typed.select(*BAR_COLUMNS, *DELIVERY_ORDER, *also, F.when(reason.isNotNull(), line).alias("rejected"))


def load_price_bars(rows: DataFrame) -> DataFrame:
    """One typed bar per (ticker, trade_date): the latest valid delivery.

    Columns: ticker, trade_date, open, high, low, close, adj_close, volume, received_at.
    Invalid lines never replace valid ones; identical repeated lines count once.

    Each line is parsed once, before the map-side partial aggregate: validity leads the
    ordering struct, so a key's maximum is valid whenever any of its lines is, and keys whose
    best line is invalid are dropped after the aggregate.
    """
    typed = _typed(rows, DELIVERY_ORDER)
    valid = F.col("ticker").isNotNull()
    for name in PRICE_NUMBER_FIELDS:
        valid = valid & F.col(name).isNotNull()
    values = [c for c in BAR_COLUMNS if c not in ("ticker", "trade_date")]
    best = F.max(F.struct(valid.alias("valid"), *DELIVERY_ORDER, *values)).alias("best")
    return (
        typed.groupBy("ticker", "trade_date")
        .agg(best)
        .filter(F.col("trade_date").isNotNull() & F.col("best.valid"))
        .select("ticker", "trade_date", *[F.col(f"best.{c}").alias(c) for c in values],
                F.col("best.received_at").alias("received_at"))
    )
