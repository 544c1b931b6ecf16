"""Calendar helpers: the instant a day starts in London, date parts, and their SQL functions.

Every function names its time zone explicitly, so results never depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LONDON = "Europe/London"

# Year, month and day as the first three '-'-separated parts, each one or more ASCII digits;
# anything after a third '-' is ignored.
LENIENT_DATE_PATTERN = r"(?s)^([0-9]+)-([0-9]+)-([0-9]+)(-.*)?\z"


def day_start_from_parts(year: Column, month: Column, day: Column, tz: str = LONDON) -> Column:
    """The instant ``year-month-day`` begins in ``tz``; null when the parts name no real date."""
    return F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit(tz))


def day_start_from_date(d: Column, tz: str = LONDON) -> Column:
    """The instant a DATE begins in ``tz`` (00:00 UTC in London winter, 23:00 the day before in summer)."""
    return day_start_from_parts(F.year(d), F.month(d), F.dayofmonth(d), tz)


def day_start_from_text(text: Column, tz: str = LONDON) -> Column:
    """The instant the day named by lenient ``y-m-d`` text begins in ``tz``.

    One-digit months and days are accepted and parts after the third are ignored, so
    ``2020-4-1`` and ``2020-4-1-x`` both give 2020-03-31 23:00 UTC. Null for null text, fewer
    than three parts, non-digit parts or impossible dates.
    """
    ok = text.rlike(LENIENT_DATE_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(text, LENIENT_DATE_PATTERN, i).try_cast("int"))

    return day_start_from_parts(part(1), part(2), part(3), tz)


def date_parts(d: Column) -> list[Column]:
    """Year, month and day of a DATE as SMALLINT columns."""
    return [
        F.year(d).cast("smallint").alias("year"),
        F.month(d).cast("smallint").alias("month"),
        F.dayofmonth(d).cast("smallint").alias("day"),
    ]


def register_sql_date_functions(spark: SparkSession, tz: str = LONDON) -> None:
    """Make ``fromDate(text)`` and ``fromDateParts(year, month, day)`` callable from SQL.

    Both are SQL functions (expressions, not Python), so queries that use them stay inside
    whole-stage code generation.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION fromDateParts(y INT, m INT, d INT)
        RETURNS TIMESTAMP
        RETURN try_make_timestamp(y, m, d, 0, 0, 0, '{tz}')"""
    )
    pattern = LENIENT_DATE_PATTERN.replace("\\", "\\\\")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION fromDate(s STRING)
        RETURNS TIMESTAMP
        RETURN CASE WHEN s RLIKE '{pattern}' THEN try_make_timestamp(
            try_cast(regexp_extract(s, '{pattern}', 1) AS INT),
            try_cast(regexp_extract(s, '{pattern}', 2) AS INT),
            try_cast(regexp_extract(s, '{pattern}', 3) AS INT),
            0, 0, 0, '{tz}') END"""
    )
