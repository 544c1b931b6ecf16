"""Declared schemas of the raw inputs and of the cleaned tables.

Raw inputs are never inferred: price lines are eight text fields exactly as delivered, and
company records declare every number as a double so integer-looking ratios do not turn into
integers.
"""

from pyspark.sql import types as T

# The eight positional fields of a delivered price line, in file order.
PRICE_FIELDS = ["trade_date", "open", "high", "low", "close", "adj_close", "volume", "ticker"]
PRICE_NUMBER_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

PRICE_LINE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in PRICE_FIELDS])

# A price line as landed with its delivery metadata.
PRICE_ROW_SCHEMA = T.StructType(
    PRICE_LINE_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)

BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]

# The fields of a company record that the screening job reads; the rest are never loaded.
ASSET_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("isin", T.StringType(), True),
        T.StructField("figi", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("industry", T.StringType(), True),
        T.StructField("sector", T.StringType(), True),
        T.StructField("price_earning_ratio", T.DoubleType(), True),
        T.StructField("growth", T.DoubleType(), True),
    ]
)

ASSET_TEXT_FIELDS = ["isin", "figi", "name", "description", "industry", "sector"]

ASSET_COLUMNS = ["ticker", *ASSET_TEXT_FIELDS, "pe_ratio", "growth"]

RANKING_COLUMNS = [
    "rank", "ticker", "name", "industry", "sector", "asset_return", "volatility", "pe_ratio",
]

REPORT_FIELDS = ["rank", "name", "ticker", "industry", "sector", "returns", "volatility", "pe_ratio"]

# CSV header of a ranking table, in column order.
REPORT_CSV_HEADER = ["Rank", "Name", "Ticker", "Industry", "Sector", "Returns", "Volatility", "P/E Ratio"]
