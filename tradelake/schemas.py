"""Declared schemas of every table the jobs read or write.

Reads always pass one of these schemas, so nothing is inferred from the data.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The nine fields of a trade record, in wire order.
TRADE_FIELDS = (
    ("symbol", StringType()),
    ("agg_trade_id", LongType()),
    ("price", StringType()),
    ("quantity", StringType()),
    ("first_trade_id", LongType()),
    ("last_trade_id", LongType()),
    ("trade_time", LongType()),
    ("is_buyer_maker", BooleanType()),
    ("ingestion_time", LongType()),
)
TRADE = _schema(*TRADE_FIELDS)
TRADE_COLUMNS = [name for name, _ in TRADE_FIELDS]

SYMBOLS = _schema(
    ("symbol", StringType()),
    ("base_asset", StringType()),
    ("quote_asset", StringType()),
    ("status", StringType()),
    ("subscribed", BooleanType()),
    ("price_decimals", IntegerType()),
    ("quantity_decimals", IntegerType()),
    ("listed_on", DateType()),
)

FRAMES = _schema(
    ("value", StringType()),
    ("arrival_ms", LongType()),
    ("landed_file", StringType()),
)

TOPIC_RECORDS = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

STREAM_PROGRESS = _schema(
    ("batch_id", LongType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("start_offset", LongType()),
    ("end_offset", LongType()),
    ("committed", BooleanType()),
    ("started_at", TimestampType()),
)

# Columns stored inside lake files; symbol, date and hour live in the path.
LAKE_FILE_FIELDS = (
    ("agg_trade_id", LongType()),
    ("price", StringType()),
    ("quantity", StringType()),
    ("first_trade_id", LongType()),
    ("last_trade_id", LongType()),
    ("trade_time", LongType()),
    ("is_buyer_maker", BooleanType()),
    ("ingestion_time", LongType()),
)
LAKE_ROWS = _schema(("file_path", StringType()), *LAKE_FILE_FIELDS)

LAKE_COMMITS = _schema(
    ("batch_id", LongType()),
    ("file_path", StringType()),
    ("file_size", LongType()),
    ("action", StringType()),
    ("committed_at", TimestampType()),
)

SERVING_FIELDS = (
    ("symbol", StringType()),
    ("agg_trade_id", LongType()),
    ("price", StringType()),
    ("quantity", StringType()),
    ("first_trade_id", LongType()),
    ("last_trade_id", LongType()),
    ("trade_time", TimestampType()),
    ("is_buyer_maker", BooleanType()),
    ("ingestion_time", TimestampType()),
    ("date", DateType()),
    ("hour", IntegerType()),
)
SERVING = _schema(*SERVING_FIELDS)
SERVING_COLUMNS = [name for name, _ in SERVING_FIELDS]
SERVING_WITH_MONTH = _schema(*SERVING_FIELDS, ("month", IntegerType()))

TABLES = {
    "symbols": SYMBOLS,
    "trade_frames": FRAMES,
    "topic_records": TOPIC_RECORDS,
    "stream_progress": STREAM_PROGRESS,
    "lake_rows": LAKE_ROWS,
    "lake_commits": LAKE_COMMITS,
    "serving_trades": SERVING,
}
