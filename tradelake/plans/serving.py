"""Serving-table jobs: storage order, compaction, range reads, trade hygiene."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.paths import unescape
from tradelake.operators import serving
from tradelake.plans.lake import COMMITTED_FILES_SQL, lake_serving_rows
from tradelake.session import fresh_dir
from tradelake.sinks.files import (
    SERVING_TABLE_COLUMNS,
    append_serving,
    create_serving_table,
    move_partitions,
    read_serving,
    repoint_table,
    table_of,
    write_parquet,
    write_serving,
)
from tradelake.sources.tables import read_table

# Test range of the ad-hoc read: 2025-01-29 00:00 to 2025-02-04 00:00 UTC,
# which crosses a month end.
RANGE_START_MS = 1_738_108_800_000
RANGE_END_MS = 1_738_627_200_000


def _serving(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "serving_trades")


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    return serving.dedupe_trades(_serving(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return serving.duplicate_report(_serving(spark, root))


def serving_month_partitions(spark: SparkSession, root: str) -> DataFrame:
    return serving.month_partitions(_serving(spark, root))


def trade_id_gaps(spark: SparkSession, root: str) -> DataFrame:
    return serving.trade_id_gaps(_serving(spark, root))


def fill_range_islands(spark: SparkSession, root: str) -> DataFrame:
    return serving.fill_range_islands(serving.dedupe_trades(_serving(spark, root)))


def serving_range_scan(
    spark: SparkSession, root: str, symbol: str = None, t0_ms: int = RANGE_START_MS, t1_ms: int = RANGE_END_MS,
    location: str = None,
) -> DataFrame:
    """Rows of one symbol over [t0, t1); by default the busiest symbol.

    Only the folders of the symbol and the months of the range are read from
    ``location``, a serving table's files.  Without it the history is laid out
    that way first.
    """
    if location is None:
        location = fresh_dir(spark, "serving_range_scan")
        write_serving(serving.with_month(_serving(spark, root)), location)
    table = read_serving(spark, location)
    symbol = symbol if symbol is not None else serving.busiest_symbol(table)
    return serving.range_scan(table, symbol, t0_ms, t1_ms).drop("month")


def clustered_order(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Serving rows in storage order with their global 1-based position.

    The sorted rows are written once (files sorted in storage order) and the
    positions are numbered from that written copy, so the numbering does not
    depend on recomputing the sort.
    """
    out = out or fresh_dir(spark, "clustered_order")
    local = serving.positions(serving.storage_sorted(_serving(spark, root)))
    write_parquet(local, f"{out}/sorted", mode="errorifexists")
    written = spark.read.schema(local.schema).parquet(f"{out}/sorted")
    return serving.number_partitions(written).select(*SERVING_TABLE_COLUMNS, "position")


def compact_serving(spark: SparkSession, rows: DataFrame, location: str, table: str = None) -> DataFrame:
    """Rewrite serving rows at ``location`` in large sorted files per symbol
    and month, then repoint ``table`` there; old files are left as they are."""
    with_month = serving.with_month(rows) if "month" not in rows.columns else rows
    write_serving(with_month, location, mode="errorifexists")
    if table:
        create_serving_table(spark, table, location)
        repoint_table(spark, table, location)
    return read_serving(spark, location).select(*SERVING_TABLE_COLUMNS)


def serving_compaction(spark: SparkSession, root: str, out: str = None, table: str = None) -> DataFrame:
    """Compact the serving rows under ``out`` and point the table there, which
    is named after that folder unless ``table`` names it."""
    out = out or fresh_dir(spark, "serving_compaction")
    return compact_serving(spark, _serving(spark, root), f"{out}/serving", table or table_of(out))


def repair_serving(spark: SparkSession, table: str, lake_rows: DataFrame, commits: DataFrame, location: str) -> int:
    """Make a serving table agree with the committed lake, and return the number
    of partitions that were rewritten.

    Missed trades are loaded and repeated loads undone; trades that the lake
    does not hold stay.  Only symbol and month partitions with a wrong trade are
    written anew, under ``location``, and then take the place of the old ones,
    so the table can be read throughout.
    """
    committed = lake_serving_rows(lake_rows, commits)
    stored = spark.table(table)
    wrong = serving.miscounted_trades(stored, committed)
    write_parquet(wrong, f"{location}/wrong_trades", mode="errorifexists")
    wrong = spark.read.schema(wrong.schema).parquet(f"{location}/wrong_trades")
    write_serving(serving.repaired_partitions(stored, committed, wrong), f"{location}/serving", mode="errorifexists")
    return move_partitions(spark, table, f"{location}/serving")


def serving_repair(spark: SparkSession, root: str, out: str = None, table: str = None) -> DataFrame:
    """Repair the table named ``table``, or one that is first made from the
    serving history with its symbols unescaped; returns the whole table."""
    out = out or fresh_dir(spark, "serving_repair")
    if table is None:
        table = table_of(out)
        create_serving_table(spark, table, f"{out}/history")
        append_serving(serving.with_month(_serving(spark, root).withColumn("symbol", unescape("symbol"))), table)
    repair_serving(spark, table, read_table(spark, root, "lake_rows"), read_table(spark, root, "lake_commits"), f"{out}/repair")
    return spark.table(table).select(*SERVING_TABLE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

# One copy per trade: the earliest ingestion, then the other columns in order.
DEDUPED_TRADES_SQL = r"""
WITH deduped AS (
  SELECT * FROM serving_trades
  QUALIFY row_number() OVER (
    PARTITION BY symbol, agg_trade_id
    ORDER BY ingestion_time, trade_time, price, quantity, first_trade_id, last_trade_id,
             is_buyer_maker, date, hour) = 1)
"""

DEDUPE_TRADES_SQL = DEDUPED_TRADES_SQL + "SELECT * FROM deduped"

DUPLICATE_REPORT_SQL = r"""
SELECT symbol, agg_trade_id, count(*) AS copies,
       count(DISTINCT (symbol, agg_trade_id, price, quantity, first_trade_id, last_trade_id, trade_time,
                       is_buyer_maker, ingestion_time, date, hour)) AS versions,
       min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion
FROM serving_trades GROUP BY symbol, agg_trade_id HAVING count(*) > 1"""

SERVING_MONTH_PARTITIONS_SQL = r"""
WITH m AS (
  SELECT *, epoch_us(trade_time) // 1000 AS ms FROM serving_trades),
d AS (SELECT *, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS utc_date FROM m)
SELECT symbol, CAST(year(utc_date) * 100 + month(utc_date) AS INTEGER) AS month, count(*) AS rows,
       count(DISTINCT agg_trade_id) AS distinct_trades,
       min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time
FROM d GROUP BY ALL"""

TRADE_ID_GAPS_SQL = r"""
WITH ids AS (SELECT DISTINCT symbol, agg_trade_id FROM serving_trades),
seq AS (SELECT symbol, agg_trade_id AS before_id,
               lag(agg_trade_id) OVER (PARTITION BY symbol ORDER BY agg_trade_id) AS after_id FROM ids)
SELECT symbol, after_id, before_id, before_id - after_id - 1 AS missing
FROM seq WHERE before_id - after_id > 1"""

FILL_RANGE_ISLANDS_SQL = DEDUPED_TRADES_SQL + r"""
, r AS (SELECT symbol, agg_trade_id, first_trade_id, last_trade_id FROM deduped
        WHERE last_trade_id >= first_trade_id),
reach AS (
  SELECT *, max(last_trade_id) OVER (
      PARTITION BY symbol ORDER BY first_trade_id, last_trade_id, agg_trade_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_reach FROM r),
flag AS (
  SELECT *, CASE WHEN prev_reach IS NULL OR first_trade_id - 1 > prev_reach THEN 1 ELSE 0 END AS s FROM reach),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY symbol ORDER BY first_trade_id, last_trade_id, agg_trade_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM flag)
SELECT symbol, min(first_trade_id) AS island_first, max(last_trade_id) AS island_last,
       count(*) AS agg_trades, max(last_trade_id) - min(first_trade_id) + 1 AS fills
FROM numbered GROUP BY symbol, island"""


SERVING_REPAIR_SQL = COMMITTED_FILES_SQL + r"""
, copies AS (
  SELECT nullif(url_decode(replace(symbol, '+', '%2B')), '') AS symbol, agg_trade_id, price, quantity,
         first_trade_id, last_trade_id, trade_time, is_buyer_maker, ingestion_time, date, hour, 0 AS in_lake
  FROM serving_trades
  UNION ALL
  SELECT l.symbol, r.agg_trade_id, r.price, r.quantity, r.first_trade_id, r.last_trade_id,
         make_timestamp(r.trade_time * 1000), r.is_buyer_maker, make_timestamp(r.ingestion_time * 1000),
         DATE '1970-01-01' + CAST(floor(r.trade_time / 86400000) AS INTEGER),
         CAST((((r.trade_time % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER), 1
  FROM lake_rows r JOIN located l USING (file_path)),
counted AS (
  SELECT *, sum(in_lake) OVER trade AS c, sum(1 - in_lake) OVER trade AS s
  FROM (SELECT *, CAST(year(trade_time) * 100 + month(trade_time) AS INTEGER) AS month FROM copies)
  WINDOW trade AS (PARTITION BY symbol, month, agg_trade_id))
SELECT * EXCLUDE (in_lake, c, s) FROM counted
WHERE in_lake = CASE WHEN c > 0 AND c <> s THEN 1 ELSE 0 END"""
