"""Lake jobs: partition values, committed scans, loading, compaction, reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.timecols import beyond_timestamps
from tradelake.operators import lake
from tradelake.operators.serving import with_month
from tradelake.session import fresh_dir
from tradelake.sinks.files import (
    LAKE_TABLE,
    SERVING_TABLE_COLUMNS,
    append_serving,
    create_serving_table,
    file_log,
    table_of,
    write_lake,
    write_parquet,
)
from tradelake.sources.tables import read_table


def _lake(spark: SparkSession, root: str):
    return read_table(spark, root, "lake_rows"), read_table(spark, root, "lake_commits")


def partition_columns(spark: SparkSession, root: str) -> DataFrame:
    return lake.partition_columns(read_table(spark, root, "lake_rows"))


def symbol_from_path(spark: SparkSession, root: str) -> DataFrame:
    return lake.symbol_from_path(read_table(spark, root, "lake_rows"))


def lake_scan(spark: SparkSession, root: str) -> DataFrame:
    return lake.lake_scan(*_lake(spark, root))


def serving_projection(spark: SparkSession, root: str) -> DataFrame:
    return lake.glob_projection(read_table(spark, root, "lake_rows"))


def late_routing(spark: SparkSession, root: str) -> DataFrame:
    return lake.late_routing(*_lake(spark, root))


def lake_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    return lake.partition_inventory(*_lake(spark, root))


def small_file_report(spark: SparkSession, root: str) -> DataFrame:
    return lake.small_file_report(read_table(spark, root, "lake_commits"))


def orphan_file_rows(spark: SparkSession, root: str) -> DataFrame:
    return lake.orphan_file_rows(*_lake(spark, root))


def missing_lake_files(spark: SparkSession, root: str) -> DataFrame:
    rows, commits = _lake(spark, root)
    return lake.missing_lake_files(commits, rows)


def distinct_trades_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct trades per lake date.

    The estimate is a theta sketch that keeps up to 65,536 trades, merged per
    task before the shuffle: exact up to about that number, and off by about
    0.4% beyond it.
    """
    trade = F.concat(F.coalesce("symbol", F.lit("")), F.lit("\n"), F.col("agg_trade_id").cast("string"))
    return (
        lake.lake_scan(*_lake(spark, root))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.theta_sketch_estimate(F.theta_sketch_agg(trade, 16)).alias("approx_trades"),
        )
    )


def lake_serving_rows(lake_rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Committed lake rows in serving shape, with month."""
    return with_month(lake.serving_rows(lake.lake_scan(lake_rows, commits)))


def lake_to_serving(spark: SparkSession, root: str, out: str = None, table: str = None) -> DataFrame:
    """Append the committed lake to the serving table; returns the table's rows.

    The table is created over ``out`` if absent, named after that folder unless
    ``table`` names it.  Trade and ingestion times that no timestamp can hold
    are null there; ``out/times_out_of_range`` keeps those rows as they were.
    """
    out = out or fresh_dir(spark, "lake_to_serving")
    table = table or table_of(out)
    create_serving_table(spark, table, f"{out}/serving")
    rows, commits = _lake(spark, root)
    append_serving(lake_serving_rows(rows, commits), table)
    write_parquet(lake.lake_scan(beyond_timestamps(rows), commits), f"{out}/times_out_of_range")
    return spark.table(table).select(*SERVING_TABLE_COLUMNS)


def compact_lake(lake_rows: DataFrame, commits: DataFrame, new_root: str) -> DataFrame:
    """Rewrite the committed lake at ``new_root`` in few large files per
    folder, with its own commit log at ``new_root/_commits``.  The source
    lake and log are only read.  Returns files and rows per folder."""
    spark = lake_rows.sparkSession
    scanned = lake.lake_scan(lake_rows, commits)
    write_lake(scanned, new_root, mode="errorifexists")
    log = file_log(spark, new_root)
    write_parquet(log, f"{new_root}/_commits", mode="errorifexists")
    written = spark.read.schema(LAKE_TABLE).option("basePath", new_root).parquet(new_root)
    return written.groupBy("symbol", "date", "hour").agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )


def lake_compaction(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    out = out or fresh_dir(spark, "lake_compaction")
    return compact_lake(*_lake(spark, root), f"{out}/lake")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

# Decoded partition values of each committed file.
COMMITTED_FILES_SQL = r"""
WITH committed AS (
  SELECT DISTINCT file_path FROM lake_commits WHERE action = 'add'),
located AS (
  SELECT file_path,
    nullif(url_decode(replace(regexp_extract(file_path, 'symbol=([^/]*)', 1), '+', '%2B')), '') AS symbol,
    TRY_CAST(url_decode(regexp_extract(file_path, 'date=([^/]*)', 1)) AS DATE) AS date,
    TRY_CAST(url_decode(regexp_extract(file_path, 'hour=([^/]*)', 1)) AS INTEGER) AS hour
  FROM committed)
"""

LAKE_SCAN_SQL = COMMITTED_FILES_SQL + r"""
SELECT l.symbol, r.agg_trade_id, r.price, r.quantity, r.first_trade_id, r.last_trade_id, r.trade_time,
       r.is_buyer_maker, r.ingestion_time, l.date, l.hour
FROM lake_rows r JOIN located l USING (file_path)"""

SYMBOL_FROM_PATH_SQL = r"""
SELECT file_path,
  nullif(url_decode(replace(regexp_extract(file_path, 'symbol=([^/]*)', 1), '+', '%2B')), '') AS symbol,
  TRY_CAST(url_decode(regexp_extract(file_path, 'date=([^/]*)', 1)) AS DATE) AS date,
  TRY_CAST(url_decode(regexp_extract(file_path, 'hour=([^/]*)', 1)) AS INTEGER) AS hour,
  count(*) AS rows
FROM lake_rows GROUP BY file_path"""

PARTITION_COLUMNS_SQL = r"""
SELECT *, DATE '1970-01-01' + CAST(floor(trade_time / 86400000) AS INTEGER) AS date,
       CAST((((trade_time % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
FROM lake_rows"""

SERVING_PROJECTION_SQL = r"""
SELECT regexp_extract(file_path, 'symbol=([^/]*)', 1) AS symbol, agg_trade_id, price, quantity,
       first_trade_id, last_trade_id, make_timestamp(trade_time * 1000) AS trade_time, is_buyer_maker,
       make_timestamp(ingestion_time * 1000) AS ingestion_time,
       DATE '1970-01-01' + CAST(floor(trade_time / 86400000) AS INTEGER) AS date,
       CAST((((trade_time % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
FROM lake_rows"""

LATE_ROUTING_SQL = COMMITTED_FILES_SQL + r"""
, added AS (SELECT DISTINCT file_path, batch_id, epoch_us(committed_at) // 1000 AS committed_ms
            FROM lake_commits WHERE action = 'add')
SELECT a.batch_id, r.file_path, r.agg_trade_id, r.trade_time, a.committed_ms - r.trade_time AS lateness_ms,
       coalesce(l.date = DATE '1970-01-01' + CAST(floor(r.trade_time / 86400000) AS INTEGER)
                AND l.hour = CAST((((r.trade_time % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER),
                false) AS in_place
FROM lake_rows r JOIN added a USING (file_path) JOIN located l USING (file_path)
WHERE a.committed_ms - r.trade_time > 3600000"""

LAKE_PARTITION_INVENTORY_SQL = COMMITTED_FILES_SQL + r"""
, sizes AS (SELECT file_path, any_value(file_size) AS file_size FROM lake_commits WHERE action = 'add' GROUP BY 1),
counts AS (SELECT file_path, count(*) AS n FROM lake_rows GROUP BY 1)
SELECT l.symbol, l.date, l.hour, count(*) AS files, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows,
       CAST(sum(s.file_size) AS BIGINT) AS bytes
FROM located l JOIN sizes s USING (file_path) LEFT JOIN counts c USING (file_path)
GROUP BY ALL"""

SMALL_FILE_REPORT_SQL = COMMITTED_FILES_SQL + r"""
, sizes AS (SELECT file_path, any_value(file_size) AS file_size FROM lake_commits WHERE action = 'add' GROUP BY 1)
SELECT l.symbol, l.date, count(*) FILTER (WHERE s.file_size < 131072) AS small_files,
       CAST(sum(s.file_size) FILTER (WHERE s.file_size < 131072) AS BIGINT) AS small_bytes,
       count(*) AS all_files
FROM located l JOIN sizes s USING (file_path) GROUP BY ALL
HAVING count(*) FILTER (WHERE s.file_size < 131072) >= 10"""

ORPHAN_FILE_ROWS_SQL = COMMITTED_FILES_SQL + r"""
, committed_ids AS (
  SELECT DISTINCT l.symbol, r.agg_trade_id FROM lake_rows r JOIN located l USING (file_path)),
orphans AS (
  SELECT r.file_path,
    nullif(url_decode(replace(regexp_extract(r.file_path, 'symbol=([^/]*)', 1), '+', '%2B')), '') AS symbol,
    r.agg_trade_id
  FROM lake_rows r WHERE r.file_path NOT IN (SELECT file_path FROM lake_commits))
SELECT o.file_path, o.symbol, count(*) AS rows, count(c.agg_trade_id) AS copies
FROM orphans o LEFT JOIN committed_ids c ON c.symbol = o.symbol AND c.agg_trade_id = o.agg_trade_id
GROUP BY o.file_path, o.symbol"""

MISSING_LAKE_FILES_SQL = r"""
SELECT DISTINCT batch_id, file_path, file_size, committed_at FROM lake_commits
WHERE file_path NOT IN (SELECT DISTINCT file_path FROM lake_rows)"""
