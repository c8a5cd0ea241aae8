"""The Parquet lake: partition values, committed-file scans and file reports.

The lake is a set of files under ``symbol=/date=/hour=`` folders and a
commit log listing the files each write committed.  Files a failed task
attempt left behind are in the folders but not in the log, so every reader
goes through the log.  Path decoding runs once per file, on the commit log
side, and is joined to the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions import paths
from tradelake.functions.timecols import (
    MS_PER_HOUR,
    floor_to,
    to_timestamp_ms,
    utc_date,
    utc_hour,
)
from tradelake.schemas import LAKE_FILE_FIELDS

LAKE_COLUMNS = [name for name, _ in LAKE_FILE_FIELDS]
ADD = "add"


def partition_columns(df: DataFrame, ms: str = "trade_time") -> DataFrame:
    """Append the UTC ``date`` and ``hour`` of an epoch-millisecond column."""
    return df.withColumns({"date": utc_date(ms), "hour": utc_hour(ms)})


def with_path_partitions(df: DataFrame, path: str = "file_path") -> DataFrame:
    """Append ``symbol``, ``date`` and ``hour`` decoded from a file path."""
    return df.withColumns(
        {
            "symbol": paths.path_symbol(path),
            "date": paths.path_date(path),
            "hour": paths.path_hour(path),
        }
    )


def symbol_from_path(lake_rows: DataFrame) -> DataFrame:
    """One row per lake file: its decoded partition values and row count."""
    files = lake_rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    return with_path_partitions(files).select("file_path", "symbol", "date", "hour", "rows")


def committed_files(commits: DataFrame) -> DataFrame:
    """Distinct files the commit log adds, with their decoded partitions."""
    added = commits.where(F.col("action") == ADD).select("file_path").distinct()
    return with_path_partitions(added)


def lake_scan(lake_rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Rows of committed files only, with symbol, date and hour from the path.

    Listed files without rows simply contribute nothing; unlisted files,
    left by failed task attempts, are ignored.
    """
    files = committed_files(commits)
    return lake_rows.join(files, "file_path", "inner").select(
        "symbol", *LAKE_COLUMNS, "date", "hour"
    )


def serving_rows(lake: DataFrame) -> DataFrame:
    """Serving shape of lake rows: typed times, UTC date and hour recomputed
    from the trade time rather than taken from the path."""
    return lake.select(
        "symbol",
        "agg_trade_id",
        "price",
        "quantity",
        "first_trade_id",
        "last_trade_id",
        to_timestamp_ms("trade_time").alias("trade_time"),
        "is_buyer_maker",
        to_timestamp_ms("ingestion_time").alias("ingestion_time"),
        utc_date("trade_time").alias("date"),
        utc_hour("trade_time").alias("hour"),
    )


def glob_projection(lake_rows: DataFrame) -> DataFrame:
    """A loader that globs every file: uncommitted files included and the
    symbol taken raw from the path, escapes and all."""
    return serving_rows(
        lake_rows.withColumn("symbol", paths.raw_segment("file_path", "symbol"))
    )


def partition_inventory(lake_rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Files, rows and bytes of each committed symbol/date/hour folder."""
    added = commits.where(F.col("action") == ADD)
    per_file = added.groupBy("file_path").agg(F.first("file_size").alias("file_size"))
    rows = lake_rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    files = with_path_partitions(per_file).join(rows, "file_path", "left")
    return files.groupBy("symbol", "date", "hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.sum("file_size").alias("bytes"),
    )


def small_file_report(
    commits: DataFrame, small_bytes: int = 131_072, min_files: int = 10
) -> DataFrame:
    """Symbol-days holding at least ``min_files`` committed files under
    ``small_bytes`` each: candidates for compaction."""
    added = commits.where(F.col("action") == ADD)
    per_file = added.groupBy("file_path").agg(F.first("file_size").alias("file_size"))
    located = per_file.withColumns(
        {"symbol": paths.path_symbol("file_path"), "date": paths.path_date("file_path")}
    )
    small = F.col("file_size") < small_bytes
    summary = located.groupBy("symbol", "date").agg(
        F.count(F.when(small, 1)).alias("small_files"),
        F.sum(F.when(small, F.col("file_size"))).alias("small_bytes"),
        F.count(F.lit(1)).alias("all_files"),
    )
    return summary.where(F.col("small_files") >= min_files)


def orphan_file_rows(lake_rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Files in the lake that no commit lists, and how many of their rows
    repeat a (symbol, agg_trade_id) of a committed file."""
    listed = commits.select("file_path").distinct()
    orphans = lake_rows.join(listed, "file_path", "left_anti").withColumn(
        "symbol", paths.path_symbol("file_path")
    )
    committed_ids = (
        lake_scan(lake_rows, commits)
        .select("symbol", "agg_trade_id")
        .distinct()
        .withColumn("_committed", F.lit(True))
    )
    marked = orphans.join(
        committed_ids,
        (orphans["symbol"] == committed_ids["symbol"])
        & (orphans["agg_trade_id"] == committed_ids["agg_trade_id"]),
        "left",
    ).select(orphans["file_path"], orphans["symbol"], committed_ids["_committed"])
    return marked.groupBy("file_path", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("_committed")).alias("copies"),
    )


def missing_lake_files(commits: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Commit-log entries whose file holds no rows in the store."""
    present = lake_rows.select("file_path").distinct()
    return (
        commits.join(present, "file_path", "left_anti")
        .select("batch_id", "file_path", "file_size", "committed_at")
        .distinct()
    )


def late_routing(lake_rows: DataFrame, commits: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Rows committed more than ``late_ms`` after their trade time, and
    whether their folder is the trade's own UTC date and hour."""
    added = commits.where(F.col("action") == ADD).select(
        "file_path", "batch_id", F.unix_millis("committed_at").alias("_committed_ms")
    ).distinct()
    added = with_path_partitions(added)
    rows = lake_rows.join(added, "file_path", "inner")
    lateness = F.try_subtract("_committed_ms", "trade_time")
    in_place = F.coalesce(
        (F.col("date") == utc_date("trade_time")) & (F.col("hour") == utc_hour("trade_time")),
        F.lit(False),
    )
    return rows.where(F.col("trade_time") < F.col("_committed_ms") - late_ms).select(
        "batch_id",
        "file_path",
        "agg_trade_id",
        "trade_time",
        lateness.alias("lateness_ms"),
        in_place.alias("in_place"),
    )


def trades_missing_in_lake(decoded: DataFrame, held: DataFrame) -> DataFrame:
    """Trades of decoded topic records that the lake rows ``held`` lack, each once.

    Trades are told apart by symbol and id, an empty symbol being null as in the
    lake's paths.  Of repeated records the one ingested first counts, then the
    one at the least partition and offset.  What the lake holds is left alone,
    even with other values.
    """
    symbol = F.when(F.col("symbol") != "", F.col("symbol"))
    rest = [name for name in LAKE_COLUMNS if name not in ("agg_trade_id", "ingestion_time")]
    first = (
        decoded.where("decoded")
        .groupBy(symbol.alias("symbol"), "agg_trade_id")
        .agg(F.min(F.struct("ingestion_time", "partition", "offset", *rest)).alias("first"))
    )
    known = held.select(symbol.alias("held_symbol"), F.col("agg_trade_id").alias("held_id"))
    same = F.col("symbol").eqNullSafe(F.col("held_symbol")) & (F.col("agg_trade_id") == F.col("held_id"))
    missing = first.join(known, same, "left_anti").select("symbol", "agg_trade_id", "first.*")
    return partition_columns(missing.select("symbol", *LAKE_COLUMNS))


def hour_start_ms(ms: str) -> F.Column:
    return floor_to(ms, MS_PER_HOUR)
