"""File-based sinks.  Paths are any Hadoop URI (``file:``, ``s3a:``, ...)."""

import contextlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tradelake.functions.paths import unescape
from tradelake.schemas import LAKE_FILE_FIELDS, SERVING_FIELDS
from tradelake.session import fresh_dir

LAKE_PARTITIONS = ("symbol", "date", "hour")
SERVING_PARTITIONS = ("symbol", "month")
SERVING_ORDER = ("symbol", "trade_time", "agg_trade_id")
MAX_RECORDS_PER_FILE = 1_000_000

LAKE_TABLE = StructType(
    [StructField(n, t, True) for n, t in LAKE_FILE_FIELDS]
    + [
        StructField("symbol", StringType(), True),
        StructField("date", DateType(), True),
        StructField("hour", IntegerType(), True),
    ]
)
SERVING_TABLE = StructType(
    [StructField(n, t, True) for n, t in SERVING_FIELDS if n != "symbol"]
    + [StructField("symbol", StringType(), True), StructField("month", IntegerType(), True)]
)
SERVING_TABLE_COLUMNS = [n for n, _ in SERVING_FIELDS] + ["month"]


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings):
    """Set SQL settings for the duration of a write, then restore them."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def parallelism(df: DataFrame) -> int:
    """Tasks that a write is dealt to, however few bytes it has."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def write_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def write_lake(trades: DataFrame, root: str, mode: str = "append") -> None:
    """Append trades as Snappy Parquet under ``symbol=/date=/hour=`` folders.

    Range partitioning on the folder keys gives each task a contiguous run of
    folders (few files per folder) and splits a busy folder across tasks by
    trade time instead of sending it to one task.  Symbol-days come in the order
    of a hash: files take longer than rows, and rare symbols have more files for
    their rows, so a task should not get only those.
    """
    ordered = trades.repartitionByRange(
        parallelism(trades), F.hash("symbol", "date"), *LAKE_PARTITIONS, "trade_time", "agg_trade_id"
    )
    (
        ordered.write.mode(mode)
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(root)
    )


def append_to_lake(trades: DataFrame, root: str, commits: str, batch_id: int = 0) -> None:
    """Append trades to a lake and list the new files in its commit log, the
    folder ``commits``.  Files of a run that ended before it listed them are
    never listed, so readers that follow the log leave them out."""
    spark = trades.sparkSession
    write_parquet(trades.limit(0), root)  # makes the folder, if there is none
    before = fresh_dir(spark, "lake_files")
    write_parquet(file_log(spark, root).select("file_path"), before)
    write_lake(trades, root)
    known = spark.read.schema("file_path string").parquet(before)
    write_parquet(file_log(spark, root, batch_id).join(known, "file_path", "left_anti"), commits)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Read a lake written by ``write_lake``; partition values come back as
    declared text, date and integer ('007' stays text, escapes are undone)."""
    return (
        spark.read.schema(LAKE_TABLE)
        .option("basePath", root)
        .parquet(root)
        .select("symbol", *[n for n, _ in LAKE_FILE_FIELDS], "date", "hour")
    )


def serving_sorted(rows: DataFrame) -> DataFrame:
    """Serving rows range-partitioned and sorted into storage order."""
    return rows.repartitionByRange(
        parallelism(rows), "symbol", "month", "trade_time", "agg_trade_id"
    ).sortWithinPartitions("symbol", "month", "trade_time", "agg_trade_id")


def write_serving(rows: DataFrame, location: str, mode: str = "append") -> None:
    """Write serving rows partitioned by symbol and month, each file sorted by
    symbol, trade time and id; timestamps as INT64 microseconds so time
    predicates reach the Parquet reader."""
    spark = rows.sparkSession
    with session_conf(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
        (
            serving_sorted(rows)
            .write.mode(mode)
            .option("compression", "snappy")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(*SERVING_PARTITIONS)
            .parquet(location)
        )


def read_serving(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.schema(SERVING_TABLE)
        .option("basePath", location)
        .parquet(location)
        .select(*SERVING_TABLE_COLUMNS)
    )


def create_serving_table(spark: SparkSession, name: str, location: str, by_batch: bool = False) -> None:
    """Create the serving table over ``location`` unless it already exists;
    ``by_batch`` for one whose loads write a folder for each batch."""
    batch, by = (", batch_id BIGINT", ", batch_id") if by_batch else ("", "")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} (
              agg_trade_id BIGINT, price STRING, quantity STRING,
              first_trade_id BIGINT, last_trade_id BIGINT, trade_time TIMESTAMP,
              is_buyer_maker BOOLEAN, ingestion_time TIMESTAMP, date DATE, hour INT,
              symbol STRING, month INT{batch})
            USING parquet PARTITIONED BY (symbol, month{by}) LOCATION '{location}'"""
    )


def _described(spark: SparkSession, name: str, what: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == what).first()["data_type"]


def register_partitions(spark: SparkSession, name: str) -> None:
    """Make the symbol and month folders written since show in the table."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def table_of(folder: str) -> str:
    """Table name made from the last part of a folder's path."""
    return re.sub(r"\W", "_", folder.rstrip("/").rsplit("/", 1)[-1], flags=re.ASCII)


def repoint_table(spark: SparkSession, name: str, location: str) -> None:
    """Put a serving table on a new location, with the partitions there.

    Known partitions would keep their old folders, so the table's entry is made
    anew.  Only external tables are taken: with them no file is deleted.
    """
    if _described(spark, name, "Type") != "EXTERNAL":
        raise ValueError(f"{name} owns its files; only an external table can be moved")
    spark.sql(f"DROP TABLE {name}")
    create_serving_table(spark, name, location)
    register_partitions(spark, name)


def append_serving(rows: DataFrame, table: str) -> None:
    """Append serving rows with month to a table.  Each row goes to the folder
    that its symbol and month partition stands on, also if that was moved."""
    spark = rows.sparkSession
    settings = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS", "spark.sql.files.maxRecordsPerFile": MAX_RECORDS_PER_FILE}
    with session_conf(spark, **settings):
        serving_sorted(rows).select(*spark.table(table).columns).write.insertInto(table)


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "null" if value is None else str(value)


def move_partitions(spark: SparkSession, name: str, location: str) -> int:
    """Put the partitions written under ``location`` in place of the table's
    own, one after the other, and return their number.

    Each changes in one step of the catalog, so readers find the table at any
    time; other partitions and all old files stay as they are.  One row for each
    partition reaches the driver, which the catalog needs in any case.
    """
    folder = F.regexp_replace(unescape("_metadata.file_path"), "/[^/]*$", "")
    files = spark.read.schema(SERVING_TABLE).option("basePath", location).parquet(location)
    moved = files.select(*SERVING_PARTITIONS, folder.alias("folder")).distinct().collect()
    places = [
        (f"PARTITION (symbol = {_literal(row.symbol)}, month = {_literal(row.month)})", _literal(row.folder)) for row in moved
    ]
    for at in range(0, len(places), 500):
        some = " ".join(f"{partition} LOCATION {folder}" for partition, folder in places[at : at + 500])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {some}")
    for partition, folder in places:
        spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {folder}")
    spark.catalog.refreshTable(name)
    return len(moved)


def file_log(spark: SparkSession, root: str, batch_id: int = 0) -> DataFrame:
    """A commit log of the Parquet files under ``root``: one ``add`` per file.

    Files are listed with the ``binaryFile`` source without reading their
    contents; paths are stored in the same escaped form the lake's own log
    uses (``symbol=KOVA%2FUSDZ``).
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(unescape("_metadata.file_path").alias("file_path"), "length")
    )
    return listing.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        "file_path",
        F.col("length").alias("file_size"),
        F.lit("add").alias("action"),
        F.current_timestamp().alias("committed_at"),
    )
