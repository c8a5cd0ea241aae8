"""Loads that go through the lake's own files and commit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import lake, wire
from tradelake.plans.topic import write_topic_to_lake
from tradelake.schemas import LAKE_COMMITS
from tradelake.session import fresh_dir
from tradelake.sinks.files import SERVING_TABLE_COLUMNS, append_to_lake, table_of, write_parquet
from tradelake.sources.tables import read_table
from tradelake.streaming.common import file_stream, run_until_done
from tradelake.streaming.lake import lake_file_stream, lake_to_serving_stream


def load_new_files(spark: SparkSession, out: str, table: str) -> None:
    """Load the files of ``out/lake`` that its commit log ``out/commits`` lists
    and that ``table`` does not hold yet.  Which files were seen is kept in
    ``out/checkpoint``, so a run reads new files and log entries only."""
    run_until_done(
        lake_to_serving_stream(
            lake_file_stream(spark, f"{out}/lake"),
            file_stream(spark, f"{out}/commits", LAKE_COMMITS),
            f"{out}/serving",
            f"{out}/checkpoint",
            {"availableNow": True},
            table,
        )
    )


def records_to_serving(records: DataFrame, out: str, table: str) -> DataFrame:
    """Append topic records to the lake under ``out``, load its new files into
    ``table``, and return the table.

    Each record of the trades topic that decodes is one row, repeats at other
    offsets included; the others go to ``out/quarantine``.  Symbols come from
    the files' paths, where an empty one is null.
    """
    spark = records.sparkSession
    write_topic_to_lake(records, f"{out}/lake", f"{out}/quarantine", f"{out}/commits")
    load_new_files(spark, out, table)
    return spark.table(table).select(*SERVING_TABLE_COLUMNS)


def topic_to_serving(spark: SparkSession, root: str, out: str = None, table: str = None) -> DataFrame:
    """Carry all topic records into the serving table by way of lake files."""
    out = out or fresh_dir(spark, "topic_to_serving")
    return records_to_serving(read_table(spark, root, "topic_records"), out, table or table_of(out))


def backfill_lake(records: DataFrame, lake_rows: DataFrame, commits: DataFrame, lake_root: str, commit_log: str) -> DataFrame:
    """Append the trades of topic records that the committed lake lacks to
    ``lake_root``, list the new files in ``commit_log``, and return these trades.

    Files that no commit lists do not count, and trades of listed files that are
    gone are appended again.  Existing files are only read, and a second run
    finds nothing to add.
    """
    spark = records.sparkSession
    missing = lake.trades_missing_in_lake(wire.wire_decode(records), lake.lake_scan(lake_rows, commits))
    found = fresh_dir(spark, "missing_trades")
    write_parquet(missing, found)
    missing = spark.read.schema(missing.schema).parquet(found)
    last = commits.agg(F.max("batch_id")).first()[0]
    append_to_lake(missing, lake_root, commit_log, 0 if last is None else last + 1)
    return missing


def lake_backfill(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Fill the gaps of the lake from the topic, with new files under ``out``."""
    out = out or fresh_dir(spark, "lake_backfill")
    records, rows, commits = (read_table(spark, root, name) for name in ("topic_records", "lake_rows", "lake_commits"))
    return backfill_lake(records, rows, commits, f"{out}/lake", f"{out}/commits")
