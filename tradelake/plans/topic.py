"""Topic jobs: wire codec, topic reports, offsets, and the topic-to-lake backfill."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import feed, lake, topic, wire
from tradelake.session import fresh_dir
from tradelake.sinks.files import append_to_lake, read_lake, write_lake, write_parquet
from tradelake.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def wire_encode(spark: SparkSession, root: str) -> DataFrame:
    return wire.wire_encode(read_table(spark, root, "serving_trades"))


def wire_header(spark: SparkSession, root: str) -> DataFrame:
    return wire.wire_header(_records(spark, root))


def wire_decode(spark: SparkSession, root: str) -> DataFrame:
    return wire.wire_decode(_records(spark, root))


def wire_decode_strict(spark: SparkSession, root: str) -> DataFrame:
    return wire.wire_decode_strict(_records(spark, root))


def schema_id_census(spark: SparkSession, root: str) -> DataFrame:
    return wire.schema_id_census(_records(spark, root))


def replayed_records(spark: SparkSession, root: str) -> DataFrame:
    return topic.replayed_records(_records(spark, root))


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    return topic.partition_skew(_records(spark, root))


def checkpoint_resume(spark: SparkSession, root: str) -> DataFrame:
    return topic.checkpoint_resume(read_table(spark, root, "stream_progress"), _records(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return topic.consumer_lag(_records(spark, root), read_table(spark, root, "stream_progress"))


def _decoded(records: DataFrame) -> DataFrame:
    return wire.decode_records(wire.trades_topic(records), ["topic", "partition", "offset"])


def _split(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = decoded.where(F.col("decoded")).drop("topic", "partition", "offset", "decoded")
    return lake.partition_columns(good), decoded.where(~F.col("decoded")).select("topic", "partition", "offset")


def decoded_lake_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded trades-topic records into lake rows (with UTC date and
    hour) and the quarantine of records that do not decode."""
    return _split(_decoded(records))


def write_topic_to_lake(records: DataFrame, lake_root: str, quarantine: str, commits: str = None) -> None:
    """Append records to a lake, and to its commit log if that is given; those
    that do not decode go to ``quarantine``.  All are decoded once."""
    decoded = _decoded(records).persist(StorageLevel.DISK_ONLY)
    try:
        good, bad = _split(decoded)
        if commits:
            append_to_lake(good, lake_root, commits)
        else:
            write_lake(good, lake_root)
        write_parquet(bad, quarantine)
    finally:
        decoded.unpersist()


def topic_to_lake(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Backfill the lake from the trades topic; returns the lake read back."""
    out = out or fresh_dir(spark, "topic_to_lake")
    write_topic_to_lake(_records(spark, root), f"{out}/lake", f"{out}/quarantine")
    return read_lake(spark, f"{out}/lake")


def topic_lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    decoded = wire.wire_decode(_records(spark, root)).where(F.col("decoded"))
    scanned = lake.lake_scan(read_table(spark, root, "lake_rows"), read_table(spark, root, "lake_commits"))
    return feed.pair_reconciliation(decoded, scanned, "topic", "lake")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

CHECKPOINT_RESUME_SQL = r"""
WITH prog AS (SELECT DISTINCT * FROM stream_progress WHERE topic = 'trades.agg'),
recs AS (SELECT partition, "offset" FROM topic_records WHERE topic = 'trades.agg'),
parts AS (SELECT partition FROM prog UNION SELECT partition FROM recs),
last AS (SELECT partition, max(batch_id) AS last_batch, arg_max(end_offset, batch_id) AS committed_end
         FROM prog WHERE committed GROUP BY partition),
firsts AS (SELECT partition, min(start_offset) AS first_start FROM prog GROUP BY partition),
earliest AS (SELECT partition, min("offset") AS first_offset FROM recs GROUP BY partition),
points AS (
  SELECT p.partition, l.last_batch, coalesce(l.committed_end, f.first_start, e.first_offset) AS resume_offset
  FROM parts p LEFT JOIN last l USING (partition) LEFT JOIN firsts f USING (partition)
  LEFT JOIN earliest e USING (partition)),
redo AS (
  SELECT pt.partition, max(g.batch_id) AS redo_batch FROM points pt JOIN prog g USING (partition)
  WHERE NOT g.committed AND (pt.last_batch IS NULL OR g.batch_id > pt.last_batch) GROUP BY pt.partition)
SELECT pt.partition, pt.last_batch, pt.resume_offset, r.redo_batch,
  (SELECT count(*) FROM recs WHERE recs.partition = pt.partition AND recs."offset" >= pt.resume_offset) AS pending
FROM points pt LEFT JOIN redo r USING (partition)"""

CONSUMER_LAG_SQL = r"""
WITH prog AS (SELECT DISTINCT * FROM stream_progress WHERE topic = 'trades.agg' AND committed),
ce AS (SELECT partition, arg_max(end_offset, batch_id) AS committed_end FROM prog GROUP BY partition),
recs AS (SELECT partition, "offset" FROM topic_records WHERE topic = 'trades.agg')
SELECT r.partition, max(r."offset") + 1 AS log_end, ce.committed_end,
       max(r."offset") + 1 - ce.committed_end AS lag,
       count(*) FILTER (WHERE ce.committed_end IS NULL OR r."offset" >= ce.committed_end) AS records_behind
FROM recs r LEFT JOIN ce USING (partition) GROUP BY r.partition, ce.committed_end"""

REPLAYED_RECORDS_SQL = r"""
SELECT topic, partition, "offset", first_offset, CAST(copy AS INTEGER) AS copy FROM (
  SELECT topic, partition, "offset",
         min("offset") OVER (PARTITION BY topic, partition, key, value) AS first_offset,
         row_number() OVER (PARTITION BY topic, partition, key, value ORDER BY "offset") AS copy
  FROM topic_records)
WHERE copy >= 2"""

PARTITION_SKEW_SQL = r"""
WITH t AS (SELECT * FROM topic_records WHERE topic = 'trades.agg'),
per_key AS (SELECT partition, key, count(*) AS n FROM t WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT partition, key AS top_key, n AS top_key_records FROM per_key
        QUALIFY row_number() OVER (PARTITION BY partition ORDER BY n DESC, key) = 1),
counts AS (SELECT partition, count(*) AS records FROM t GROUP BY partition)
SELECT c.partition, c.records, c.records / sum(c.records) OVER () AS share,
       coalesce((SELECT count(*) FROM per_key k WHERE k.partition = c.partition), 0) AS keys,
       top.top_key, coalesce(top.top_key_records, 0) AS top_key_records
FROM counts c LEFT JOIN top USING (partition)"""
