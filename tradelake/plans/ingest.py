"""Frame ingest jobs and feed reports."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradelake.functions import frames as fr
from tradelake.functions.timecols import beyond_timestamps, to_timestamp_ms, utc_date, utc_hour, utc_month
from tradelake.operators import feed, ingest, lake, wire
from tradelake.session import fresh_dir
from tradelake.sinks.files import (
    SERVING_TABLE_COLUMNS,
    append_serving,
    create_serving_table,
    table_of,
    write_parquet,
)
from tradelake.sources.tables import read_table


def _frames(spark: SparkSession, root: str):
    return read_table(spark, root, "trade_frames"), read_table(spark, root, "symbols")


def record_contract(spark: SparkSession, root: str) -> DataFrame:
    return ingest.record_contract(*_frames(spark, root))


def symbol_filter(spark: SparkSession, root: str) -> DataFrame:
    return ingest.symbol_filter(*_frames(spark, root))


def parse_frames(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_frames(*_frames(spark, root))


def frame_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.frame_rejects(*_frames(spark, root))


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.delivery_counts(*_frames(spark, root))


def keyed_records(spark: SparkSession, root: str) -> DataFrame:
    return ingest.keyed_records(ingest.parse_frames(*_frames(spark, root)))


def topic_records_of(trades: DataFrame, topic: str = wire.TRADES_TOPIC) -> DataFrame:
    """Keyed, framed records of accepted trades: ``key, value, topic``."""
    return wire.encode_trades(trades).select(
        ingest.symbol_key("symbol").alias("key"), "value", F.lit(topic).alias("topic")
    )


def publish_frames(frames: DataFrame, symbols: DataFrame, out: str, run_id: int = 0) -> dict:
    """Ingest one run of frames: records to ``out/topic``, quarantine to
    ``out/quarantine``, accepted and rejected counts to ``out/runs``.

    Frames are parsed once, while the topic is written; what the quarantine
    needs is kept on disk until then.  Counts are observed on the way.
    """
    stats = Observation(f"frames_{run_id}")
    outcome = ingest.classified_trades(frames, symbols).observe(
        stats,
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reject_reason") == fr.NOT_SUBSCRIBED, 1)).alias("dropped"),
        F.count(F.when(F.col("reject_reason").isin(*ingest.QUARANTINE_REASONS), 1)).alias("quarantined"),
    ).persist(StorageLevel.DISK_ONLY)
    try:
        write_parquet(topic_records_of(outcome.where("trade is not null").select("trade.*")), f"{out}/topic")
        write_parquet(outcome.where("reject is not null").select("reject.*"), f"{out}/quarantine")
    finally:
        outcome.unpersist()
    counts = dict(stats.get)
    spark = frames.sparkSession
    run = spark.createDataFrame(
        [(run_id, counts["frames"], counts["accepted"], counts["dropped"], counts["quarantined"])],
        "run_id long, frames long, accepted long, dropped long, quarantined long",
    )
    write_parquet(run, f"{out}/runs")
    return counts


def frames_to_topic(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Batch ingest of landed frames into the trades topic; returns the topic.

    For frames that landed as text files, pass ``read_frame_files`` to
    ``publish_frames``."""
    out = out or fresh_dir(spark, "frames_to_topic")
    publish_frames(*_frames(spark, root), out)
    return spark.read.schema("key binary, value binary, topic string").parquet(f"{out}/topic")


def serving_rows_from_trades(trades: DataFrame) -> DataFrame:
    """Serving shape of trade records, with month."""
    return trades.select(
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
        utc_month("trade_time").alias("month"),
    )


def frames_to_serving(spark: SparkSession, root: str, out: str = None, table: str = None) -> DataFrame:
    """End-to-end backfill: landed frames straight into the serving layout.

    Rejected frames are quarantined; accepted ones are written partitioned by
    symbol and month, each file sorted by symbol, trade time and id, and
    appended to the table, which is created if absent and named after the
    folder ``out`` unless ``table`` names it.  Times that no timestamp can hold
    are null there; ``out/times_out_of_range`` keeps those rows as they were.
    """
    out = out or fresh_dir(spark, "frames_to_serving")
    table = table or table_of(out)
    create_serving_table(spark, table, f"{out}/serving")
    outcome = ingest.classified_trades(*_frames(spark, root)).persist(StorageLevel.DISK_ONLY)
    try:
        trades = outcome.where("trade is not null").select("trade.*")
        append_serving(serving_rows_from_trades(trades), table)
        write_parquet(beyond_timestamps(trades), f"{out}/times_out_of_range")
        write_parquet(outcome.where("reject is not null").select("reject.*"), f"{out}/quarantine")
    finally:
        outcome.unpersist()
    return spark.table(table).select(*SERVING_TABLE_COLUMNS)


def arrival_throughput(spark: SparkSession, root: str) -> DataFrame:
    return feed.arrival_throughput(read_table(spark, root, "trade_frames"))


def subscription_coverage(spark: SparkSession, root: str) -> DataFrame:
    return feed.subscription_coverage(*_frames(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_arrivals(parse_frames(spark, root))


def stream_symbol_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return feed.stream_symbol_mismatch(read_table(spark, root, "trade_frames"))


def unknown_symbols(spark: SparkSession, root: str) -> DataFrame:
    return feed.unknown_symbols(parse_frames(spark, root), read_table(spark, root, "symbols"))


def price_text_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return feed.price_text_anomalies(parse_frames(spark, root))


def symbol_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return feed.symbol_case_conflicts(parse_frames(spark, root), read_table(spark, root, "symbols"))


def frames_lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    scanned = lake.lake_scan(read_table(spark, root, "lake_rows"), read_table(spark, root, "lake_commits"))
    return feed.pair_reconciliation(parse_frames(spark, root), scanned, "frames", "lake")


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    return feed.quarantine_trend(*_frames(spark, root))


def quarantine_replay(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Recover trades from quarantined frames with harmless faults; all others
    stay in quarantine, in ``out/quarantine``."""
    out = out or fresh_dir(spark, "quarantine_replay")
    replayed = ingest.replayed_quarantine(*_frames(spark, root))
    write_parquet(replayed, f"{out}/replayed")
    replayed = spark.read.schema(replayed.schema).parquet(f"{out}/replayed")
    write_parquet(replayed.where("trade is null").drop("trade"), f"{out}/quarantine")
    return replayed.where("trade is not null").select("trade.*")


def feed_silence_minutes(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_silence_minutes(parse_frames(spark, root), read_table(spark, root, "symbols"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the jobs above on small tables.
# ---------------------------------------------------------------------------

# Every frame with its contract outcome; the base of the other statements.
FRAME_CONTRACT_SQL = r"""
WITH f AS (
  SELECT value, arrival_ms, landed_file,
         trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM trade_frames),
p AS (SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM f),
subs AS (SELECT DISTINCT lower(symbol) || '@aggTrade' AS stream FROM symbols WHERE subscribed),
ty AS (
  SELECT *,
    json_type(j) AS t_top, json_type(j, '$.stream') AS t_stream, json_type(j, '$.data') AS t_data,
    json_type(j, '$.data.s') AS t_s, json_type(j, '$.data.a') AS t_a, json_type(j, '$.data.p') AS t_p,
    json_type(j, '$.data.q') AS t_q, json_type(j, '$.data.f') AS t_f, json_type(j, '$.data.l') AS t_l,
    json_type(j, '$.data.T') AS t_T, json_type(j, '$.data.m') AS t_m
  FROM p),
c AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR t_top <> 'OBJECT' THEN 'malformed'
      WHEN t_stream IS DISTINCT FROM 'VARCHAR'
           OR (j ->> '$.stream') NOT IN (SELECT stream FROM subs) THEN 'not_subscribed'
      WHEN t_data IS DISTINCT FROM 'OBJECT' THEN 'no_data'
      WHEN coalesce(t_s, 'NULL') = 'NULL' OR coalesce(t_a, 'NULL') = 'NULL' OR coalesce(t_p, 'NULL') = 'NULL'
        OR coalesce(t_q, 'NULL') = 'NULL' OR coalesce(t_f, 'NULL') = 'NULL' OR coalesce(t_l, 'NULL') = 'NULL'
        OR coalesce(t_T, 'NULL') = 'NULL' OR coalesce(t_m, 'NULL') = 'NULL' THEN 'missing_field'
      WHEN t_s <> 'VARCHAR' OR t_p <> 'VARCHAR' OR t_q <> 'VARCHAR' OR t_m <> 'BOOLEAN'
        OR NOT (t_a = 'BIGINT' OR (t_a = 'UBIGINT' AND TRY_CAST(j ->> '$.data.a' AS UBIGINT) <= 9223372036854775807))
        OR NOT (t_f = 'BIGINT' OR (t_f = 'UBIGINT' AND TRY_CAST(j ->> '$.data.f' AS UBIGINT) <= 9223372036854775807))
        OR NOT (t_l = 'BIGINT' OR (t_l = 'UBIGINT' AND TRY_CAST(j ->> '$.data.l' AS UBIGINT) <= 9223372036854775807))
        OR NOT (t_T = 'BIGINT' OR (t_T = 'UBIGINT' AND TRY_CAST(j ->> '$.data.T' AS UBIGINT) <= 9223372036854775807))
        THEN 'wrong_type'
    END AS reject_reason
  FROM ty)
"""

RECORD_CONTRACT_SQL = FRAME_CONTRACT_SQL + "SELECT value, arrival_ms, landed_file, reject_reason FROM c"

PARSED_TRADES_SQL = FRAME_CONTRACT_SQL + r""",
trades AS (
  SELECT j ->> '$.data.s' AS symbol, (j ->> '$.data.a')::BIGINT AS agg_trade_id,
         j ->> '$.data.p' AS price, j ->> '$.data.q' AS quantity,
         (j ->> '$.data.f')::BIGINT AS first_trade_id, (j ->> '$.data.l')::BIGINT AS last_trade_id,
         (j ->> '$.data.T')::BIGINT AS trade_time, (j ->> '$.data.m')::BOOLEAN AS is_buyer_maker,
         arrival_ms AS ingestion_time
  FROM c WHERE reject_reason IS NULL)
"""

PARSE_FRAMES_SQL = PARSED_TRADES_SQL + "SELECT * FROM trades"

FRAME_REJECTS_SQL = FRAME_CONTRACT_SQL + r"""
SELECT value, arrival_ms, landed_file, reject_reason FROM c
WHERE reject_reason IN ('malformed', 'no_data', 'missing_field', 'wrong_type')"""

DELIVERY_COUNTS_SQL = FRAME_CONTRACT_SQL + r"""
SELECT landed_file, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS frames
FROM c GROUP BY ALL"""

SYMBOL_FILTER_SQL = FRAME_CONTRACT_SQL + r"""
SELECT c.value, c.arrival_ms, c.landed_file, s.symbol
FROM c JOIN symbols s ON s.subscribed AND c.t_stream = 'VARCHAR'
  AND (c.j ->> '$.stream') = lower(s.symbol) || '@aggTrade'
WHERE c.j IS NOT NULL AND c.t_top = 'OBJECT'"""

LATE_ARRIVALS_SQL = PARSED_TRADES_SQL + r"""
SELECT symbol, agg_trade_id, trade_time, ingestion_time, ingestion_time - trade_time AS delay_ms
FROM trades WHERE ingestion_time - trade_time > 3600000"""

UNKNOWN_SYMBOLS_SQL = PARSED_TRADES_SQL + r"""
SELECT symbol, count(*) AS frames, min(ingestion_time) AS first_arrival, max(ingestion_time) AS last_arrival
FROM trades WHERE symbol NOT IN (SELECT symbol FROM symbols) GROUP BY symbol"""

PRICE_TEXT_ANOMALIES_SQL = PARSED_TRADES_SQL + r"""
, flagged AS (
  SELECT *, NOT regexp_full_match(price, '[0-9]+(\.[0-9]+)?') AS bp,
            NOT regexp_full_match(quantity, '[0-9]+(\.[0-9]+)?') AS bq FROM trades)
SELECT symbol, agg_trade_id, price, quantity, ingestion_time,
       CASE WHEN bp AND bq THEN 'both' WHEN bp THEN 'price' ELSE 'quantity' END AS issue
FROM flagged WHERE bp OR bq"""

ARRIVAL_THROUGHPUT_SQL = r"""
SELECT make_timestamp((arrival_ms - ((arrival_ms % 60000) + 60000) % 60000) * 1000) AS minute_start,
       count(*) AS lines, coalesce(sum(octet_length(encode(value))), 0) AS bytes,
       count(DISTINCT landed_file) AS files
FROM trade_frames GROUP BY 1"""

STREAM_SYMBOL_MISMATCH_SQL = FRAME_CONTRACT_SQL + r"""
SELECT j ->> '$.stream' AS stream, j ->> '$.data.s' AS symbol, count(*) AS frames
FROM c
WHERE j IS NOT NULL AND t_top = 'OBJECT' AND t_stream = 'VARCHAR' AND t_data = 'OBJECT' AND t_s = 'VARCHAR'
  AND suffix(j ->> '$.stream', '@aggTrade')
  AND (j ->> '$.stream') <> lower(j ->> '$.data.s') || '@aggTrade'
GROUP BY ALL"""

SUBSCRIPTION_COVERAGE_SQL = PARSED_TRADES_SQL + r"""
, acc AS (SELECT symbol, count(*) AS accepted, max(ingestion_time) AS last_arrival FROM trades GROUP BY symbol),
offered AS (
  SELECT j ->> '$.data.s' AS symbol, count(*) AS offered FROM c
  WHERE j IS NOT NULL AND t_top = 'OBJECT' AND t_s = 'VARCHAR' GROUP BY 1)
SELECT s.symbol, s.subscribed, s.status, coalesce(acc.accepted, 0) AS accepted, acc.last_arrival,
       coalesce(offered.offered, 0) AS offered
FROM symbols s LEFT JOIN acc USING (symbol) LEFT JOIN offered USING (symbol)"""

QUARANTINE_TREND_SQL = FRAME_CONTRACT_SQL + r"""
, checked AS (
  SELECT DATE '1970-01-01' + CAST(floor(arrival_ms / 86400000) AS INTEGER) AS date, reject_reason FROM c
  WHERE reject_reason IS DISTINCT FROM 'not_subscribed'),
days AS (SELECT date, count(*) AS checked FROM checked GROUP BY date)
SELECT d.date, r.reason AS reject_reason, count(k.date) AS rejected, d.checked, count(k.date) / d.checked AS share
FROM days d CROSS JOIN (VALUES ('malformed'), ('no_data'), ('missing_field'), ('wrong_type')) r(reason)
LEFT JOIN checked k ON k.date = d.date AND k.reject_reason = r.reason GROUP BY d.date, r.reason, d.checked"""

FEED_SILENCE_MINUTES_SQL = PARSED_TRADES_SQL + r"""
, seen AS (SELECT DISTINCT symbol, ingestion_time - ((ingestion_time % 60000) + 60000) % 60000 AS minute FROM trades),
minutes AS (SELECT minute, row_number() OVER (ORDER BY minute) AS n FROM (SELECT DISTINCT minute FROM seen)),
silent AS (
  SELECT s.symbol, m.minute, m.n, row_number() OVER (PARTITION BY s.symbol ORDER BY m.n) AS k
  FROM (SELECT DISTINCT symbol FROM symbols WHERE subscribed) s CROSS JOIN minutes m
  WHERE (s.symbol, m.minute) NOT IN (SELECT (symbol, minute) FROM seen))
SELECT symbol, make_timestamp(min(minute) * 1000) AS silent_from, make_timestamp(max(minute) * 1000) AS silent_to,
       count(*) AS minutes
FROM silent GROUP BY symbol, n - k"""
