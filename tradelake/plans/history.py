"""Jobs that follow trades through the serving table, lake, topic and feed."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import history, ingest, lake, market, wire
from tradelake.plans.lake import COMMITTED_FILES_SQL
from tradelake.sources.tables import read_table


def _committed(spark: SparkSession, root: str) -> DataFrame:
    return lake.lake_scan(read_table(spark, root, "lake_rows"), read_table(spark, root, "lake_commits"))


def complete_trade_history(spark: SparkSession, root: str) -> DataFrame:
    """Every trade once, each stage's losses filled from the next one."""
    return history.complete_trade_history(
        {
            "serving": history.trades_of_serving(read_table(spark, root, "serving_trades")),
            "lake": _committed(spark, root),
            "topic": wire.wire_decode(read_table(spark, root, "topic_records")).where("decoded"),
            "frames": ingest.parse_frames(
                read_table(spark, root, "trade_frames"), read_table(spark, root, "symbols")
            ),
        }
    )


def serving_lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return history.serving_lake_reconciliation(read_table(spark, root, "serving_trades"), _committed(spark, root))


def delivery_freshness(spark: SparkSession, root: str) -> DataFrame:
    records = wire.trades_topic(read_table(spark, root, "topic_records"))
    return history.delivery_freshness(
        wire.decode_records(records, ["timestamp"]),
        read_table(spark, root, "lake_rows"),
        lake.with_path_partitions(read_table(spark, root, "lake_commits")),
    )


def hourly_bar_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars that change once the committed lake joins the serving history."""
    return market.hourly_bar_restatement(
        history.unescaped(read_table(spark, root, "serving_trades")), lake.serving_rows(_committed(spark, root))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

SERVING_LAKE_RECONCILIATION_SQL = COMMITTED_FILES_SQL + r"""
, stages AS (
  SELECT nullif(url_decode(replace(symbol, '+', '%2B')), '') AS symbol, agg_trade_id,
         epoch_us(trade_time) // 1000 AS ms, 1 AS s, 0 AS c FROM serving_trades
  UNION ALL
  SELECT l.symbol, r.agg_trade_id, r.trade_time, 0, 1 FROM lake_rows r JOIN located l USING (file_path)),
dated AS (SELECT *, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS d FROM stages),
trades AS (SELECT symbol, CAST(year(d) * 100 + month(d) AS INTEGER) AS month, agg_trade_id,
                  sum(s)::BIGINT AS s, sum(c)::BIGINT AS c FROM dated GROUP BY ALL)
SELECT symbol, month, sum(s)::BIGINT AS serving_rows, sum(c)::BIGINT AS committed_rows,
       coalesce(sum(c - s) FILTER (WHERE c > s), 0)::BIGINT AS missed_rows,
       coalesce(sum(s - c) FILTER (WHERE s > c AND c > 0), 0)::BIGINT AS doubled_rows,
       coalesce(sum(s) FILTER (WHERE c = 0), 0)::BIGINT AS serving_only_rows
FROM trades GROUP BY ALL"""

HOURLY_BAR_RESTATEMENT_SQL = COMMITTED_FILES_SQL + r"""
, stages AS (
  SELECT 0 AS fresh, nullif(url_decode(replace(symbol, '+', '%2B')), '') AS symbol, agg_trade_id, price, quantity,
         first_trade_id, last_trade_id, epoch_us(trade_time) // 1000 AS ms, is_buyer_maker,
         epoch_us(ingestion_time) // 1000 AS ingested FROM serving_trades
  UNION ALL
  SELECT 1, l.symbol, r.agg_trade_id, r.price, r.quantity, r.first_trade_id, r.last_trade_id, r.trade_time,
         r.is_buyer_maker, r.ingestion_time FROM lake_rows r JOIN located l USING (file_path)),
trades AS (
  SELECT *, price::DOUBLE AS px, quantity::DOUBLE AS qty FROM (
    SELECT * FROM stages
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id
      ORDER BY fresh, ingested, ms, price, quantity, first_trade_id, last_trade_id, is_buyer_maker) = 1)
  WHERE regexp_full_match(price, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(quantity, '[0-9]+(\.[0-9]+)?'))
SELECT symbol, make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS bar_start,
       first(px ORDER BY ms, agg_trade_id) AS open, max(px) AS high, min(px) AS low,
       last(px ORDER BY ms, agg_trade_id) AS close, sum(qty) AS volume, sum(px * qty) AS notional,
       CASE WHEN sum(qty) <> 0 THEN sum(px * qty) / sum(qty) END AS vwap, count(*) AS trades,
       count(*) FILTER (WHERE fresh = 0) AS trades_before, count(*) FILTER (WHERE fresh = 1) AS new_trades
FROM trades GROUP BY ALL HAVING count(*) FILTER (WHERE fresh = 1) > 0"""
