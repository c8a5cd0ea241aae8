"""Market analytics jobs over the serving history."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import market
from tradelake.sources.tables import read_table


def _serving(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "serving_trades")


def ohlcv_1m(spark: SparkSession, root: str) -> DataFrame:
    return market.ohlcv_1m(_serving(spark, root))


def ohlcv_1h(spark: SparkSession, root: str) -> DataFrame:
    return market.ohlcv_1h(_serving(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return market.daily_summary(_serving(spark, root))


def taker_flow_hourly(spark: SparkSession, root: str) -> DataFrame:
    return market.taker_flow_hourly(_serving(spark, root))


def top_symbols_by_notional(spark: SparkSession, root: str) -> DataFrame:
    return market.top_symbols_by_notional(_serving(spark, root))


def largest_trades_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return market.largest_trades_per_symbol(_serving(spark, root))


def volume_by_quote_asset(spark: SparkSession, root: str) -> DataFrame:
    return market.volume_by_quote_asset(_serving(spark, root), read_table(spark, root, "symbols"))


def realized_volatility_hourly(spark: SparkSession, root: str) -> DataFrame:
    return market.realized_volatility_hourly(_serving(spark, root))


def price_jumps(spark: SparkSession, root: str) -> DataFrame:
    return market.price_jumps(_serving(spark, root))


def ewma_close(spark: SparkSession, root: str) -> DataFrame:
    return market.ewma_close(_serving(spark, root))


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return market.activity_sessions(_serving(spark, root))


def ingestion_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.ingestion_latency_stats(_serving(spark, root))


def ingestion_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return market.ingestion_latency_quantiles(_serving(spark, root))


def trade_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return market.trade_size_histogram(_serving(spark, root))


def fills_per_trade_stats(spark: SparkSession, root: str) -> DataFrame:
    return market.fills_per_trade_stats(_serving(spark, root))


def taker_markouts(spark: SparkSession, root: str) -> DataFrame:
    return market.taker_markouts(_serving(spark, root))


def daily_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    return market.daily_return_correlation(_serving(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

# Deduplicated trades with plain decimal price and quantity, as numbers.
PRICED_TRADES_SQL = r"""
WITH deduped AS (
  SELECT * FROM serving_trades
  QUALIFY row_number() OVER (
    PARTITION BY symbol, agg_trade_id
    ORDER BY ingestion_time, trade_time, price, quantity, first_trade_id, last_trade_id,
             is_buyer_maker, date, hour) = 1),
priced AS (
  SELECT *, price::DOUBLE AS px, quantity::DOUBLE AS qty, price::DOUBLE * quantity::DOUBLE AS notional,
         epoch_us(trade_time) // 1000 AS ms
  FROM deduped
  WHERE regexp_full_match(price, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(quantity, '[0-9]+(\.[0-9]+)?'))
"""


def _bars_sql(unit_ms: int, key: str) -> str:
    return PRICED_TRADES_SQL + f"""
SELECT symbol, {key},
       first(px ORDER BY ms, agg_trade_id) AS open, max(px) AS high, min(px) AS low,
       last(px ORDER BY ms, agg_trade_id) AS close, sum(qty) AS volume, sum(notional) AS notional,
       CASE WHEN sum(qty) <> 0 THEN sum(notional) / sum(qty) END AS vwap, count(*) AS trades
FROM (SELECT *, make_timestamp((ms - ((ms % {unit_ms}) + {unit_ms}) % {unit_ms}) * 1000) AS bar_start FROM priced)
GROUP BY symbol, {key}"""


OHLCV_1M_SQL = _bars_sql(60_000, "bar_start")
OHLCV_1H_SQL = _bars_sql(3_600_000, "bar_start")

DAILY_SUMMARY_SQL = PRICED_TRADES_SQL + r"""
SELECT symbol, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS date,
       first(px ORDER BY ms, agg_trade_id) AS open, max(px) AS high, min(px) AS low,
       last(px ORDER BY ms, agg_trade_id) AS close, sum(qty) AS volume, sum(notional) AS notional,
       CASE WHEN sum(qty) <> 0 THEN sum(notional) / sum(qty) END AS vwap, count(*) AS trades,
       coalesce(sum(qty) FILTER (WHERE NOT is_buyer_maker), 0) AS taker_buy_volume,
       coalesce(sum(qty) FILTER (WHERE is_buyer_maker), 0) AS taker_sell_volume
FROM priced GROUP BY ALL"""

TAKER_FLOW_HOURLY_SQL = PRICED_TRADES_SQL + r"""
, f AS (
  SELECT symbol, make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
         coalesce(sum(qty) FILTER (WHERE NOT is_buyer_maker), 0) AS buy_volume,
         coalesce(sum(qty) FILTER (WHERE is_buyer_maker), 0) AS sell_volume,
         count(*) FILTER (WHERE NOT is_buyer_maker) AS buy_trades,
         count(*) FILTER (WHERE is_buyer_maker) AS sell_trades
  FROM priced GROUP BY ALL)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0
               THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance FROM f"""

TOP_SYMBOLS_BY_NOTIONAL_SQL = PRICED_TRADES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY notional DESC, symbol) AS INTEGER) AS rank, symbol, notional, trades
FROM (SELECT symbol, sum(notional) AS notional, count(*) AS trades FROM priced GROUP BY symbol)
ORDER BY notional DESC, symbol LIMIT 10"""

LARGEST_TRADES_PER_SYMBOL_SQL = PRICED_TRADES_SQL + r"""
SELECT symbol, CAST(rank AS INTEGER) AS rank, agg_trade_id, trade_time, price, quantity, notional FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY notional DESC, agg_trade_id) AS rank FROM priced)
WHERE rank <= 3"""

VOLUME_BY_QUOTE_ASSET_SQL = PRICED_TRADES_SQL + r"""
SELECT s.quote_asset, DATE '1970-01-01' + CAST(floor(p.ms / 86400000) AS INTEGER) AS date,
       count(*) AS trades, count(DISTINCT p.symbol) AS symbols, sum(p.notional) AS notional
FROM priced p JOIN symbols s ON s.symbol = p.symbol GROUP BY ALL"""

LOG_RETURNS_SQL = PRICED_TRADES_SQL + r"""
, ret AS (
  SELECT *, lag(px) OVER (PARTITION BY symbol ORDER BY ms, agg_trade_id) AS prev_px
  FROM priced WHERE px > 0)
"""

REALIZED_VOLATILITY_HOURLY_SQL = LOG_RETURNS_SQL + r"""
SELECT symbol, make_timestamp((ms - ((ms % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
       count(*) AS returns, sqrt(sum(ln(px / prev_px) ^ 2)) AS realized_vol,
       max(abs(ln(px / prev_px))) AS max_abs_return
FROM ret WHERE prev_px IS NOT NULL GROUP BY ALL"""

PRICE_JUMPS_SQL = LOG_RETURNS_SQL + r"""
SELECT symbol, agg_trade_id, trade_time, prev_px AS prev_price, px AS price, ln(px / prev_px) AS log_return
FROM ret WHERE prev_px IS NOT NULL AND abs(ln(px / prev_px)) > 0.02"""

ACTIVITY_SESSIONS_SQL = r"""
WITH deduped AS (
  SELECT * FROM serving_trades
  QUALIFY row_number() OVER (
    PARTITION BY symbol, agg_trade_id
    ORDER BY ingestion_time, trade_time, price, quantity, first_trade_id, last_trade_id,
             is_buyer_maker, date, hour) = 1),
t AS (SELECT symbol, agg_trade_id, trade_time, epoch_us(trade_time) // 1000 AS ms FROM deduped),
g AS (SELECT *, lag(ms) OVER (PARTITION BY symbol ORDER BY ms, agg_trade_id) AS prev_ms FROM t),
s AS (SELECT *, sum(CASE WHEN prev_ms IS NULL OR ms - prev_ms > 300000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY symbol ORDER BY ms, agg_trade_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT symbol, min(trade_time) AS session_start, max(trade_time) AS session_end, count(*) AS trades
FROM s GROUP BY symbol, session"""

INGESTION_LATENCY_STATS_SQL = r"""
WITH deduped AS (
  SELECT * FROM serving_trades
  QUALIFY row_number() OVER (
    PARTITION BY symbol, agg_trade_id
    ORDER BY ingestion_time, trade_time, price, quantity, first_trade_id, last_trade_id,
             is_buyer_maker, date, hour) = 1),
l AS (SELECT *, epoch_us(trade_time) // 1000 AS ms,
             epoch_us(ingestion_time) // 1000 - epoch_us(trade_time) // 1000 AS lat FROM deduped)
SELECT symbol, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS date, count(*) AS trades,
       min(lat) AS min_ms, max(lat) AS max_ms, avg(lat) AS mean_ms,
       count(*) FILTER (WHERE lat < 0) AS negative, count(*) FILTER (WHERE lat > 3600000) AS over_1h
FROM l GROUP BY ALL"""

FILLS_PER_TRADE_STATS_SQL = r"""
WITH deduped AS (
  SELECT * FROM serving_trades
  QUALIFY row_number() OVER (
    PARTITION BY symbol, agg_trade_id
    ORDER BY ingestion_time, trade_time, price, quantity, first_trade_id, last_trade_id,
             is_buyer_maker, date, hour) = 1),
f AS (SELECT *, last_trade_id - first_trade_id + 1 AS fills FROM deduped)
SELECT symbol, count(*) AS trades, coalesce(sum(fills) FILTER (WHERE fills >= 1), 0) AS total_fills,
       max(fills) AS max_fills, count(*) FILTER (WHERE fills = 1) AS single_fill,
       count(*) FILTER (WHERE fills < 1) AS invalid
FROM f GROUP BY symbol"""

TRADE_SIZE_HISTOGRAM_SQL = PRICED_TRADES_SQL + r"""
SELECT symbol,
       CASE WHEN px > 0 AND qty > 0
            THEN CAST(floor(log10(price::DECIMAL(38, 12) * quantity::DECIMAL(38, 12))) AS INTEGER) END AS bucket,
       count(*) AS trades, sum(notional) AS notional_sum
FROM priced GROUP BY ALL"""

TAKER_MARKOUTS_SQL = PRICED_TRADES_SQL + r"""
, seq AS (SELECT symbol, is_buyer_maker, ms, agg_trade_id, px FROM priced WHERE px > 0),
ticks AS (SELECT symbol, ms, last(px ORDER BY agg_trade_id) AS px FROM seq GROUP BY ALL),
later AS (SELECT s.*, t.px AS later_px FROM seq s ASOF JOIN ticks t
          ON s.symbol = t.symbol AND s.ms + 300000 >= t.ms)
SELECT symbol, is_buyer_maker, count(*) AS trades, avg(ln(later_px / px)) AS mean_move,
       count(*) FILTER (WHERE later_px > px) AS rises, count(*) FILTER (WHERE later_px < px) AS falls
FROM later GROUP BY ALL"""

DAILY_RETURN_CORRELATION_SQL = PRICED_TRADES_SQL + r"""
, closes AS (
  SELECT symbol, CAST(floor(ms / 86400000) AS INTEGER) AS day, last(px ORDER BY ms, agg_trade_id) AS close
  FROM priced GROUP BY ALL),
r AS (
  SELECT a.symbol, a.day, ln(a.close / b.close) AS r
  FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.day = b.day + 1 WHERE a.close > 0 AND b.close > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 10"""
