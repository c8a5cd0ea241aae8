"""Market analytics over the serving history.

Trades are one copy per (symbol, agg_trade_id) as kept by ``dedupe_trades``,
and price analytics further keep only plain decimal price and quantity text.
Bars aggregate per (symbol, period) with map-side partial aggregation, so a
busy symbol is combined per task before the shuffle.  Sequences per symbol
(returns, sessions, moving averages) run per (symbol, hour) with a carry from
earlier hours.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tradelake.functions import numerals
from tradelake.functions.timecols import (
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    floor_div,
    floor_timestamp,
    millis,
    utc_date,
)
from tradelake.operators.sequences import previous_values, running_aggregate
from tradelake.operators.serving import COPY_ORDER, dedupe_trades
from tradelake.schemas import SERVING_COLUMNS
from tradelake.session import ship_package

SEQUENCE_ORDER = ["trade_time", "agg_trade_id"]


def priced_trades(serving: DataFrame) -> DataFrame:
    """Deduplicated trades with plain decimal text, plus ``px``, ``qty`` and
    ``notional`` as numbers."""
    return priced(dedupe_trades(serving))


def priced(trades: DataFrame) -> DataFrame:
    kept = trades.where(numerals.is_plain_decimal("price") & numerals.is_plain_decimal("quantity"))
    return kept.withColumns(
        {"px": numerals.value_of("price"), "qty": numerals.value_of("quantity")}
    ).withColumn("notional", F.col("px") * F.col("qty"))


def _bar_aggregates() -> list:
    order = F.struct("trade_time", "agg_trade_id")
    return [
        F.min_by("px", order).alias("open"),
        F.max("px").alias("high"),
        F.min("px").alias("low"),
        F.max_by("px", order).alias("close"),
        F.sum("qty").alias("volume"),
        F.sum("notional").alias("notional"),
        F.count(F.lit(1)).alias("trades"),
    ]


def _vwap() -> F.Column:
    return F.when(F.col("volume") != 0, F.col("notional") / F.col("volume"))


BAR_COLUMNS = ["open", "high", "low", "close", "volume", "notional", "vwap", "trades"]


def ohlcv(trades: DataFrame, unit_ms: int) -> DataFrame:
    """Open, high, low, close, volume, notional, VWAP and trade count per
    symbol and UTC period of ``unit_ms``; open and close by (time, id)."""
    bars = trades.groupBy(
        "symbol", floor_timestamp("trade_time", unit_ms).alias("bar_start")
    ).agg(*_bar_aggregates())
    return bars.withColumn("vwap", _vwap()).select("symbol", "bar_start", *BAR_COLUMNS)


def ohlcv_1m(serving: DataFrame) -> DataFrame:
    return ohlcv(priced_trades(serving), MS_PER_MINUTE)


def ohlcv_1h(serving: DataFrame) -> DataFrame:
    return ohlcv(priced_trades(serving), MS_PER_HOUR)


def daily_summary(serving: DataFrame) -> DataFrame:
    """Daily bars plus taker buy volume (buyer took liquidity, i.e. not the
    maker) and taker sell volume."""
    trades = priced_trades(serving)
    buy = ~F.col("is_buyer_maker")
    days = trades.groupBy("symbol", utc_date(millis("trade_time")).alias("date")).agg(
        *_bar_aggregates(),
        F.sum(F.when(buy, F.col("qty")).otherwise(F.lit(0.0))).alias("taker_buy_volume"),
        F.sum(F.when(~buy, F.col("qty")).otherwise(F.lit(0.0))).alias("taker_sell_volume"),
    )
    return days.withColumn("vwap", _vwap()).select(
        "symbol", "date", *BAR_COLUMNS, "taker_buy_volume", "taker_sell_volume"
    )


def taker_flow_hourly(serving: DataFrame) -> DataFrame:
    """Hourly taker buy and sell volume and counts, and their imbalance."""
    trades = priced_trades(serving)
    buy = ~F.col("is_buyer_maker")
    flow = trades.groupBy(
        "symbol", floor_timestamp("trade_time", MS_PER_HOUR).alias("hour_start")
    ).agg(
        F.sum(F.when(buy, F.col("qty")).otherwise(F.lit(0.0))).alias("buy_volume"),
        F.sum(F.when(~buy, F.col("qty")).otherwise(F.lit(0.0))).alias("sell_volume"),
        F.count(F.when(buy, 1)).alias("buy_trades"),
        F.count(F.when(~buy, 1)).alias("sell_trades"),
    )
    total = F.col("buy_volume") + F.col("sell_volume")
    return flow.withColumn(
        "imbalance", F.when(total != 0, (F.col("buy_volume") - F.col("sell_volume")) / total)
    )


def top_symbols_by_notional(serving: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the largest traded value; ties by symbol."""
    per_symbol = priced_trades(serving).groupBy("symbol").agg(
        F.sum("notional").alias("notional"), F.count(F.lit(1)).alias("trades")
    )
    top = per_symbol.orderBy(F.col("notional").desc(), F.col("symbol")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("notional").desc(), F.col("symbol")))
    return top.select(rank.cast("int").alias("rank"), "symbol", "notional", "trades")


def largest_trades_per_symbol(serving: DataFrame, k: int = 3) -> DataFrame:
    """Each symbol's k largest trades by value; ties by agg_trade_id.

    The rank filter lets Spark keep only k rows per symbol in each task
    before the shuffle, so a busy symbol sends k rows per task, not all.
    """
    trades = priced_trades(serving)
    w = Window.partitionBy("symbol").orderBy(F.col("notional").desc(), F.col("agg_trade_id"))
    ranked = trades.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "symbol",
        F.col("rank").cast("int").alias("rank"),
        "agg_trade_id",
        "trade_time",
        "price",
        "quantity",
        "notional",
    )


def volume_by_quote_asset(serving: DataFrame, symbols: DataFrame) -> DataFrame:
    """Daily trades, traded symbols and value per quote asset."""
    listing = symbols.select("symbol", "quote_asset")
    trades = priced_trades(serving).join(listing, "symbol", "inner")
    return trades.groupBy("quote_asset", utc_date(millis("trade_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("symbol").alias("symbols"),
        F.sum("notional").alias("notional"),
    )


def log_returns(serving: DataFrame) -> DataFrame:
    """Trade-to-trade log returns per symbol in (trade_time, id) order, over
    priced trades with a positive price; a symbol's first trade has none."""
    trades = priced_trades(serving).where(F.col("px") > 0)
    trades = trades.withColumn("_hour", floor_div(millis("trade_time"), MS_PER_HOUR))
    seq = previous_values(trades, ["symbol"], SEQUENCE_ORDER, "_hour", ["px"])
    return seq.where(F.col("prev_px").isNotNull()).withColumn(
        "r", F.log(F.col("px") / F.col("prev_px"))
    )


def realized_volatility_hourly(serving: DataFrame) -> DataFrame:
    returns = log_returns(serving)
    return returns.groupBy(
        "symbol", floor_timestamp("trade_time", MS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("returns"),
        F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("realized_vol"),
        F.max(F.abs("r")).alias("max_abs_return"),
    )


def price_jumps(serving: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Trades whose log return from the previous trade exceeds the threshold."""
    return log_returns(serving).where(F.abs("r") > threshold).select(
        "symbol",
        "agg_trade_id",
        "trade_time",
        F.col("prev_px").alias("prev_price"),
        F.col("px").alias("price"),
        F.col("r").alias("log_return"),
    )


_EWMA_DAY_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("_day", LongType()),
        StructField("_before", DoubleType()),
    ]
)


def ewma_close(serving: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted average of one-minute closes per symbol:
    ewma(first bar) = close, then alpha * close + (1 - alpha) * previous.

    The recurrence is affine, so it is evaluated in two levels.  Within a
    (symbol, day), a window sum gives each bar's value from a zero start
    plus the decay since the day began.  Across days, one row per
    (symbol, day) carries the value at the end of the previous day; that
    short per-symbol series is folded in pandas.
    """
    beta = 1.0 - alpha
    bars = ohlcv_1m(serving).select("symbol", "bar_start", "close")
    bars = bars.withColumn("_day", floor_div(millis("bar_start"), MS_PER_DAY))
    day_w = Window.partitionBy("symbol", "_day").orderBy("bar_start")
    bars = bars.withColumn("_i", F.row_number().over(day_w) - 1)
    # Scaled sum of alpha * close * beta^-i; at most 1,440 bars per day keeps
    # beta^-i far inside double range.
    scaled = F.lit(alpha) * F.col("close") * F.pow(F.lit(beta), -F.col("_i"))
    bars = bars.withColumn(
        "_acc", F.sum(scaled).over(day_w.rowsBetween(Window.unboundedPreceding, 0))
    )
    bars = bars.withColumn("_local", F.col("_acc") * F.pow(F.lit(beta), F.col("_i")))
    days = bars.groupBy("symbol", "_day").agg(
        F.max_by("_local", "_i").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.min_by("close", "bar_start").alias("_first_close"),
    )

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_day")
        before = np.empty(len(pdf))
        state = None
        for i, (end, n, first) in enumerate(
            zip(pdf["_end"].to_numpy(), pdf["_n"].to_numpy(), pdf["_first_close"].to_numpy())
        ):
            if state is None:
                # The first bar's value is its close: as if the value before
                # it had been that close.
                state = float(first)
            before[i] = state
            state = end + (beta ** int(n)) * state
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "_day": pdf["_day"].to_numpy(), "_before": before})

    ship_package(serving.sparkSession)
    carried = days.groupBy("symbol").applyInPandas(carry, _EWMA_DAY_SCHEMA)
    out = bars.join(carried, ["symbol", "_day"], "left")
    ewma = F.col("_local") + F.pow(F.lit(beta), F.col("_i") + 1) * F.col("_before")
    return out.select("symbol", "bar_start", "close", ewma.alias("ewma"))


def activity_sessions(serving: DataFrame, gap_ms: int = 300_000) -> DataFrame:
    """Sessions of trading per symbol, split by more than ``gap_ms`` of quiet."""
    trades = dedupe_trades(serving).select("symbol", "agg_trade_id", "trade_time")
    trades = trades.withColumn("_ms", millis("trade_time")).withColumn(
        "_hour", floor_div(F.col("_ms"), MS_PER_HOUR)
    )
    seq = previous_values(trades, ["symbol"], SEQUENCE_ORDER, "_hour", ["_ms"])
    starts = seq.withColumn(
        "_start",
        F.when(
            F.col("prev__ms").isNull() | (F.col("_ms") - F.col("prev__ms") > gap_ms),
            F.col("_ms"),
        ),
    )
    owned = running_aggregate(starts, ["symbol"], SEQUENCE_ORDER, "_hour", "_start", "_session", how="max")
    return owned.groupBy("symbol", "_session").agg(
        F.min("trade_time").alias("session_start"),
        F.max("trade_time").alias("session_end"),
        F.count(F.lit(1)).alias("trades"),
    ).drop("_session")


def latency_ms() -> F.Column:
    return millis("ingestion_time") - millis("trade_time")


def ingestion_latency_stats(serving: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    trades = dedupe_trades(serving).withColumn("_lat", latency_ms())
    return trades.groupBy("symbol", utc_date(millis("trade_time")).alias("date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("_lat").alias("min_ms"),
        F.max("_lat").alias("max_ms"),
        F.avg("_lat").alias("mean_ms"),
        F.count(F.when(F.col("_lat") < 0, 1)).alias("negative"),
        F.count(F.when(F.col("_lat") > late_ms, 1)).alias("over_1h"),
    )


def ingestion_latency_quantiles(serving: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per symbol from mergeable
    quantile sketches; rank error at most n / accuracy."""
    trades = dedupe_trades(serving).withColumn("_lat", latency_ms())
    q = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "symbol",
        "trades",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def trade_size_histogram(serving: DataFrame) -> DataFrame:
    """Trades and value per symbol and power-of-ten band of trade value."""
    trades = priced_trades(serving)
    positive = (F.col("px") > 0) & (F.col("qty") > 0)
    bucket = F.when(positive, numerals.product_decade("price", "quantity"))
    return trades.groupBy("symbol", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("notional").alias("notional_sum")
    )


def fills_per_trade_stats(serving: DataFrame) -> DataFrame:
    fills = F.try_add(F.try_subtract("last_trade_id", "first_trade_id"), F.lit(1))
    trades = dedupe_trades(serving).withColumn("_fills", fills)
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.when(F.col("_fills") >= 1, F.col("_fills"))), F.lit(0)).alias("total_fills"),
        F.max("_fills").alias("max_fills"),
        F.count(F.when(F.col("_fills") == 1, 1)).alias("single_fill"),
        F.count(F.when(F.col("_fills") < 1, 1)).alias("invalid"),
    )


def hourly_bar_restatement(serving: DataFrame, arrived: DataFrame) -> DataFrame:
    """Hourly bars over old and newly arrived trades together, for the hours
    that gain a trade.  An arrived row that repeats an old trade changes nothing."""
    old = serving.select(*SERVING_COLUMNS, F.lit(False).alias("new"))
    both = old.unionByName(arrived.select(*SERVING_COLUMNS, F.lit(True).alias("new")))
    # The least copy is an old one wherever there is one.
    best = both.groupBy("symbol", "agg_trade_id").agg(F.min(F.struct("new", *COPY_ORDER)).alias("_best"))
    trades = priced(best.select("symbol", "agg_trade_id", "_best.*"))
    bars = trades.groupBy("symbol", floor_timestamp("trade_time", MS_PER_HOUR).alias("bar_start")).agg(
        *_bar_aggregates(), F.count_if("new").alias("new_trades")
    )
    return bars.where("new_trades > 0").select(
        "symbol",
        "bar_start",
        *[_vwap().alias(c) if c == "vwap" else F.col(c) for c in BAR_COLUMNS],
        (F.col("trades") - F.col("new_trades")).alias("trades_before"),
        "new_trades",
    )


def taker_markouts(serving: DataFrame, horizon_ms: int = 300_000) -> DataFrame:
    """Mean log price move from each trade to the symbol's last trade within
    the horizon, after taker buys and after taker sells.

    Each trade gives two events: its price, and a look at the latest price one
    horizon later.  A running maximum over the events in time order finds it.
    """
    trades = priced_trades(serving).where(F.col("px") > 0).withColumn("_ms", millis("trade_time"))
    moments = trades.withColumn("look", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "symbol",
        "agg_trade_id",
        "is_buyer_maker",
        "px",
        "look",
        F.when(F.col("look"), F.col("_ms") + horizon_ms).otherwise(F.col("_ms")).alias("at"),
        F.when(~F.col("look"), F.struct("_ms", "agg_trade_id", "px")).alias("tick"),
    )
    moments = moments.withColumn("_hour", floor_div("at", MS_PER_HOUR))
    order = ["at", "look", "agg_trade_id"]
    seen = running_aggregate(moments, ["symbol"], order, "_hour", "tick", "latest", how="max")
    later = F.col("latest.px")
    return seen.where("look").groupBy("symbol", "is_buyer_maker").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg(F.log(later / F.col("px"))).alias("mean_move"),
        F.count_if(later > F.col("px")).alias("rises"),
        F.count_if(later < F.col("px")).alias("falls"),
    )


def daily_return_correlation(serving: DataFrame, min_days: int = 10) -> DataFrame:
    """Correlation of daily log returns for every two symbols with enough days
    in common.  Only one row per symbol and day is joined."""
    closes = priced_trades(serving).groupBy("symbol", utc_date(millis("trade_time")).alias("date")).agg(
        F.max_by("px", F.struct("trade_time", "agg_trade_id")).alias("close")
    )
    days = Window.partitionBy("symbol").orderBy("date")
    before = F.lag(F.struct("date", "close")).over(days)
    returns = (
        closes.where(F.col("close") > 0)
        .withColumn("_before", before)
        .where(F.date_add("_before.date", 1) == F.col("date"))
        .select("symbol", "date", F.log(F.col("close") / F.col("_before.close")).alias("r"))
    )
    a = returns.select("date", F.col("symbol").alias("symbol_a"), F.col("r").alias("a"))
    b = returns.select("date", F.col("symbol").alias("symbol_b"), F.col("r").alias("b"))
    # Null, not an error, where the returns of a symbol are all equal.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (
        a.join(b, "date")
        .where(F.col("symbol_a") < F.col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count(F.lit(1)).alias("days"), correlation.alias("correlation"))
        .where(F.col("days") >= min_days)
    )
