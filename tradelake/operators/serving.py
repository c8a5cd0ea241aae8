"""The serving table: one copy per trade, duplicates, id gaps, fill islands,
storage order and month partitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.timecols import millis, utc_month
from tradelake.operators.sequences import previous_values, running_aggregate
from tradelake.schemas import SERVING_COLUMNS

# Tie-break of copies of one trade: earliest ingestion first, then the
# remaining columns in this order (text by UTF-8 bytes, false before true).
COPY_ORDER = (
    "ingestion_time",
    "trade_time",
    "price",
    "quantity",
    "first_trade_id",
    "last_trade_id",
    "is_buyer_maker",
    "date",
    "hour",
)
# Ids per bucket of an id-ordered scan; bounds the rows of one window task.
ID_BUCKET = 1 << 20


def with_month(df: DataFrame, ts: str = "trade_time") -> DataFrame:
    """Append ``month`` = year * 100 + month of the UTC date of ``ts``."""
    return df.withColumn("month", utc_month(millis(ts)))


def dedupe_trades(serving: DataFrame) -> DataFrame:
    """One row per (symbol, agg_trade_id): the earliest-ingested copy.

    A single aggregation keeps the least copy in ``COPY_ORDER``; map-side
    partial aggregation collapses repeats before the shuffle.
    """
    best = serving.groupBy("symbol", "agg_trade_id").agg(
        F.min(F.struct(*[F.col(c) for c in COPY_ORDER])).alias("_best")
    )
    return best.select(
        "symbol", "agg_trade_id", *[F.col("_best")[c].alias(c) for c in COPY_ORDER]
    ).select(*SERVING_COLUMNS)


def duplicate_report(serving: DataFrame) -> DataFrame:
    """Trades stored more than once: copies, distinct versions, ingestion span."""
    return (
        serving.groupBy("symbol", "agg_trade_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in SERVING_COLUMNS])).alias("versions"),
            F.min("ingestion_time").alias("first_ingestion"),
            F.max("ingestion_time").alias("last_ingestion"),
        )
        .where(F.col("copies") > 1)
    )


def month_partitions(serving: DataFrame) -> DataFrame:
    """Rows, distinct trades and trade-time span per symbol and UTC month."""
    return (
        with_month(serving)
        .groupBy("symbol", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("agg_trade_id").alias("distinct_trades"),
            F.min("trade_time").alias("first_trade_time"),
            F.max("trade_time").alias("last_trade_time"),
        )
    )


def months_between(t0_ms: int, t1_ms: int) -> list:
    """``year * 100 + month`` values a half-open UTC range [t0, t1) touches."""
    import datetime as dt

    start = dt.datetime.fromtimestamp(t0_ms / 1000, dt.timezone.utc)
    end = dt.datetime.fromtimestamp((t1_ms - 1) / 1000, dt.timezone.utc)
    months = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def range_scan(serving: DataFrame, symbol: str, t0_ms: int, t1_ms: int) -> DataFrame:
    """Rows of one symbol with trade time in [t0, t1).

    On a table partitioned by symbol and month the symbol and month
    predicates prune whole folders; the time bounds reach the Parquet reader
    as pushed filters either way.
    """
    cond = (
        (F.col("symbol") == F.lit(symbol))
        & (F.col("trade_time") >= F.timestamp_millis(F.lit(t0_ms)))
        & (F.col("trade_time") < F.timestamp_millis(F.lit(t1_ms)))
    )
    if "month" in serving.columns:
        cond = cond & F.col("month").isin(months_between(t0_ms, t1_ms))
    return serving.where(cond)


def busiest_symbol(serving: DataFrame) -> str:
    """The symbol with the most rows; ties go to the least symbol."""
    top = (
        serving.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("symbol"))
        .limit(1)
        .collect()
    )
    return top[0]["symbol"] if top else None


TRADE_KEY = ("symbol", "month", "agg_trade_id")


def miscounted_trades(serving: DataFrame, committed: DataFrame) -> DataFrame:
    """Symbol, month and id of trades that the committed lake holds and the
    serving table holds more or less often.  Both inputs are in serving shape
    with month; trades that only the serving table holds are not judged."""
    stored = serving.select(*TRADE_KEY, F.lit(1).alias("s"), F.lit(0).alias("c"))
    listed = committed.select(*TRADE_KEY, F.lit(0).alias("s"), F.lit(1).alias("c"))
    counts = stored.unionByName(listed).groupBy(*TRADE_KEY).agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    return counts.where("c > 0 and s != c").select(*TRADE_KEY)


def _matches(wrong: DataFrame, names: tuple) -> tuple[DataFrame, F.Column]:
    other = wrong.select(*(F.col(x).alias(f"wrong_{x}") for x in names)).distinct()
    same = F.lit(True)
    for x in names:
        same = same & F.col(x).eqNullSafe(F.col(f"wrong_{x}"))
    return other, same


def repaired_partitions(serving: DataFrame, committed: DataFrame, wrong: DataFrame) -> DataFrame:
    """All rows that the symbol and month partitions with a ``wrong`` trade
    should hold: its lake rows in place of its serving rows, the others kept."""
    trades, partitions = _matches(wrong, TRADE_KEY), _matches(wrong, TRADE_KEY[:2])
    kept = serving.join(*partitions, "left_semi").join(*trades, "left_anti")
    return kept.unionByName(committed.join(*trades, "left_semi"))


def _wide(name: str) -> F.Column:
    """An id for sums that may leave the range of a long."""
    return F.col(name).cast("decimal(20,0)")


def trade_id_gaps(serving: DataFrame) -> DataFrame:
    """Runs of missing aggregate trade ids per symbol; ``missing`` is null if no
    long can hold it."""
    ids = serving.select("symbol", "agg_trade_id").distinct()
    ids = ids.withColumn("_bucket", F.floor(F.col("agg_trade_id") / ID_BUCKET))
    seq = previous_values(ids, ["symbol"], ["agg_trade_id"], "_bucket", ["agg_trade_id"])
    gap = _wide("agg_trade_id") - _wide("prev_agg_trade_id")
    return seq.where(gap > 1).select(
        "symbol",
        F.col("prev_agg_trade_id").alias("after_id"),
        F.col("agg_trade_id").alias("before_id"),
        (gap - 1).try_cast("long").alias("missing"),
    )


def fill_range_islands(trades: DataFrame) -> DataFrame:
    """Maximal runs of overlapping or adjacent fill-id ranges per symbol.

    A range starts a new island when its first id lies more than one past
    every earlier range's last id (ranges ordered by first id).  Each range
    then belongs to the island of the latest start at or before it.  ``fills``
    is null if no long can hold it.
    """
    ranges = trades.where(F.col("last_trade_id") >= F.col("first_trade_id")).select(
        "symbol", "agg_trade_id", "first_trade_id", "last_trade_id"
    )
    ranges = ranges.withColumn("_bucket", F.floor(F.col("first_trade_id") / ID_BUCKET))
    order = ["first_trade_id", "last_trade_id", "agg_trade_id"]
    reach = running_aggregate(
        ranges, ["symbol"], order, "_bucket", "last_trade_id", "_reach", how="max", inclusive=False
    )
    starts = reach.withColumn(
        "_start",
        F.when(
            F.col("_reach").isNull() | (_wide("first_trade_id") - 1 > F.col("_reach")),
            F.col("first_trade_id"),
        ),
    )
    owned = running_aggregate(
        starts, ["symbol"], order, "_bucket", "_start", "island_first", how="max"
    )
    islands = owned.groupBy("symbol", "island_first").agg(
        F.max("last_trade_id").alias("island_last"),
        F.count(F.lit(1)).alias("agg_trades"),
    )
    return islands.withColumn(
        "fills", (_wide("island_last") - _wide("island_first") + 1).try_cast("long")
    ).select("symbol", "island_first", "island_last", "agg_trades", "fills")


STORAGE_ORDER = ("symbol", "month", "trade_time", "agg_trade_id")


def storage_sorted(serving: DataFrame, partitions: int = None) -> DataFrame:
    """Serving rows in storage order, range-partitioned so that a hot
    symbol-month spreads over many tasks, each sorted within."""
    with_m = with_month(serving) if "month" not in serving.columns else serving
    n = partitions or with_m.sparkSession.sparkContext.defaultParallelism
    return with_m.repartitionByRange(n, *STORAGE_ORDER).sortWithinPartitions(*STORAGE_ORDER)


def positions(sorted_rows: DataFrame) -> DataFrame:
    """1-based global position of rows already in storage order.

    Each partition numbers its rows locally; partition offsets come from a
    per-partition count (one row per partition) prefix-summed and broadcast.
    """
    local = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    local = local.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    return local


def number_partitions(local: DataFrame) -> DataFrame:
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn("position", F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_mid", "_local", "_offset")
    )
