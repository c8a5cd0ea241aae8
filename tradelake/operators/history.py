"""One trade followed through the stages: serving table, lake, topic and feed.

Each job tags the rows of its stages, unites them and aggregates once per
trade, so nulls group together, repeats collapse before the shuffle, and no
stage is joined to another row by row.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.paths import unescape
from tradelake.functions.timecols import millis, utc_date, utc_month
from tradelake.operators.lake import ADD
from tradelake.schemas import TRADE_FIELDS

TRADE_KEY = ("symbol", "agg_trade_id")
# Of several copies of a trade in one stage, the least in this order counts.
COPY_ORDER = (
    "ingestion_time",
    "trade_time",
    "price",
    "quantity",
    "first_trade_id",
    "last_trade_id",
    "is_buyer_maker",
)


def unescaped(serving: DataFrame) -> DataFrame:
    """Serving rows with their symbols as traded, without path escapes."""
    return serving.withColumn("symbol", unescape("symbol"))


def trades_of_serving(serving: DataFrame) -> DataFrame:
    """Serving rows as trade records: plain symbols, times in milliseconds."""
    return unescaped(serving).withColumns(
        {"trade_time": millis("trade_time"), "ingestion_time": millis("ingestion_time")}
    )


def complete_trade_history(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per trade found in any stage, from the first stage that holds it.

    ``stages`` maps names to trade records, the most trusted first.  An empty
    symbol counts as null.
    """
    tagged = [
        trades.select(F.lit(rank).alias("_rank"), F.lit(name).alias("source"), *[name for name, _ in TRADE_FIELDS])
        for rank, (name, trades) in enumerate(stages.items())
    ]
    united = reduce(DataFrame.unionByName, tagged).withColumn("symbol", F.expr("nullif(symbol, '')"))
    best = united.groupBy(*TRADE_KEY).agg(F.min(F.struct("_rank", *COPY_ORDER, "source")).alias("_best"))
    return best.select(*TRADE_KEY, "_best.*").select(*[name for name, _ in TRADE_FIELDS], "source")


def serving_lake_reconciliation(serving: DataFrame, committed: DataFrame) -> DataFrame:
    """Rows per symbol and month in the serving table and the committed lake:
    missed by the load, loaded too often, or older than the lake."""
    served = serving.select(
        unescape("symbol").alias("symbol"), utc_month(millis("trade_time")).alias("month"), "agg_trade_id",
        F.lit(1).alias("s"), F.lit(0).alias("c"),
    )
    in_lake = committed.select(
        "symbol", utc_month("trade_time").alias("month"), "agg_trade_id", F.lit(0).alias("s"), F.lit(1).alias("c")
    )
    trades = served.unionByName(in_lake).groupBy("symbol", "month", "agg_trade_id").agg(
        F.sum("s").alias("s"), F.sum("c").alias("c")
    )
    return trades.groupBy("symbol", "month").agg(
        F.sum("s").alias("serving_rows"),
        F.sum("c").alias("committed_rows"),
        F.sum(F.greatest(F.col("c") - F.col("s"), F.lit(0))).alias("missed_rows"),
        F.sum(F.expr("if(c > 0, greatest(s - c, 0), 0)")).alias("doubled_rows"),
        F.sum(F.expr("if(c = 0, s, 0)")).alias("serving_only_rows"),
    )


def delivery_freshness(decoded: DataFrame, lake_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Daily delay from ingestion to the topic and to the lake, over the trades
    that reached both.

    ``decoded`` are decoded topic records with their ``timestamp``, ``files``
    the commit log with each file's ``symbol``.
    """
    commits = files.where(F.col("action") == ADD).groupBy("file_path", "symbol").agg(
        F.min(millis("committed_at")).alias("committed")
    )
    published = decoded.where("decoded").select(
        *TRADE_KEY,
        F.col("ingestion_time").alias("ingested"),
        millis("timestamp").alias("published"),
        F.lit(None).cast("long").alias("committed"),
    )
    stored = lake_rows.join(commits, "file_path").select(
        *TRADE_KEY,
        F.lit(None).cast("long").alias("ingested"),
        F.lit(None).cast("long").alias("published"),
        "committed",
    )
    trades = published.unionByName(stored).groupBy(*TRADE_KEY).agg(
        *[F.min(moment).alias(moment) for moment in ("ingested", "published", "committed")]
    )
    to_lake = F.try_subtract("committed", "ingested")
    return (
        trades.where("published is not null and committed is not null")
        .groupBy(utc_date("ingested").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.avg(F.try_subtract("published", "ingested")).alias("mean_to_topic_ms"),
            F.avg(to_lake).alias("mean_to_lake_ms"),
            F.max(to_lake).alias("max_to_lake_ms"),
        )
    )
