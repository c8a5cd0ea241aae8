"""Frame ingest: subscription filter, record contract, projection, quarantine.

Every operator here is a narrow transformation of the frames plus one join
with the configured subscription list, which is broadcast after a size
check, so the frames are never shuffled for validation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions import frames as fr

FRAME_COLUMNS = ["value", "arrival_ms", "landed_file"]
QUARANTINE_REASONS = (fr.MALFORMED, fr.NO_DATA, fr.MISSING_FIELD, fr.WRONG_TYPE)
TOPIC_PARTITIONS = 12


def subscribed_streams(symbols: DataFrame) -> DataFrame:
    """Distinct stream names of the configured symbols: ``_stream``."""
    return (
        symbols.where(F.col("subscribed"))
        .select(fr.stream_of_symbol("symbol").alias("_stream"))
        .distinct()
    )


def with_parsed(frames: DataFrame) -> DataFrame:
    """Frames plus ``_v``, their text as a Variant, or null when it does not
    start with JSON.

    A key that stands twice in an object is no error, its last value counts;
    the session is set to parse that way.  Every job parses frames here.
    """
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return frames.withColumn("_v", fr.parsed_frame("value"))


def json_objects(frames: DataFrame) -> DataFrame:
    """The frames that are exactly one JSON object, with ``_v``."""
    whole = fr.variant_type(F.col("_v"), "$").startswith("OBJECT") & fr.single_json_value("value")
    return with_parsed(frames).where(F.coalesce(whole, F.lit(False)))


def classify_frames(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Frames plus the parsed Variant ``_v`` and their ``reject_reason``."""
    streams = subscribed_streams(symbols).withColumn("_sub", F.lit(True))
    parsed = with_parsed(frames).withColumn("_fields", fr.checked_fields(F.col("_v")))
    # Before the join, or a filter on the reason would work the fault out anew for each mention.
    parsed = parsed.withColumn("_fault", fr.content_fault(F.col("_fields"), fr.single_json_value("value"))).drop("_fields")
    parsed = parsed.withColumn("_stream_name", fr.stream_name(F.col("_v")))
    joined = parsed.join(streams, parsed["_stream_name"] == streams["_stream"], "left")
    return joined.withColumn("reject_reason", fr.reject_reason(F.col("_fault"), F.col("_sub"))).drop("_stream", "_fault")


def record_contract(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every frame, unchanged, with the first contract rule it breaks or null."""
    return classify_frames(frames, symbols).select(*FRAME_COLUMNS, "reject_reason")


def classified_trades(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """What a job that writes several outputs needs of every frame: its
    ``reject_reason``, the ``trade`` of an accepted one, and the frame itself
    if it goes to quarantine.  Keep it with ``persist`` to parse only once."""
    classified = classify_frames(frames, symbols)
    trade = F.struct(*fr.trade_fields(F.col("_v")), F.col("arrival_ms").alias("ingestion_time"))
    rejected = F.col("reject_reason").isin(*QUARANTINE_REASONS)
    return classified.select(
        F.when(F.col("reject_reason").isNull(), trade).alias("trade"),
        F.when(rejected, F.struct(*FRAME_COLUMNS, "reject_reason")).alias("reject"),
        "reject_reason",
    )


def trades_from_classified(classified: DataFrame) -> DataFrame:
    """Nine-field trade records of the accepted frames of ``classify_frames``."""
    return classified.where(F.col("reject_reason").isNull()).select(
        *fr.trade_fields(F.col("_v")), F.col("arrival_ms").alias("ingestion_time")
    )


def parse_frames(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Accepted frames projected to trade records; text is copied exactly and
    the ingestion time is the frame's arrival time."""
    return trades_from_classified(classify_frames(frames, symbols))


def rejects_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isin(*QUARANTINE_REASONS)).select(
        *FRAME_COLUMNS, "reject_reason"
    )


def frame_rejects(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Quarantine rows: subscribed-stream frames that break the contract.
    Frames of other streams are dropped silently, not quarantined."""
    return rejects_from_classified(classify_frames(frames, symbols))


def outcome_column() -> F.Column:
    return F.coalesce(F.col("reject_reason"), F.lit("accepted"))


def delivery_counts(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Frames per landed file and outcome (``accepted`` or the reject reason)."""
    return (
        record_contract(frames, symbols)
        .groupBy("landed_file", outcome_column().alias("outcome"))
        .agg(F.count(F.lit(1)).alias("frames"))
    )


def symbol_filter(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Frames whose stream belongs to a configured symbol, with that symbol.

    Only the stream name is checked, not the payload.  A frame matches once
    per configured symbol whose stream name equals its stream.
    """
    configured = symbols.where(F.col("subscribed")).select(
        F.col("symbol"), fr.stream_of_symbol("symbol").alias("_stream")
    )
    candidates = json_objects(frames)
    candidates = candidates.withColumn("_stream_name", fr.stream_name(F.col("_v")))
    return candidates.join(
        configured, candidates["_stream_name"] == configured["_stream"], "inner"
    ).select(*FRAME_COLUMNS, "symbol")


def symbol_key(symbol) -> F.Column:
    """Record key: the UTF-8 bytes of the symbol."""
    symbol = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.encode(symbol, "UTF-8")


def topic_partition(key, partitions: int = TOPIC_PARTITIONS) -> F.Column:
    """Partition of a keyed record: unsigned CRC-32 of the key modulo n."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(key), F.lit(partitions)).cast("int")


def keyed_records(trades: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Trades keyed by symbol with their topic partition."""
    return trades.select(
        "symbol",
        "agg_trade_id",
        symbol_key("symbol").alias("key"),
        topic_partition(symbol_key("symbol"), partitions).alias("partition"),
    )


def replayed_quarantine(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Quarantine rows with ``trade``: the trade record of a frame whose only
    fault is a quoted integer or an unquoted price or quantity, else null."""
    rejects = classify_frames(frames, symbols).where(F.col("reject_reason").isin(*QUARANTINE_REASONS))
    trade = F.when(F.col("reject_reason") == fr.WRONG_TYPE, fr.lenient_trade("value", F.col("_v"), "arrival_ms"))
    return rejects.select(*FRAME_COLUMNS, "reject_reason", trade.alias("trade"))
