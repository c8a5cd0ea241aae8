"""Reports on the keyed topic: retry duplicates, partition skew, and the
lake writer's offsets (where it resumes and how far it trails)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.wire import trades_topic


def replayed_records(records: DataFrame) -> DataFrame:
    """Records repeating the topic, partition, key and value of a record at a
    lower offset (nulls count as equal), with the first offset and copy number."""
    content = ["topic", "partition", "key", "value"]
    w = Window.partitionBy(*content).orderBy("offset")
    numbered = records.select(
        *content,
        "offset",
        F.row_number().over(w).alias("copy"),
        F.min("offset").over(Window.partitionBy(*content)).alias("first_offset"),
    )
    return numbered.where(F.col("copy") >= 2).select(
        "topic", "partition", "offset", "first_offset", F.col("copy").cast("int").alias("copy")
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Per trades-topic partition: records, share of the topic, distinct keys,
    and the key with the most records (ties: least bytes)."""
    trades = trades_topic(records)
    per_key = trades.where(F.col("key").isNotNull()).groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    top = (
        per_key.withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy("partition").orderBy(F.col("_n").desc(), F.col("key"))
            ),
        )
        .where(F.col("_rank") == 1)
        .select("partition", F.col("key").alias("top_key"), F.col("_n").alias("top_key_records"))
    )
    keys = per_key.groupBy("partition").agg(F.count(F.lit(1)).alias("keys"))
    counts = trades.groupBy("partition").agg(F.count(F.lit(1)).alias("records"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy())
    return (
        counts.withColumn("share", share)
        .join(keys, "partition", "left")
        .join(top, "partition", "left")
        .select(
            "partition",
            "records",
            "share",
            F.coalesce("keys", F.lit(0)).alias("keys"),
            "top_key",
            F.coalesce("top_key_records", F.lit(0)).alias("top_key_records"),
        )
    )


def _progress(progress: DataFrame, topic: str) -> DataFrame:
    return progress.where(F.col("topic") == topic).dropDuplicates(["batch_id", "partition", "topic"])


def resume_points(progress: DataFrame, records: DataFrame, topic: str = "trades.agg") -> DataFrame:
    """Per partition: last committed batch, resume offset and the batch to redo.

    The resume offset is the end offset of the last committed batch; without
    one, the earliest planned start; without any progress, the earliest
    offset in the topic.
    """
    prog = _progress(progress, topic)
    committed = prog.where(F.col("committed"))
    last = committed.groupBy("partition").agg(
        F.max_by("end_offset", "batch_id").alias("_committed_end"),
        F.max("batch_id").alias("last_batch"),
    )
    starts = prog.groupBy("partition").agg(F.min("start_offset").alias("_first_start"))
    topic_rows = records.where(F.col("topic") == topic)
    earliest = topic_rows.groupBy("partition").agg(F.min("offset").alias("_first_offset"))
    parts = (
        prog.select("partition")
        .unionByName(topic_rows.select("partition"))
        .distinct()
    )
    joined = parts.join(last, "partition", "left").join(starts, "partition", "left").join(
        earliest, "partition", "left"
    )
    uncommitted = prog.where(~F.col("committed")).select(
        "partition", F.col("batch_id").alias("_open")
    )
    redo = (
        joined.select("partition", "last_batch")
        .join(uncommitted, "partition")
        .where(F.col("last_batch").isNull() | (F.col("_open") > F.col("last_batch")))
        .groupBy("partition")
        .agg(F.max("_open").alias("redo_batch"))
    )
    return joined.join(redo, "partition", "left").select(
        "partition",
        "last_batch",
        F.coalesce("_committed_end", "_first_start", "_first_offset").alias("resume_offset"),
        "redo_batch",
    )


def checkpoint_resume(progress: DataFrame, records: DataFrame, topic: str = "trades.agg") -> DataFrame:
    points = resume_points(progress, records, topic)
    topic_rows = records.where(F.col("topic") == topic).select("partition", "offset")
    pending = (
        topic_rows.join(F.broadcast(points.select("partition", "resume_offset")), "partition")
        .where(F.col("offset") >= F.col("resume_offset"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    return points.join(pending, "partition", "left").select(
        "partition",
        "last_batch",
        "resume_offset",
        "redo_batch",
        F.coalesce("pending", F.lit(0)).alias("pending"),
    )


def consumer_lag(records: DataFrame, progress: DataFrame, topic: str = "trades.agg") -> DataFrame:
    """Per partition with records: log end, committed end, lag, records behind."""
    prog = _progress(progress, topic).where(F.col("committed"))
    committed = prog.groupBy("partition").agg(
        F.max_by("end_offset", "batch_id").alias("committed_end")
    )
    topic_rows = records.where(F.col("topic") == topic).select("partition", "offset")
    marked = topic_rows.join(F.broadcast(committed), "partition", "left")
    behind = F.col("committed_end").isNull() | (F.col("offset") >= F.col("committed_end"))
    per = marked.groupBy("partition", "committed_end").agg(
        (F.max("offset") + 1).alias("log_end"),
        F.count(F.when(behind, 1)).alias("records_behind"),
    )
    return per.select(
        "partition",
        "log_end",
        "committed_end",
        (F.col("log_end") - F.col("committed_end")).alias("lag"),
        "records_behind",
    )
