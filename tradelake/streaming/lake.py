"""Streaming lake jobs: the topic-to-lake writer resumed from its offset log,
and the incremental serving load of newly committed lake files."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tradelake.functions import paths
from tradelake.functions.timecols import beyond_timestamps
from tradelake.operators import lake, topic, wire
from tradelake.operators.serving import with_month
from tradelake.plans.topic import decoded_lake_rows
from tradelake.schemas import LAKE_ROWS, TOPIC_RECORDS
from tradelake.sinks.files import (
    LAKE_PARTITIONS,
    SERVING_TABLE,
    SERVING_PARTITIONS,
    SERVING_TABLE_COLUMNS,
    create_serving_table,
    parallelism,
    read_lake,
    register_partitions,
    serving_sorted,
    session_conf,
)
from tradelake.streaming import DEFAULT_TRIGGER
from tradelake.streaming.common import file_stream, keep_state, last_state, start, write_batch

BATCH = StructField("batch_id", LongType(), True)
WAITING = StructType(LAKE_ROWS.fields + [StructField("commit", BooleanType(), True)])
LAKE_FILE = StructType([field for field in LAKE_ROWS.fields if field.name != "file_path"])


def starting_offsets(points: DataFrame, topic_name: str = wire.TRADES_TOPIC) -> str:
    """Kafka ``startingOffsets`` JSON for per-partition resume offsets.  One
    row per topic partition reaches the driver."""
    import json

    offsets = {str(r["partition"]): int(r["resume_offset"]) for r in points.collect()
               if r["resume_offset"] is not None}
    return json.dumps({topic_name: offsets})


def topic_stream(spark: SparkSession, source: str, kafka_options: dict = None, starting: str = None,
                 max_files: int = None) -> DataFrame:
    """Topic records as a stream: from Kafka when options are given (with
    ``startingOffsets`` and ``failOnDataLoss=false``), else from Parquet
    files holding the Kafka record columns."""
    if kafka_options:
        reader = spark.readStream.format("kafka").options(**kafka_options)
        reader = reader.option("subscribe", source).option("failOnDataLoss", "false")
        if starting:
            reader = reader.option("startingOffsets", starting)
        return reader.load()
    return file_stream(spark, source, TOPIC_RECORDS, max_files)


def resume_topic_to_lake(
    spark: SparkSession, records_source: str, progress: DataFrame, records: DataFrame,
    lake_root: str, quarantine: str, checkpoint: str, trigger: dict = None, max_files: int = None,
):
    """Restart the lake writer from its offset log.

    Each partition resumes at the end of its last committed batch (the
    uncommitted batch is redone); records before that offset were already
    written and are skipped.  Decodable records go to the lake through the
    file sink, whose own commit log makes a redone batch replace, not
    duplicate, its files; undecodable ones go to quarantine.
    """
    points = topic.resume_points(progress, records).select("partition", "resume_offset")
    stream = topic_stream(spark, records_source, max_files=max_files)
    pending = (
        wire.trades_topic(stream)
        .join(points, "partition", "left")
        .where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")))
        .drop("resume_offset")
    )
    return _write_lake(pending, lake_root, quarantine, checkpoint, trigger)


def _write_lake(records: DataFrame, lake_root: str, quarantine: str, checkpoint: str, trigger: dict = None):
    """Streams of decodable records to the lake and of the others to quarantine.

    Rows of a folder meet in one task, so a batch adds one file to it, not one
    for each task that read some of them.
    """
    good, bad = decoded_lake_rows(records)
    lake_query = (
        good.repartition(parallelism(good), *LAKE_PARTITIONS).writeStream.format("parquet")
        .option("path", lake_root)
        .option("checkpointLocation", f"{checkpoint}/lake")
        .option("compression", "snappy")
        .partitionBy(*LAKE_PARTITIONS)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    quarantine_query = (
        bad.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    return lake_query, quarantine_query


def _first_start(spark: SparkSession, folder: str, started: datetime) -> datetime:
    """When the job that keeps ``folder`` first started: ``started``, unless an
    earlier run left its own time there."""
    now = spark.range(1).select(F.lit(started).cast("timestamp").alias("started"))
    kept = spark.read.schema(now.schema)
    now.write.mode("ignore").parquet(folder)
    found = kept.parquet(folder).first()
    if found is None:  # the run that made the folder ended before it wrote the time
        now.write.mode("overwrite").parquet(folder)
        found = kept.parquet(folder).first()
    return found["started"]


def new_records_to_lake(
    spark: SparkSession, records_source: str, lake_root: str, quarantine: str, checkpoint: str,
    started: datetime = None, trigger: dict = None, max_files: int = None,
):
    """Start a lake writer on a topic already in use, at its latest records.

    The first run skips for good what the topic held when it started, that is
    records with an earlier timestamp or none; ``started`` is now unless given.
    The time is kept beside the checkpoint, so a restart goes on where the last
    run ended, whatever time it is given, and loses nothing that came between.
    Records that do not decode go to ``quarantine``.
    """
    since = _first_start(spark, f"{checkpoint}/first_start", started or datetime.now(timezone.utc))
    records = wire.trades_topic(topic_stream(spark, records_source, max_files=max_files))
    return _write_lake(records.where(F.col("timestamp") >= F.lit(since)), lake_root, quarantine, checkpoint, trigger)


def read_stream_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of a lake written by the file sink: only files its log commits."""
    return read_lake(spark, lake_root)


def lake_file_stream(spark: SparkSession, lake_root: str, max_files: int = None) -> DataFrame:
    """Rows of the files that land in a lake, with ``file_path`` taken from
    each file's own location."""
    reader = spark.readStream.schema(LAKE_FILE).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(lake_root).select(paths.unescape("_metadata.file_path").alias("file_path"), "*")


def lake_to_serving_stream(
    rows: DataFrame, commits: DataFrame, serving: str, checkpoint: str, trigger: dict = None, table: str = None
):
    """Load each committed lake file into the serving table exactly once.

    ``rows`` and ``commits`` are streams of lake rows with their file_path and
    of the commit log.  A file may arrive before or after its commit: whichever
    comes first waits beside the checkpoint until the batch that brings the
    other, so what waits does not grow with what is loaded.  All rows of a file
    come in one batch, as they do when it is read.

    A batch writes into folders of its own, ``symbol=/month=/batch_id=`` under
    ``serving``, which a replay replaces.  With ``table`` they are partitions of
    that table, created if absent.  Rows with times that no timestamp can hold
    are also kept as they were, in ``serving`` with the suffix
    ``_times_out_of_range``.
    """
    added = commits.where(F.col("action") == lake.ADD).select("file_path", F.lit(True).alias("commit"))
    events = rows.unionByName(added, allowMissingColumns=True)
    if table:
        create_serving_table(rows.sparkSession, table, serving, by_batch=True)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = last_state(spark, f"{checkpoint}/waiting", WAITING, batch_id).unionByName(batch).persist()
        try:
            listed = known.where("commit").select("file_path").distinct()
            arrived = known.where("commit is null").drop("commit")
            unlisted = arrived.join(listed, "file_path", "left_anti").withColumn("commit", F.lit(None).cast("boolean"))
            missing = listed.join(arrived, "file_path", "left_anti").withColumn("commit", F.lit(True))
            keep_state(unlisted.unionByName(missing, allowMissingColumns=True).select(WAITING.names), f"{checkpoint}/waiting", batch_id)
            located = lake.with_path_partitions(arrived.join(listed, "file_path", "left_semi"))
            with session_conf(spark, spark__sql__parquet__outputTimestampType="TIMESTAMP_MICROS"):
                shaped = serving_sorted(with_month(lake.serving_rows(located)))
                write_batch(shaped, serving, batch_id, partition_by=SERVING_PARTITIONS)
            write_batch(beyond_timestamps(located), f"{serving.rstrip('/')}_times_out_of_range", batch_id)
            if table:
                register_partitions(spark, table)
        finally:
            known.unpersist()

    return start(events, each_batch, f"{checkpoint}/query", trigger)


def read_serving_output(spark: SparkSession, serving: str) -> DataFrame:
    """Serving rows written by ``lake_to_serving_stream``, partition values
    read with their declared types ('007' stays text)."""
    schema = StructType(SERVING_TABLE.fields + [BATCH])
    return (
        spark.read.schema(schema)
        .option("basePath", serving)
        .parquet(serving)
        .select(*SERVING_TABLE_COLUMNS)
    )
