"""Batch scans of the feed's tables, always with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_frame_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Frames that landed as lines of text files, as the ``trade_frames`` table
    holds them.  A line arrived when its file was last written, and
    ``landed_file`` is the file's path.  With ``stream`` files are read as they
    land."""
    reader = spark.readStream if stream else spark.read
    lines = reader.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return lines.select(
        "value",
        F.unix_millis("_metadata.file_modification_time").alias("arrival_ms"),
        F.col("_metadata.file_path").alias("landed_file"),
    )
