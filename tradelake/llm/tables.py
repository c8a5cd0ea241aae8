"""Reading the text tables and keeping intermediate ones."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradelake.session import fresh_dir, ship_package


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Whether shuffle files go at the end of the query that wrote them.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a table that later steps read more than once to the shared
    folder and read it back: a lost executor then costs no earlier step, and
    the shuffles behind it need no more disk."""
    spark = frame.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def map_arrow(frame: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)
