"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  Only
shards over the byte limit are split, each on its next bit, so most share a
few bits and crowded ones take more.  When documents are added, others move
only if their shard is split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import read, stored

SHARD_BYTES = 64 << 20
BITS = 60
# Bits of the hash that one pass over the crowded shards adds.
STEP_BITS = 12


def directory(hashed: DataFrame, limit: int) -> DataFrame:
    """``shard`` (its hash bits as text), ``shard_bytes`` and ``shard_rows``
    for rows with ``bits`` (the hash as ``BITS`` binary digits) and ``n_bytes``.

    Sizes are summed by prefix before they are shuffled.  A pass sums them for
    the next ``STEP_BITS`` lengths of a prefix; only what lies in shards that
    are still too large goes on to the next pass.
    """
    shards, rest, depth = None, hashed, 0
    while True:
        deepest = depth + STEP_BITS
        leaves = rest.groupBy(F.substring("bits", 1, deepest).alias("leaf")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
        )
        nodes = (
            leaves.select("*", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
            .groupBy(F.expr("substring(leaf, 1, depth)").alias("shard"))
            .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
        )
        nodes = stored(nodes, "directory").withColumn("depth", F.length("shard"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == BITS)
        split = nodes.where(~fits).select(F.explode(F.array(*(F.concat("shard", F.lit(x)) for x in "01"))).alias("shard"))
        fitting = nodes.where(fits).select("shard", "shard_bytes", "shard_rows")
        # A shard fits, and the one it was split from does not.
        found = fitting.join(split, "shard")
        if depth == 0:
            found = found.unionByName(fitting.where("shard = ''"))
        shards = found if shards is None else shards.unionByName(found)
        crowded = nodes.where(~fits & (F.col("depth") == deepest)).select(F.col("shard").alias("leaf"))
        if deepest >= BITS or crowded.isEmpty():
            return shards
        rest = rest.join(crowded, F.substring("bits", 1, deepest) == F.col("leaf"), "left_semi")
        depth = deepest


def sharded(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard``, ``shard_bytes`` and ``shard_rows``
    for every row.

    Every shard has ``limit`` bytes of text at most, unless it is a single row
    or holds copies of one row only: these have the same hash.  The hash covers
    id and text, so rows that share an id part.  A null text has no bytes; no
    rows give no shards.
    """
    hashed = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.lpad(F.bin(F.xxhash64("doc_id", "text").bitwiseAND((1 << BITS) - 1)), BITS, "0").alias("bits"),
    )
    shards = stored(directory(hashed, limit), "shards")
    # At most BITS + 1 depths; of a row's prefixes of these lengths, one is a shard.
    depths = [row[0] for row in shards.select(F.length("shard")).distinct().collect()]
    depth = F.explode(F.array(*map(F.lit, depths)).cast("array<int>")).alias("depth")
    placed = hashed.select("*", depth)
    return (
        placed.withColumn("shard", F.expr("substring(bits, 1, depth)"))
        .join(shards, "shard")
        .select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all ``documents``."""
    return sharded(read(spark, folder, "documents"))
