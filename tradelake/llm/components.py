"""Connected components of a graph that no single machine has to hold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links (head, doc).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Both only
    need the minimum over a node's neighbours, so a node with very many is
    aggregated before it is shuffled.
    """
    edges = stored(
        links.select(F.greatest("head", "doc").alias("node"), F.least("head", "doc").alias("to")).where("node <> to").distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (
            both.where("to > node")
            .join(least, "node")
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
            .where("node <> to")
            .distinct()
        )
        larger = stored(larger, "links")
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node")
        edges = stored(
            smaller.select(F.col("to").alias("node"), F.col("least").alias("to"))
            .unionByName(smaller.select("node", F.col("least").alias("to")))
            .where("node <> to")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("to").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
