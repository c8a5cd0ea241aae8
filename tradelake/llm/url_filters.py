"""URL filters: host and path rules, and trust that spreads over links.

Rules decide about the pages they fit.  For the others their host decides, by
two personalised PageRanks.  Trust starts at hosts whose pages the rules allow
and follows links; distrust starts at hosts whose pages they block and goes from
a linked host back to those that link to it.  A host passes its rank on in equal
parts, so ranks shrink with the number of neighbours.  They are therefore taken
as shares of the rank that a host would have if all hosts were trusted, or all
were distrusted; it is blocked if its share of distrust exceeds that of trust by
a threshold.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.tables import read, stored

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
# The iteration ends when all ranks together can still grow by this share at most.
TOLERANCE = 1e-4
# Rounds between two tables that are written.
ROUNDS = 8
# A host without links is blocked if the rules block over half of its pages.
THRESHOLD = 0.5

_LINKS = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _host(text: Column) -> Column:
    return F.translate(F.regexp_extract(text, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty without a ``://``."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    parts = pages.withColumn("_rest", rest).withColumn("host", _host(F.col("_rest")))
    path = F.regexp_extract(F.expr("substring(_rest, length(host) + 1)"), "^[^?#]*", 0)
    return parts.withColumn("path", path).drop("_rest")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``: those for the host and the domains above it, the
    longest first."""
    labels = F.split("host", r"\.")
    domain = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), ".")))
    named = rules.select(F.col("host").alias("domain"), F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), F.col("path").alias("path"), F.col("verdict").alias("verdict")).alias("rule"))
    return (
        hosts.select("host", domain.alias("domain"))
        .join(named, "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("rule"), asc=False).alias("rules"))
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct edges (``source``, ``target``) between hosts: links in the
    pages, and both ways between a host and the domain right above it if that
    has pages too."""
    linked = (
        pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINKS), F.lit(1))).alias("target"))
        .select("source", _host(F.col("target")).alias("target"))
        .distinct()
    )
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("target"))
    above = above.join(hosts.withColumnRenamed("host", "target"), "target", "left_semi").select("source", "target")
    below = above.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return linked.unionByName(above).unionByName(below).where("source <> target and source <> '' and target <> ''").distinct()


def page_ranks(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``kind`` (trust or distrust), ``host``, and what its neighbours brought
    it: ``rank``, from seeds with these columns, and ``most``, as if every host
    were a full seed.

    A host begins with 1 - ``damping`` of its seed.  Each round it passes
    ``damping`` times what it got last to its neighbours, in equal parts; a
    host without neighbours passes nothing on.
    """

    def weighted(kind: str, start: str, end: str) -> DataFrame:
        edges = links.select(F.col(start).alias("host"), F.col(end).alias("next"))
        degree = edges.groupBy("host").agg(F.count("*").alias("degree"))
        return edges.join(degree, "host").select(F.lit(kind).alias("kind"), "host", "next", (damping / F.col("degree")).alias("share"))

    hosts = seeds.select("host", "trust", "distrust").unionByName(
        links.select(F.explode(F.array("source", "target")).alias("host"), F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"))
    )
    hosts = hosts.groupBy("host").agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("rank")) for k in ("trust", "distrust")))).alias("seed")
    first = hosts.select("host", kinds).select(
        "seed.kind", "host", F.lit(0.0).alias("rank"), F.lit(0.0).alias("most"),
        ((1 - damping) * F.col("seed.rank")).alias("last"), F.lit(1 - damping).alias("last_most"),
    )
    steps = stored(first, "ranks")
    # Each host also hands its sums to itself, so that a round is one join and one aggregation.
    itself = steps.select("kind", "host", F.col("host").alias("next"), F.lit(None).cast("double").alias("share"))
    edges = stored(weighted("trust", "source", "target").unionByName(weighted("distrust", "target", "source")).unionByName(itself), "edges")
    own, brought = F.col("share").isNull(), lambda name: F.coalesce(F.col(name) * F.col("share"), F.lit(0.0))
    total = steps.agg(F.sum("last_most")).first()[0] or 0
    while (steps.agg(F.sum("last_most")).first()[0] or 0) * damping > tolerance * total * (1 - damping):
        for _ in range(ROUNDS):
            passed = steps.join(edges, ["kind", "host"]).select(
                "kind", F.col("next").alias("host"),
                F.when(own, F.col("rank")).otherwise(brought("last")).alias("rank"),
                F.when(own, F.col("most")).otherwise(brought("last_most")).alias("most"),
                brought("last").alias("last"), brought("last_most").alias("last_most"),
            )
            steps = passed.groupBy("kind", "host").agg(*(F.sum(x).alias(x) for x in ("rank", "most", "last", "last_most")))
        steps = stored(steps, "ranks")
    return steps.select("kind", "host", "rank", "most")


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, from 0 to 1: ``damping`` times the
    share of its rank that stems from seeds, and its own seed for the rest; the
    seed alone where nothing reaches it."""
    ranks = page_ranks(seeds, links, damping)
    share = lambda kind: F.max(F.when((F.col("kind") == kind) & (F.col("most") > 0), F.col("rank") / F.col("most"))).alias(f"{kind}_share")
    shares = ranks.groupBy("host").agg(share("trust"), share("distrust"))
    seed = lambda kind: F.coalesce(F.col(kind), F.lit(0.0))
    value = lambda kind: F.coalesce(damping * F.col(f"{kind}_share") + (1 - damping) * seed(kind), seed(kind)).alias(kind)
    return shares.join(seeds, "host", "left").select("host", value("trust"), value("distrust"))


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains
    if the page's path starts with the rule's; the longest wins.  Without one
    ``rule`` is null and the host's trust decides.  Null urls have an empty
    host, which is allowed; null pages have no links.
    """
    pages = with_host_and_path(pages.select("page_id", "url", "html"))
    links = stored(host_links(pages), "links")
    known = stored(host_rules(pages.select("host").distinct(), rules), "rules")
    fitting = F.expr("get(filter(rules, r -> startswith(path, r.path)), 0)")
    ruled = pages.select("page_id", "host", "path").join(known, "host", "left").select("page_id", "host", "path", fitting.alias("fit"))
    ruled = stored(ruled.select("page_id", "host", "path", "fit.rule", "fit.verdict"), "ruled")
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    distrusted = spread(seeds, links).where(F.col("distrust") - F.col("trust") > THRESHOLD).select("host", F.lit("block").alias("by_host"))
    return ruled.join(distrusted, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``pages`` by ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judged(read(spark, folder, "pages"), rules)
