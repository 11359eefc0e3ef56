"""Connected pieces of the rail network as seen in run routes.

Min-label propagation with pointer jumping, as Spark joins and
aggregates: each round takes the smallest label among a station and its
neighbours, then jumps to the label's own label.  Labels only decrease and
stay inside the component, so the fixpoint gives every station the
smallest code of its component; pointer jumping keeps the number of
rounds near the logarithm of the longest line rather than its length.
Each round is checkpointed to the shared checkpoint folder, which cuts
the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.live import CURRENT_RUNS_NESTED_SQL
from railspark.session import shared_dir



def station_links(current: DataFrame) -> DataFrame:
    """Undirected links between differing codes of consecutive stops, both directions."""
    codes = F.col("timeTableRows.stationShortCode")
    n = F.size(codes)
    pairs = F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(0), n - 2), lambda i: F.struct(F.get(codes, i).alias("a"), F.get(codes, i + 1).alias("b"))),
    )
    links = (
        current.select(F.explode(pairs).alias("p"))
        .select("p.a", "p.b")
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.distinct()


def station_codes(current: DataFrame) -> DataFrame:
    return (
        current.select(F.explode("timeTableRows.stationShortCode").alias("station_code"))
        .where(F.col("station_code").isNotNull())
        .distinct()
    )


def network_components(current: DataFrame) -> DataFrame:
    """Per station code: the component's smallest code and the component's size."""
    spark = current.sparkSession
    shared_dir(spark)
    edges = station_links(current).checkpoint()
    labels = (
        station_codes(current)
        .join(edges.withColumnRenamed("src", "station_code"), "station_code", "left")
        .groupBy("station_code")
        .agg(F.least(F.min("dst"), F.first("station_code")).alias("label"))
        .select("station_code", F.coalesce("label", "station_code").alias("label"))
        .checkpoint()
    )
    while True:
        via_links = (
            edges.join(labels.withColumnRenamed("station_code", "dst").withColumnRenamed("label", "nl"), "dst")
            .groupBy(F.col("src").alias("station_code"))
            .agg(F.min("nl").alias("nl"))
        )
        stepped = labels.join(via_links, "station_code", "left").select(
            "station_code", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        parent = stepped.select(F.col("station_code").alias("label"), F.col("label").alias("grand"))
        jumped = (
            stepped.join(parent, "label", "left")
            .select("station_code", F.least("label", F.coalesce("grand", "label")).alias("label"))
            .checkpoint()
        )
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "station_code")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("station_code", F.col("label").alias("component"), "size")


# Reference SQL (DuckDB): reachability by recursion, then the smallest code reached.
NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE runs AS ({CURRENT_RUNS_NESTED_SQL}),
codes AS (
    SELECT DISTINCT s.stationShortCode AS code
    FROM (SELECT unnest(timeTableRows) AS s FROM runs) WHERE s.stationShortCode IS NOT NULL
),
links AS (
    SELECT DISTINCT a, b FROM (
        SELECT timeTableRows[i].stationShortCode AS a, timeTableRows[i + 1].stationShortCode AS b
        FROM (SELECT timeTableRows, unnest(range(1, len(timeTableRows))) AS i FROM runs)
    ) WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
reach(code, other) AS (
    SELECT code, code FROM codes
    UNION
    SELECT r.code, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
comp AS (SELECT code, min(other) AS component FROM reach GROUP BY code)
SELECT code AS station_code, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""
