"""Connected components of a graph of links, by joins that never gather a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest neighbour, then ties its smaller neighbours and
    itself to the smallest. Each step is an aggregate and a join, the number of
    links never grows, and every round is stored in the shared folder.
    """
    links = written(links.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
                    .where("node <> other").distinct(), "component-links")
    state = None
    while True:
        both = links.unionByName(links.selectExpr("other AS node", "node AS other"))
        least = both.groupBy("node").agg(F.min("other").alias("low")).selectExpr("node", "least(node, low) AS low")
        larger = (both.where("other > node").join(least, "node")
                  .selectExpr("other AS node", "low AS other").distinct())
        lowest = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(lowest, "node").where("other <> low").selectExpr("other AS node", "low AS other")
        links = written(smaller.union(lowest.selectExpr("node", "low AS other")).distinct(), "component-links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))"),
                        F.expr("sum(CAST(xxhash64(node, other) AS DECIMAL(38, 0)))")).first()
        if now == state or not now[0]:
            break
        state = now
    components = links.selectExpr("node", "other AS component")
    return components.union(links.selectExpr("other AS node", "other AS component").distinct())
