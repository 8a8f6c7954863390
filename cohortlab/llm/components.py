"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest node reachable from each linked node: rows of node and component.

    `links` has two long columns, a and b. In turn, each node hands its smallest
    neighbour to its larger neighbours and to its smaller ones, until every node is
    linked to the smallest one of its component alone. Paths shrink by half or more
    each time, so long chains take few rounds.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), name)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, name)
        # Here every link points to a smaller node.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = (large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                                .alias("a"), F.col("low").alias("b")).distinct())
        small = stored(small, name)
        # Done when no node points to two others and none that is pointed to points on.
        targets = small.select(F.col("b").alias("a")).distinct()
        unfinished = (small.groupBy("a").count().where("count > 1").select("a")
                      .unionByName(small.join(targets, "a", "left_semi").select("a")))
        links = small
        if unfinished.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
