"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every end of a link (a, b); component is the least id reachable.

    Each round points a node's root at the least root next to it and then
    follows its pointer, so chains shrink to a fraction at every round.
    All steps are joins and aggregations with partial results, so a node with
    millions of links is no burden for one task.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    roots = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "id"), "roots")
    while True:
        old = roots.withColumnRenamed("root", "old")
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("least"))
        offers = old.join(near.withColumnRenamed("a", "id"), "id")
        hooked = (
            offers.select("id", F.least("old", "least").alias("root"))
            .unionByName(offers.where("least < old").select(F.col("old").alias("id"), F.col("least").alias("root")))
            .groupBy("id")
            .agg(F.min("root").alias("root"))
        )
        jump = hooked.select(F.col("id").alias("root"), F.col("root").alias("next"))
        after = stored(hooked.join(jump, "root").join(old, "id").select("id", F.col("next").alias("root"), "old"), "roots")
        roots = after.drop("old")
        if after.where("root != old").isEmpty():
            return roots.select("id", F.col("root").alias("component"))
