"""Connected components of large graphs, in a number of steps that grows with the logarithm of a chain's length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashcatalog.sources.workspace import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every end of a link (a, b); component is the smallest id that links reach.

    Two steps alternate until nothing changes.  The first hangs every larger
    neighbour of a node on the smallest one, the second every smaller
    neighbour.  Each component ends as a star around its smallest id.  A
    step is one grouping and one join, so adaptive execution can split a node
    with very many links.
    """
    shared_root(links.sparkSession)
    down = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        # Equal sums of hashes: the last two steps left every link as it was.
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    centres = down.select(F.col("b").alias("id")).distinct()
    return down.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres.select("id", F.col("id").alias("component")))
