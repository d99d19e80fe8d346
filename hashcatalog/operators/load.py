"""Load that single users put on the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 3600


def peak_api_load(calls: DataFrame, span: int = SPAN) -> DataFrame:
    """(user_id, n_calls, peak_calls, peak_start): each user's busiest ``span`` seconds, wherever they begin.

    Calls of one second are counted first.  Time is then cut into chunks, and
    each chunk also gets the counts of the ``span`` that follows it.  So the
    windows of a user with a third of all calls spread over many tasks.
    """
    chunk = 24 * span
    seconds = calls.where("ts is not null and user_id is not null").groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("ts") / chunk)
    ahead = F.floor((F.col("ts") - (span - 1)) / chunk)
    chunks = F.explode(F.array_distinct(F.array(own, ahead)))
    placed = seconds.withColumn("own", own).select("*", chunks.alias("chunk"))
    window = Window.partitionBy("user_id", "chunk").orderBy("ts").rangeBetween(0, span - 1)
    counted = placed.withColumn("calls", F.sum("n").over(window)).where("chunk = own")
    best = F.max(F.struct("calls", (-F.col("ts")).alias("before"))).alias("best")
    return counted.groupBy("user_id").agg(F.sum("n").cast("long").alias("n_calls"), best).select(
        "user_id", "n_calls", F.col("best.calls").cast("long").alias("peak_calls"), (-F.col("best.before")).alias("peak_start")
    )


# DuckDB statement of the same result over the table registered as a view under its name.
PEAK_API_LOAD_SQL = """
WITH counted AS (
  SELECT user_id, ts, count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS calls,
         count(*) OVER (PARTITION BY user_id) AS n_calls
  FROM api_calls WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT c.user_id, n_calls, calls AS peak_calls, min(ts) AS peak_start
FROM counted c JOIN (SELECT user_id, max(calls) AS most FROM counted GROUP BY user_id) m ON c.user_id = m.user_id AND calls = most
GROUP BY c.user_id, n_calls, calls
"""
