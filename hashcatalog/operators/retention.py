"""Retention of the API call log and the privacy rule for user records.

The call log is kept at two grains.  Tier 1 rolls raw calls older than
``raw_days`` into per-day, per-endpoint, per-user counts and deletes them;
tier 2 collapses per-user counts older than ``user_days`` into per-endpoint
totals (a NULL user).  NULL endpoints and NULL users are ordinary key
values, and repeated keys merge into one row, so ``calls + sum(call_count)``
is conserved by every step.

All aggregations are partial-then-final hash aggregates: a hot user or
endpoint is combined map-side before the shuffle, so it never lands whole
in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashcatalog.functions.calendar import cutoff, cutoff_date_literal, utc_date

DAILY_KEY = ["day", "endpoint", "user_id"]
DEFAULT_NOW = 1782907200


def _rolled(calls: DataFrame, now: int, raw_days: int):
    return F.col("ts").isNotNull() & (F.col("ts") < F.lit(cutoff(now, raw_days)))


def _collapsing(now: int, user_days: int):
    return F.col("user_id").isNotNull() & (F.col("day") < cutoff_date_literal(now, user_days))


def rollup_calls_daily(calls: DataFrame, now: int = DEFAULT_NOW, raw_days: int = 30) -> DataFrame:
    """Tier 1: count raw calls with ``ts < now - raw_days*86400`` per UTC day, endpoint, user."""
    return (
        calls.filter(_rolled(calls, now, raw_days))
        .groupBy(utc_date(F.col("ts")).alias("day"), "endpoint", "user_id")
        .agg(F.count(F.lit(1)).alias("call_count"))
    )


def merge_daily_counts(daily: DataFrame, delta: DataFrame) -> DataFrame:
    """Additive upsert: one row per key of either side holding the summed counts."""
    return (
        daily.select(*DAILY_KEY, "call_count")
        .unionByName(delta.select(*DAILY_KEY, "call_count"))
        .groupBy(*DAILY_KEY)
        .agg(F.sum("call_count").cast("long").alias("call_count"))
    )


def expire_raw_calls(calls: DataFrame, now: int = DEFAULT_NOW, raw_days: int = 30) -> DataFrame:
    """Every raw call except the rolled ones; NULL ``ts`` rows stay."""
    return calls.filter(~_rolled(calls, now, raw_days))


def collapse_daily_calls(daily: DataFrame, now: int = DEFAULT_NOW, user_days: int = 365) -> DataFrame:
    """Tier 2: per-endpoint totals (NULL user) of per-user rows older than the cutoff date."""
    return (
        daily.filter(_collapsing(now, user_days))
        .groupBy("day", "endpoint")
        .agg(F.sum("call_count").cast("long").alias("call_count"))
        .select("day", "endpoint", F.lit(None).cast("long").alias("user_id"), "call_count")
    )


def expire_user_dailies(daily: DataFrame, now: int = DEFAULT_NOW, user_days: int = 365) -> DataFrame:
    """The daily rows kept by tier 2: all but per-user rows before the cutoff date."""
    return daily.filter(~_collapsing(now, user_days))


def compact_daily(
    calls: DataFrame,
    daily: DataFrame,
    now: int = DEFAULT_NOW,
    raw_days: int = 30,
    user_days: int = 365,
    tier1: DataFrame | None = None,
) -> DataFrame:
    """The next daily table after tier 1 and then tier 2, in one aggregation.

    Rolled raw calls enter as rows of count 1 beside the existing daily rows;
    a per-user row that tier 2 collapses simply has its user replaced by NULL
    before the sum.  So both tiers cost one shuffle, and the raw calls are
    combined map-side before it.  Given ``tier1``, the already rolled groups
    enter instead of the raw calls, with the same sums.
    """
    if tier1 is not None:
        raw = tier1.select(*DAILY_KEY, F.col("call_count").cast("long").alias("call_count"))
    else:
        raw = calls.filter(_rolled(calls, now, raw_days)).select(
            utc_date(F.col("ts")).alias("day"),
            "endpoint",
            "user_id",
            F.lit(1).cast("long").alias("call_count"),
        )
    merged = daily.select(*DAILY_KEY, "call_count").unionByName(raw)
    user = F.when(_collapsing(now, user_days), F.lit(None).cast("long")).otherwise(F.col("user_id"))
    return (
        merged.withColumn("user_id", user)
        .groupBy(*DAILY_KEY)
        .agg(F.sum("call_count").cast("long").alias("call_count"))
    )


@dataclass
class Compaction:
    calls: DataFrame
    daily: DataFrame
    report: DataFrame


def _retention_counts(
    calls: DataFrame, daily: DataFrame, now: int, raw_days: int, user_days: int, tier1: DataFrame | None = None
) -> dict:
    """One-row count aggregates of a compaction run, each group counted once.

    The expired raw rows are exactly the rows tier 1 counts, so their number
    is the sum of the tier 1 counts and the raw log is not read again.
    """
    if tier1 is None:
        tier1 = rollup_calls_daily(calls, now, raw_days)
    merged_keys = daily.select(*DAILY_KEY).unionByName(tier1.select(*DAILY_KEY))
    collapsed = merged_keys.filter(_collapsing(now, user_days)).distinct()
    return {
        "raw_expired": tier1.agg(F.coalesce(F.sum("call_count"), F.lit(0))),
        "tier1_groups": tier1.agg(F.count(F.lit(1))),
        "user_rows_collapsed": collapsed.agg(F.count(F.lit(1))),
        "tier2_groups": collapsed.select("day", "endpoint").distinct().agg(F.count(F.lit(1))),
    }


def compact_report(
    calls: DataFrame,
    daily: DataFrame,
    now: int = DEFAULT_NOW,
    raw_days: int = 30,
    user_days: int = 365,
    tier1: DataFrame | None = None,
) -> DataFrame:
    """One row: raw rows expired, tier 1 groups, per-user rows collapsed, tier 2 groups."""
    return _one_row(**_retention_counts(calls, daily, now, raw_days, user_days, tier1))


def compact_api_calls(
    calls: DataFrame,
    daily: DataFrame,
    now: int = DEFAULT_NOW,
    raw_days: int = 30,
    user_days: int = 365,
    tier1: DataFrame | None = None,
) -> Compaction:
    """Both tiers: the next raw log, the next daily table, and the run's counts.

    ``tier1`` may pass a materialized ``rollup_calls_daily(calls, now,
    raw_days)``.  The daily table and the counts then read those groups, and
    the raw log, the largest table, is scanned only for the next raw log.
    """
    return Compaction(
        calls=expire_raw_calls(calls, now, raw_days),
        daily=compact_daily(calls, daily, now, raw_days, user_days, tier1),
        report=compact_report(calls, daily, now, raw_days, user_days, tier1),
    )


def scrub_inactive_users(users: DataFrame, now: int = DEFAULT_NOW, days: int = 90) -> DataFrame:
    """Users whose address the rule clears: a login before the cutoff and an address set."""
    return users.filter(_scrubbed(now, days)).select("id", "last_login")


def _scrubbed(now: int, days: int):
    ip = F.col("last_login_ip_address")
    return (
        F.col("last_login").isNotNull()
        & (F.col("last_login") < F.lit(cutoff(now, days)))
        & ip.isNotNull()
        & (ip != F.lit(""))
    )


def cleanup_users(users: DataFrame, now: int = DEFAULT_NOW, days: int = 90) -> DataFrame:
    """The next users table: cleared addresses become ''; nothing else changes."""
    ip = F.when(_scrubbed(now, days), F.lit("")).otherwise(F.col("last_login_ip_address"))
    return users.select("id", "last_login", ip.alias("last_login_ip_address"))


def retention_report(
    calls: DataFrame,
    daily: DataFrame,
    users: DataFrame,
    now: int = DEFAULT_NOW,
    raw_days: int = 30,
    user_days: int = 365,
    ip_days: int = 90,
) -> DataFrame:
    """One row with the counts of a whole retention run, groups counted once."""
    return _one_row(
        **_retention_counts(calls, daily, now, raw_days, user_days),
        users_scrubbed=users.filter(_scrubbed(now, ip_days)).agg(F.count(F.lit(1))),
    )


def _one_row(**counts: DataFrame) -> DataFrame:
    """Lay one-row, one-column aggregates side by side without a join.

    Each aggregate becomes a (name, value) row; a final global aggregate
    picks each value by name.
    """
    rows = None
    for name, df in counts.items():
        part = df.select(F.lit(name).alias("name"), F.col(df.columns[0]).cast("long").alias("value"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.agg(
        *[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in counts]
    ).select(*[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in counts])


def daily_endpoint_totals(calls: DataFrame, daily: DataFrame) -> DataFrame:
    """Calls per day and endpoint over raw and summarized rows; retention leaves it unchanged."""
    raw = calls.filter(F.col("ts").isNotNull()).select(
        utc_date(F.col("ts")).alias("day"), "endpoint", F.lit(1).cast("long").alias("calls")
    )
    summed = daily.select("day", "endpoint", F.col("call_count").alias("calls"))
    return (
        raw.unionByName(summed)
        .groupBy("day", "endpoint")
        .agg(F.sum("calls").cast("long").alias("calls"))
    )


def approx_daily_active_users(calls: DataFrame, lg_size: int = 14) -> DataFrame:
    """Distinct non-NULL users per UTC day, estimated with HyperLogLog.

    Each task builds a sketch per day and only sketches are shuffled, so a
    day with a billion calls costs a few kilobytes of shuffle.  A sketch
    has 2^``lg_size`` registers; days with few users are counted almost exactly.
    """
    return (
        calls.filter(F.col("ts").isNotNull())
        .groupBy(utc_date(F.col("ts")).alias("day"))
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)), F.lit(0)).cast("double").alias("users"),
            F.count(F.lit(1)).alias("calls"),
        )
    )


TOP_USERS = 20


def top_api_users(calls: DataFrame, daily: DataFrame, users: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """The k users with the most API calls, with their last login, ranked 1..k.

    A user's calls are their raw rows plus their per-user daily counts, the
    same total that retention conserves, so the ranking does not move when
    tier 1 runs.  Anonymous calls and NULL-user summary rows (endpoint
    totals, and per-user rows tier 2 has collapsed) belong to no user and
    are left out.  Ties go to the smaller user id.

    Both tables feed one partial-then-final sum per user, so a user making a
    third of all calls sends one row per task through the shuffle.  The
    top k then look up their login: ``users`` is reduced by a semi-join
    against the broadcast k ids, a side bounded by ``k``, so the users
    table is scanned once and never shuffled.  ``known_user`` is false for
    ids of deleted users.
    """
    raw = calls.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(1).cast("long").alias("raw"), F.lit(0).cast("long").alias("summed")
    )
    summed = daily.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(0).cast("long").alias("raw"), F.col("call_count").alias("summed")
    )
    per_user = (
        raw.unionByName(summed)
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum("raw"), F.lit(0)).cast("long").alias("raw_calls"),
            F.coalesce(F.sum("summed"), F.lit(0)).cast("long").alias("summarized_calls"),
        )
        .withColumn("total_calls", F.col("raw_calls") + F.col("summarized_calls"))
    )
    order = [F.col("total_calls").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    logins = (
        users.join(F.broadcast(top.select(F.col("user_id").alias("id"))), "id", "left_semi")
        .groupBy(F.col("id").alias("user_id"))
        .agg(F.max("last_login").alias("last_login"), F.lit(True).alias("known_user"))
    )
    return top.join(logins, "user_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "raw_calls",
        "summarized_calls",
        "total_calls",
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
        "last_login",
    )


# DuckDB statements of the same results over tables registered as views
# under their names, at the default parameters; used as test oracles.
_DAY_OF_TS = "DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)"
_RAW_CUTOFF = "(1782907200 - 30 * 86400)"
_USER_CUTOFF_DATE = "(DATE '1970-01-01' + CAST(floor((1782907200 - 365 * 86400) / 86400) AS INTEGER))"
_ROLLED = f"ts IS NOT NULL AND ts < {_RAW_CUTOFF}"

ROLLUP_CALLS_DAILY_SQL = f"""
SELECT {_DAY_OF_TS} AS day, endpoint, user_id, CAST(count(*) AS BIGINT) AS call_count
FROM api_calls WHERE {_ROLLED}
GROUP BY ALL
"""

MERGE_DAILY_COUNTS_SQL = f"""
SELECT day, endpoint, user_id, CAST(sum(call_count) AS BIGINT) AS call_count
FROM (
  SELECT day, endpoint, user_id, call_count FROM api_calls_daily
  UNION ALL
  SELECT {_DAY_OF_TS}, endpoint, user_id, 1 FROM api_calls WHERE {_ROLLED}
)
GROUP BY ALL
"""

EXPIRE_RAW_CALLS_SQL = f"""
SELECT ts, endpoint, user_id FROM api_calls WHERE NOT coalesce({_ROLLED}, false)
"""

COLLAPSE_DAILY_CALLS_SQL = f"""
SELECT day, endpoint, CAST(NULL AS BIGINT) AS user_id, CAST(sum(call_count) AS BIGINT) AS call_count
FROM api_calls_daily WHERE user_id IS NOT NULL AND day < {_USER_CUTOFF_DATE}
GROUP BY day, endpoint
"""

EXPIRE_USER_DAILIES_SQL = f"""
SELECT day, endpoint, user_id, call_count FROM api_calls_daily
WHERE user_id IS NULL OR day >= {_USER_CUTOFF_DATE}
"""

COMPACT_API_CALLS_SQL = f"""
SELECT day, endpoint,
       CASE WHEN user_id IS NOT NULL AND day < {_USER_CUTOFF_DATE} THEN NULL ELSE user_id END AS user_id,
       CAST(sum(call_count) AS BIGINT) AS call_count
FROM ({MERGE_DAILY_COUNTS_SQL})
GROUP BY ALL
"""

SCRUB_INACTIVE_USERS_SQL = """
SELECT id, last_login FROM users
WHERE last_login IS NOT NULL AND last_login < 1782907200 - 90 * 86400
  AND last_login_ip_address IS NOT NULL AND last_login_ip_address <> ''
"""

CLEANUP_USERS_SQL = """
SELECT id, last_login,
       CASE WHEN last_login IS NOT NULL AND last_login < 1782907200 - 90 * 86400
             AND last_login_ip_address IS NOT NULL AND last_login_ip_address <> ''
            THEN '' ELSE last_login_ip_address END AS last_login_ip_address
FROM users
"""

RETENTION_REPORT_SQL = f"""
WITH tier1 AS ({ROLLUP_CALLS_DAILY_SQL}),
merged AS ({MERGE_DAILY_COUNTS_SQL}),
collapsed AS (SELECT * FROM merged WHERE user_id IS NOT NULL AND day < {_USER_CUTOFF_DATE})
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM api_calls WHERE {_ROLLED}) AS raw_expired,
  (SELECT CAST(count(*) AS BIGINT) FROM tier1) AS tier1_groups,
  (SELECT CAST(count(*) AS BIGINT) FROM collapsed) AS user_rows_collapsed,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT day, endpoint FROM collapsed)) AS tier2_groups,
  (SELECT CAST(count(*) AS BIGINT) FROM ({SCRUB_INACTIVE_USERS_SQL})) AS users_scrubbed
"""

DAILY_ENDPOINT_TOTALS_SQL = f"""
SELECT day, endpoint, CAST(sum(calls) AS BIGINT) AS calls
FROM (
  SELECT {_DAY_OF_TS} AS day, endpoint, 1 AS calls FROM api_calls WHERE ts IS NOT NULL
  UNION ALL
  SELECT day, endpoint, call_count FROM api_calls_daily
)
GROUP BY ALL
"""

STREAMED_DAILY_COUNTS_SQL = f"""
SELECT {_DAY_OF_TS} AS day, endpoint, user_id, CAST(count(*) AS BIGINT) AS call_count
FROM api_calls WHERE ts IS NOT NULL
GROUP BY ALL
"""

TOP_API_USERS_SQL = """
WITH per_user AS (
  SELECT user_id,
         CAST(coalesce(sum(raw), 0) AS BIGINT) AS raw_calls,
         CAST(coalesce(sum(summed), 0) AS BIGINT) AS summarized_calls
  FROM (
    SELECT user_id, 1 AS raw, 0 AS summed FROM api_calls WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, 0, call_count FROM api_calls_daily WHERE user_id IS NOT NULL
  )
  GROUP BY user_id
),
top AS (
  SELECT *, raw_calls + summarized_calls AS total_calls FROM per_user
  ORDER BY total_calls DESC, user_id LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY total_calls DESC, t.user_id) AS INTEGER) AS rank,
       t.user_id, raw_calls, summarized_calls, total_calls,
       u.id IS NOT NULL AS known_user, u.last_login
FROM top t LEFT JOIN (SELECT id, max(last_login) AS last_login FROM users GROUP BY id) u ON u.id = t.user_id
"""
