"""The URL download queue: screening, pairing with HTTP results, stamping.

A task is queued while its ``started_at`` holds the sentinel
1970-01-01 00:00:01 UTC.  HTTP results arrive as a table of responses
(fetching is outside Spark); repeated rows of one task are copies.  Only
response metadata is shuffled to decide outcomes; the bodies of accepted
tasks are fetched back by a semi-join on their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashcatalog.functions.digests import n_bytes

DEFAULT_NOW = 1782907200
SELF_TOKEN = "selfhost"
MAX_BYTES = 40_000_000
SENTINEL_EPOCH = 1


def sentinel() -> Column:
    """The queued marker, 1970-01-01 00:00:01 UTC."""
    return F.timestamp_seconds(F.lit(SENTINEL_EPOCH))


def queued(tasks: DataFrame) -> DataFrame:
    return tasks.filter(F.col("started_at") == sentinel())


def pending_url_tasks(tasks: DataFrame) -> DataFrame:
    return queued(tasks).select("id", "url", "created_at", "fetchall")


def skip_self_urls(tasks: DataFrame, self_token: str = SELF_TOKEN) -> DataFrame:
    """Queued tasks whose URL contains the service's own name, case-sensitive."""
    return queued(tasks).filter(F.col("url").contains(self_token)).select("id", "url")


def response_facts(responses: DataFrame) -> DataFrame:
    """One row per task id: status, error and body length, without the body."""
    return responses.groupBy("task_id").agg(
        F.max("status").alias("status"),
        F.max("error").alias("error"),
        F.max(n_bytes(F.col("content"))).alias("n_bytes"),
    )


def attach_responses(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    facts = response_facts(responses).withColumn("has_response", F.lit(True))
    return (
        queued(tasks)
        .select(F.col("id").alias("task_id"), "url")
        .join(facts, "task_id", "left")
        .select(
            "task_id",
            "url",
            F.coalesce("has_response", F.lit(False)).alias("has_response"),
            "status",
            "error",
            "n_bytes",
        )
    )


def verdict(max_bytes: int) -> Column:
    return (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), F.lit("error"))
        .when(F.col("status") >= 400, F.lit("http"))
        .when(F.col("n_bytes") > F.lit(max_bytes), F.lit("large"))
        .otherwise(F.lit("accept"))
    )


def gate_responses(responses: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Judge each distinct response: error, http, large or accept."""
    return response_facts(responses).select("task_id", "status", verdict(max_bytes).alias("verdict"), "n_bytes")


def task_outcomes(
    tasks: DataFrame,
    responses: DataFrame,
    now: int = DEFAULT_NOW,
    self_token: str = SELF_TOKEN,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Outcome and new stamps of every queued task, plus its URL."""
    url = F.col("url")
    facts = response_facts(responses).withColumn("has_response", F.lit(True))
    joined = queued(tasks).select(F.col("id").alias("task_id"), "url").join(facts, "task_id", "left")
    outcome = (
        F.when(F.coalesce(url.contains(self_token), F.lit(False)), F.lit("self"))
        .when(url.isNull(), F.lit("error"))
        .when(F.col("has_response").isNull(), F.lit("queued"))
        .when(F.col("error").isNotNull() | F.col("status").isNull(), F.lit("error"))
        .when(F.col("status") >= 400, F.lit("http"))
        .when(F.col("n_bytes") > F.lit(max_bytes), F.lit("large"))
        .when(F.coalesce(F.col("n_bytes"), F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    stamped = joined.withColumn("outcome", outcome)
    now_ts = F.timestamp_seconds(F.lit(now))
    stamp = F.when(F.col("outcome") == "queued", sentinel()).otherwise(now_ts)
    return stamped.select(
        "task_id",
        "url",
        "outcome",
        stamp.alias("started_at"),
        stamp.alias("finished_at"),
        F.when(F.col("outcome") == "ok", F.col("n_bytes")).alias("n_bytes"),
    )


def process_url_tasks(
    tasks: DataFrame,
    responses: DataFrame,
    now: int = DEFAULT_NOW,
    self_token: str = SELF_TOKEN,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    return task_outcomes(tasks, responses, now, self_token, max_bytes).select(
        "task_id", "outcome", "started_at", "finished_at", "n_bytes"
    )


def stamp_tasks(tasks: DataFrame, outcomes: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """The next task table: processed tasks get both stamps = now; others unchanged."""
    done = outcomes.filter(F.col("outcome") != "queued").select(F.col("task_id").alias("id"), F.lit(True).alias("_done"))
    now_ts = F.timestamp_seconds(F.lit(now))
    joined = tasks.join(done, "id", "left")
    processed = F.coalesce(F.col("_done"), F.lit(False))
    return joined.select(
        "id",
        "url",
        "created_at",
        F.when(processed, now_ts).otherwise(F.col("started_at")).alias("started_at"),
        F.when(processed, now_ts).otherwise(F.col("finished_at")).alias("finished_at"),
        "fetchall",
    )


def accepted_submissions(outcomes: DataFrame, responses: DataFrame, now: int = DEFAULT_NOW) -> DataFrame:
    """One submission per ``ok`` task: its body, URL and ``now``, keyed by task id."""
    ok = outcomes.filter(F.col("outcome") == "ok").select("task_id", "url")
    bodies = responses.select("task_id", "content").join(ok.select("task_id"), "task_id", "left_semi").dropDuplicates(["task_id"])
    return bodies.join(ok, "task_id").select(
        F.col("task_id").alias("submission_id"),
        "content",
        F.col("url").alias("source_url"),
        F.lit(now).cast("long").alias("submitted_at"),
    )


# DuckDB statements of the same results over tables registered as views
# under their names, at the default parameters; used as test oracles.
_SENTINEL_SQL = "TIMESTAMPTZ '1970-01-01 00:00:01+00'"
_NOW_SQL = "make_timestamptz(CAST(1782907200 AS BIGINT) * 1000000)"
_FACTS_SQL = """
SELECT task_id, max(status) AS status, max(error) AS error, CAST(max(octet_length(content)) AS BIGINT) AS n_bytes
FROM responses GROUP BY task_id
"""

PENDING_URL_TASKS_SQL = f"SELECT id, url, created_at, fetchall FROM url_tasks WHERE started_at = {_SENTINEL_SQL}"

SKIP_SELF_URLS_SQL = f"""
SELECT id, url FROM url_tasks WHERE started_at = {_SENTINEL_SQL} AND coalesce(contains(url, 'selfhost'), false)
"""

GATE_RESPONSES_SQL = f"""
SELECT task_id, status,
       CASE WHEN error IS NOT NULL OR status IS NULL THEN 'error'
            WHEN status >= 400 THEN 'http'
            WHEN n_bytes > 40000000 THEN 'large'
            ELSE 'accept' END AS verdict,
       n_bytes
FROM ({_FACTS_SQL})
"""

ATTACH_RESPONSES_SQL = f"""
SELECT t.id AS task_id, t.url, f.task_id IS NOT NULL AS has_response, f.status, f.error, f.n_bytes
FROM url_tasks t LEFT JOIN ({_FACTS_SQL}) f ON f.task_id = t.id
WHERE t.started_at = {_SENTINEL_SQL}
"""

OUTCOMES_SQL = f"""
SELECT t.id AS task_id, CASE
    WHEN coalesce(contains(t.url, 'selfhost'), false) THEN 'self'
    WHEN t.url IS NULL THEN 'error'
    WHEN f.task_id IS NULL THEN 'queued'
    WHEN f.error IS NOT NULL OR f.status IS NULL THEN 'error'
    WHEN f.status >= 400 THEN 'http'
    WHEN f.n_bytes > 40000000 THEN 'large'
    WHEN coalesce(f.n_bytes, 0) = 0 THEN 'empty'
    ELSE 'ok' END AS outcome,
  f.n_bytes
FROM url_tasks t LEFT JOIN ({_FACTS_SQL}) f ON f.task_id = t.id
WHERE t.started_at = {_SENTINEL_SQL}
"""

PROCESS_URL_TASKS_SQL = f"""
SELECT task_id, outcome,
       CASE WHEN outcome = 'queued' THEN {_SENTINEL_SQL} ELSE {_NOW_SQL} END AS started_at,
       CASE WHEN outcome = 'queued' THEN {_SENTINEL_SQL} ELSE {_NOW_SQL} END AS finished_at,
       CASE WHEN outcome = 'ok' THEN n_bytes END AS n_bytes
FROM ({OUTCOMES_SQL})
"""

STAMP_TASKS_SQL = f"""
SELECT t.id, t.url, t.created_at,
       CASE WHEN o.outcome IS NOT NULL AND o.outcome <> 'queued' THEN {_NOW_SQL} ELSE t.started_at END AS started_at,
       CASE WHEN o.outcome IS NOT NULL AND o.outcome <> 'queued' THEN {_NOW_SQL} ELSE t.finished_at END AS finished_at,
       t.fetchall
FROM url_tasks t LEFT JOIN ({OUTCOMES_SQL}) o ON o.task_id = t.id
"""
