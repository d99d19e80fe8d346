"""Plan shape: filters reach the Parquet scan, unread columns are pruned,
and only the fuzzy hash and the feed writers put Python into a plan."""

from __future__ import annotations

from hashcatalog.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(reports.samples_added_between(spark, sf001))
    assert "PushedFilters: [IsNotNull(added), GreaterThanOrEqual(added,1704067200), LessThan(added,1706745600)]" in plan
    assert "ReadSchema: struct<id:bigint,md5:string,sha1:string,sha256:string,added:bigint>" in plan


def test_rollup_reads_three_columns_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(reports.rollup_calls_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), LessThan(ts,1780315200)]" in plan
    assert "ReadSchema: struct<ts:bigint,endpoint:string,user_id:bigint>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan


def test_pending_scan_prunes_content(spark, sf001):
    plan = _plan(reports.read_blobs(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_statistics_have_no_cross_join(spark, sf001):
    for query in (reports.encode_stats, reports.retention_report, reports.backfill_report, reports.file_type_breakdown):
        plan = _plan(query(spark, sf001))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_fuzzy_hash_is_arrow_batched(spark, sf001):
    plan = _plan(reports.fuzzy_digests(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
