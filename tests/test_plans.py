"""Physical plans of the trip-side jobs: hash join on the cell id, no Python,
no Cartesian product, pruned scans."""

from geozone import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indexed_join_plan(spark, sf001):
    plan = _plan(jobs.pickup_zone_join(spark, sf001))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_report_scan_is_pruned(spark, sf001):
    plan = _plan(jobs.od_matrix(spark, sf001))
    scans = [line for line in plan.splitlines() if "taxi_trips.parquet" in line]
    assert scans
    for line in scans:
        assert "fare_amount" not in line and "medallion" not in line


def test_one_ended_reports_join_trips_once(spark, sf001):
    for report in (jobs.pickups_per_zone, jobs.zone_fare_stats, jobs.dropoffs_per_zone):
        plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("_matches AS") + plan.count(" AS pickup_matches") + plan.count(" AS dropoff_matches") <= 1
