"""Physical plans: filters reach the scan, small sides are broadcast, no Python runs per row."""

import os
import re

from meterline.model import YELLOW, Period
from meterline.operators import cleaning, diagnostics, marts
from meterline.operators.cleaning import silver_batch, silver_history
from meterline.operators.marts import Scope
from meterline.plans import jobs
from meterline.plans.data import TripData
from tests import golden


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_monthly_scan_pushes_filters_and_prunes_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(silver_batch(TripData(spark, root).raw(YELLOW), YELLOW, Period(2025, 11)))
    assert "PushedFilters: [IsNotNull(file_month), IsNotNull(VendorID), EqualTo(file_month,2025-11)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "store_and_fwd_flag" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WholeStageCodegen" in plan or "* " in plan
    # One shuffle of whole trips, cut down on the map side by a partial group limit.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_history_moves_whole_trips_once_and_without_their_ids(spark):
    plan = _plan(silver_history(golden.yellow_raw(spark), YELLOW))
    moved = [node for node in plan.split("\n\n") if ") Exchange" in node and "total_amount" in node]
    assert len(moved) == 1 and "rangepartitioning(pickup_datetime" in moved[0] and "trip_id" not in moved[0]


def test_more_trips_are_split_among_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_TRIPS", 2)
    plan = _plan(silver_history(golden.yellow_raw(spark, golden.YELLOW_ROWS * 100), YELLOW))  # 700 rows are admitted
    assert re.search(r"rangepartitioning\(pickup_datetime.*, 350\)", plan)


def test_only_late_trips_are_searched_for_repeats(spark):
    plan = _plan(diagnostics.late_trips(golden.yellow_raw(spark), YELLOW))
    assert plan.index("<=>") < re.search(r"\(\d+\) WindowGroupLimit", plan).start()


def test_period_marts_push_the_pickup_range(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(marts.monthly_revenue(TripData(spark, root).trips(), Scope.incremental(jobs.RUN_PERIOD)))
    assert "GreaterThanOrEqual(pickup_datetime,2025-11-01T00:00)" in plan
    assert "LessThan(pickup_datetime,2025-12-01T00:00)" in plan
    assert "GreaterThan(fare_amount,0.0)" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in plan


def test_repartitioned_input_gives_the_same_silver(spark, data_dir):
    from meterline.operators.cleaning import silver_history
    from tests.oracle import normalized

    root = os.path.join(data_dir, "sf0.001")
    raw = TripData(spark, root).raw(YELLOW)
    a = silver_history(raw, YELLOW).collect()
    b = silver_history(raw.repartition(13, "PULocationID"), YELLOW).collect()
    assert normalized(a) == normalized(b)
    ids = [r["trip_id"] for r in a]
    assert len(ids) == len(set(ids))


def test_daily_and_hourly_counts_agree(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.mart_count_consistency(spark, root).collect()
    assert rows and all(r["counts_agree"] for r in rows)
    assert all(r["geo_trips"] is None or r["geo_trips"] <= r["daily_trips"] for r in rows)
    assert all(r["paid_trips"] is None or r["paid_trips"] <= r["daily_trips"] for r in rows)
    assert all(len(g) == 10 for g in _flow_groups(jobs.revenue_flow_history(spark, root).collect()))


def _flow_groups(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r["revenue_year"], r["revenue_month"]), []).append(r)
    return groups.values()


def test_approximate_medians_stay_within_rank_error(spark, data_dir):
    from pyspark.sql import functions as F

    from meterline.operators.cleaning import batch_rows
    from meterline.operators.medians import approx_route_median_distance

    root = os.path.join(data_dir, "sf0.001")
    std = batch_rows(TripData(spark, root).raw(YELLOW), YELLOW)
    approx = {(r[0], r[1], r[2]): (r[3], r[4]) for r in approx_route_median_distance(std, ["file_month"]).collect()}
    values = {}
    for r in std.where(F.col("trip_distance") > 0).where("pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL").collect():
        values.setdefault((r["file_month"], r["pickup_location_id"], r["dropoff_location_id"]), []).append(float(r["trip_distance"]))
    assert set(values) == set(approx)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        median, count = approx[key]
        assert count == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == median]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
