"""Each job agrees row for row with its reference SQL run in DuckDB on the same tables."""

import os

import pytest

from meterline.plans import jobs
from meterline.plans.reference_sql import ORACLE_SQL
from tests.oracle import compare

# Jobs compared directly; the month-by-month loads are compared in test_loads and test_untabled.
JOBS = {
    "yellow_silver_history": jobs.yellow_silver_history,
    "green_silver_history": jobs.green_silver_history,
    "daily_distribution_history": jobs.daily_distribution_history,
    "hourly_distribution_history": jobs.hourly_distribution_history,
    "monthly_revenue_history": jobs.monthly_revenue_history,
    "geo_distribution_history": jobs.geo_distribution_history,
    "revenue_flow_history": jobs.revenue_flow_history,
    "daily_distribution_mart": jobs.daily_distribution_mart,
    "hourly_distribution_mart": jobs.hourly_distribution_mart,
    "monthly_revenue_mart": jobs.monthly_revenue_mart,
    "geo_distribution_mart": jobs.geo_distribution_mart,
    "revenue_flow_mart": jobs.revenue_flow_mart,
    "monthly_revenue_full_refresh": jobs.monthly_revenue_full_refresh,
    "geo_distribution_full_refresh": jobs.geo_distribution_full_refresh,
    "revenue_flow_full_refresh": jobs.revenue_flow_full_refresh,
    "fee_totals": jobs.fee_totals,
    "service_revenue": jobs.service_revenue,
    "daily_data": jobs.daily_data,
    "hourly_data": jobs.hourly_data,
    "typical_day": jobs.typical_day,
    "latest_kpis": jobs.latest_kpis,
    "headline_kpis": jobs.headline_kpis,
    "geo_data": jobs.geo_data,
    "revenue_sources_data": jobs.revenue_sources_data,
    "year_options": jobs.year_options,
    "month_options": jobs.month_options,
    "filtered_revenue": jobs.filtered_revenue,
    "yellow_trips_by_zone": jobs.yellow_trips_by_zone,
    "green_trips_by_zone": jobs.green_trips_by_zone,
    "all_time_zone_totals": jobs.all_time_zone_totals,
    "mart_count_consistency": jobs.mart_count_consistency,
    "revenue_flow_balance": jobs.revenue_flow_balance,
    "unknown_zone_trips": jobs.unknown_zone_trips,
    "imputation_summary": jobs.imputation_summary,
    "silver_quality_checks": jobs.silver_quality_checks,
    "quality_check_failures": jobs.quality_check_failures,
    "scan_trip_month": jobs.scan_trip_month,
    "trip_surrogate_keys": jobs.trip_surrogate_keys,
    "decode_trip_codes": jobs.decode_trip_codes,
    "clean_trip_amounts": jobs.clean_trip_amounts,
    "route_median_distance": jobs.route_median_distance_job,
    "global_trip_medians": jobs.global_trip_medians,
    "duplicate_trip_keys": jobs.duplicate_trip_keys,
    "dropped_raw_rows": jobs.dropped_raw_rows,
    "late_trip_reconciliation": jobs.late_trip_reconciliation,
    "refund_rows_summary": jobs.refund_rows_summary,
    "cross_file_resends": jobs.cross_file_resends,
    "zone_lookup_load": jobs.zone_lookup_load,
    "export_report_datasets": jobs.export_report_datasets,
}


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.exists(os.path.join(candidate, "yellow_tripdata.parquet")):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, name):
    for table_dir in _dirs(data_dir):
        problems = compare(JOBS[name](spark, table_dir), table_dir, ORACLE_SQL[name])
        assert not problems, f"{name} at {table_dir}: {problems}"


def test_ordered_reports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    days = [r["pickup_day"] for r in jobs.daily_data(spark, root).collect()]
    assert days == sorted(days)
    months = [r[0] for r in jobs.month_options(spark, root).collect()]
    assert months[0] == "All" and months[1:] == sorted(months[1:], reverse=True)
    kpis = [(r["revenue_year"], r["revenue_month"]) for r in jobs.latest_kpis(spark, root).collect()]
    assert kpis == sorted(kpis, reverse=True)
    top = [(r["total_trips"], int(r["LocationID"])) for r in jobs.yellow_trips_by_zone(spark, root).collect()]
    assert top == sorted(top, key=lambda t: (-t[0], t[1])) and len(top) <= 20
    hourly = [(r["service_type"], r["grouping_level"], r["pickup_hour"]) for r in jobs.hourly_data(spark, root).collect()]
    assert hourly == sorted(hourly)
    typical = [(r["service_type"], r["pickup_hour"]) for r in jobs.typical_day(spark, root).collect()]
    assert typical == sorted(typical) and len(typical) == len(set(typical))
    years = [r[0] for r in jobs.year_options(spark, root).collect()]
    assert years[0] == "All" and years[1:] == sorted(years[1:], reverse=True)
