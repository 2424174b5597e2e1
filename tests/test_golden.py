"""Hand-derived results for the golden rows: silver, checks and the five marts."""

import datetime as dt
from decimal import Decimal

import pytest

from meterline.model import GREEN, YELLOW, Period
from meterline.operators import marts
from meterline.operators.cleaning import silver_batch
from meterline.operators.marts import Scope
from meterline.sources.trips import project_zones
from tests import golden

P = Period(2025, 11)


@pytest.fixture(scope="module")
def silver(spark):
    y = silver_batch(golden.yellow_raw(spark), YELLOW, P)
    g = silver_batch(golden.green_raw(spark), GREEN, P)
    return y, g


@pytest.fixture(scope="module")
def trips(silver):
    return marts.union_services(*silver)


def _by_pickup(rows):
    return {(r["pickup_datetime"], r["pickup_location_id"]): r for r in rows}


def test_silver_rows_and_imputation(silver):
    y, g = silver
    yrows = y.collect()
    assert len(yrows) == 6
    assert len({r["trip_id"] for r in yrows}) == 6
    by = _by_pickup(yrows)
    y4 = by[(dt.datetime(2025, 11, 3, 17), 31)]
    assert (y4["imputed_passenger_count"], y4["imputed_trip_distance"]) == (2.0, Decimal("10.000"))
    y5 = by[(dt.datetime(2025, 11, 4, 23), 33)]
    assert (y5["imputed_passenger_count"], y5["imputed_trip_distance"]) == (2.0, Decimal("8.000"))
    y9 = by[(dt.datetime(2025, 11, 5, 12), 999)]
    assert (y9["imputed_passenger_count"], y9["imputed_trip_distance"]) == (11.0, Decimal("-1.000"))
    assert y9["fare_amount"] == 20.0 and y9["total_amount"] == 22.0
    assert y9["vendor"] == "Helix"
    y6 = by[(dt.datetime(2025, 10, 31, 23, 50), 32)]
    assert y6["vendor"] == "Unknown Vendor"
    (g1,) = g.collect()
    assert (g1["imputed_passenger_count"], g1["imputed_trip_distance"]) == (1.0, Decimal("0.000"))
    assert g1["trip_type"] == "Street-hail"
    assert y.columns == list(YELLOW.silver_columns)
    assert g.columns == list(GREEN.silver_columns)


def test_reversal_collapses_into_one_positive_trip(silver):
    y, _ = silver
    rows = [r for r in y.collect() if r["pickup_datetime"] == dt.datetime(2025, 11, 3, 8)]
    assert len(rows) == 1 and rows[0]["total_amount"] == 50.0


def test_daily_mart(trips):
    inc = {(r[0], r[1].day): r[2] for r in marts.daily_distribution(trips, Scope.incremental(P)).collect()}
    assert inc == {("Yellow", 3): 3, ("Yellow", 4): 1, ("Yellow", 5): 1, ("Green", 3): 1}
    full = {(r[0], r[1].month, r[1].day): r[2] for r in marts.daily_distribution(trips, Scope.full(P)).collect()}
    assert full[("Yellow", 10, 31)] == 1 and len(full) == 5


def test_monthly_revenue_mart(trips):
    inc = {r["service_type"]: tuple(r)[1:] for r in marts.monthly_revenue(trips, Scope.incremental(P)).collect()}
    assert inc == {"Yellow": (2025, 11, 4, 140.0, 14.0, 162.0, 10.0), "Green": (2025, 11, 1, 8.0, 1.0, 11.0, 12.5)}
    full = {r["service_type"]: tuple(r)[1:] for r in marts.monthly_revenue(trips, Scope.full(P)).collect()}
    assert full["Yellow"] == (2025, 11, 5, 150.0, 16.0, 176.0, 10.67)


def test_geo_mart(spark, trips):
    zones = project_zones(golden.zones(spark))
    inc = {(r["service_type"], r["location_id"]): r["total_trips"] for r in marts.geo_distribution(trips, zones, Scope.incremental(P)).collect()}
    assert inc == {("Yellow", 31): 3, ("Yellow", 33): 1, ("Green", 35): 1}
    full = marts.geo_distribution(trips, zones, Scope.full(P)).collect()
    stamped = {(r["service_type"], r["location_id"], r["revenue_year"], r["revenue_month"]): r["total_trips"] for r in full}
    assert stamped[("Yellow", 32, 2025, 11)] == 1


def test_revenue_flow_mart(trips):
    inc = {(r["source"], r["target"]): r["revenue"] for r in marts.revenue_flow(trips, Scope.incremental(P)).collect()}
    assert len(inc) == 10
    assert inc[("All Revenue", "Yellow")] == 164.0 and inc[("All Revenue", "Green")] == 11.0
    assert inc[("Fare Amount", "All Revenue")] == 148.0
    assert inc[("Extra", "All Revenue")] == 12.0
    assert inc[("Tip Amount", "All Revenue")] == 15.0
    assert inc[("CBD Congestion Fee", "All Revenue")] is None
    assert inc[("MTA Tax", "All Revenue")] == 0.0
    full = {(r["source"], r["target"]): r["revenue"] for r in marts.revenue_flow(trips, Scope.full(P)).collect()}
    assert (full[("All Revenue", "Yellow")], full[("Fare Amount", "All Revenue")]) == (178.0, 158.0)
    assert (full[("Extra", "All Revenue")], full[("Tip Amount", "All Revenue")]) == (14.0, 17.0)


def test_hourly_mart(trips):
    rows = marts.hourly_distribution(trips, Scope.incremental(P)).collect()
    got = {
        (r["service_type"], r["pickup_hour"]): (
            r["total_trips"], r["total_passengers"], r["avg_fare"], r["total_revenue"], r["avg_tip"],
            r["avg_distance_miles"], r["time_period"], r["pct_of_monthly_service_volume"],
        )
        for r in rows
    }
    assert got == {
        ("Green", 6): (1, 1, 11.0, 11.0, 1.0, 0.0, "Morning Rush", 100.0),
        ("Yellow", 8): (2, 3, 51.0, 102.0, 4.0, 8.0, "Morning Rush", 40.0),
        ("Yellow", 12): (1, 11, 22.0, 22.0, 0.0, -1.0, "Off-Peak", 20.0),
        ("Yellow", 17): (1, 0, 38.0, 38.0, 6.0, 0.0, "Evening Rush", 20.0),
        ("Yellow", 23): (1, None, 2.0, 2.0, 0.0, None, "Late Night", 20.0),
    }
    full = {(r["service_type"], r["pickup_month"], r["pickup_hour"]): r["pct_of_monthly_service_volume"] for r in marts.hourly_distribution(trips, Scope.full(P)).collect()}
    assert full[("Yellow", 10, 23)] == 100.0


def test_medians_taken_before_dedup(spark):
    """Repeats count in the medians: deduplicating first would give 2.5, 8 and 6."""
    from meterline.operators.cleaning import batch_rows
    from meterline.operators.medians import global_medians, route_median_distance

    std = batch_rows(golden.yellow_raw(spark), YELLOW)
    (g,) = global_medians(std, ["file_month"]).collect()
    assert (g["median_passengers"], g["median_distance"]) == (2.0, Decimal("8.000"))
    routes = {(r[1], r[2]): r[3] for r in route_median_distance(std, ["file_month"]).collect()}
    assert routes[(31, 32)] == Decimal("10.000")
