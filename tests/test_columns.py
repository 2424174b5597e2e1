"""Scalar column functions: codes, NULLs, hour bands, rounding and the trip hash."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from meterline.functions import columns as C


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_surrogate_key_text_and_nulls(spark):
    rows = [(1, dt.datetime(2025, 11, 3, 8, 0, 0), None, 132), (None, dt.datetime(2025, 1, 1, 0, 0, 0, 500000), 7, None)]
    got = _one(spark, C.surrogate_key("v", "t", "n", "z"), rows, "v int, t timestamp_ntz, n int, z int")
    expected = [
        "1-2025-11-03 08:00:00-_dbt_utils_surrogate_key_null_-132",
        "_dbt_utils_surrogate_key_null_-2025-01-01 00:00:00.5-7-_dbt_utils_surrogate_key_null_",
    ]
    assert got == [hashlib.md5(e.encode()).hexdigest() for e in expected]


def test_decoders_cover_other_and_null(spark):
    data = [(c,) for c in [0, 1, 2, 3, 4, 5, 6, 7, 9, 99, None]]
    vendors = _one(spark, C.decode_vendor("c"), data, "c bigint")
    assert vendors[1] == "Creative Mobile Technologies, LLC" and vendors[7] == "Helix"
    assert vendors[0] == vendors[8] == vendors[10] == "Unknown Vendor"
    pay = _one(spark, C.decode_payment_type("c"), data, "c bigint")
    assert pay[0] == "Flex Fare trip" and pay[6] == "Voided trip" and pay[7] == pay[10] == "Other Payment Type"
    rate = _one(spark, C.decode_rate_code("c"), data, "c bigint")
    assert rate[2] == "JFK" and rate[9] == rate[10] == "Unknown Rate Code"
    trip = _one(spark, C.decode_trip_type("c"), data, "c bigint")
    assert trip[1] == "Street-hail" and trip[2] == "Dispatch" and trip[3] == trip[10] == "Other Trip Type"


def test_time_period_bands(spark):
    data = [(h,) for h in [*range(24), None]]
    got = _one(spark, C.time_period("h"), data, "h bigint")
    assert got[6] == got[9] == "Morning Rush" and got[5] == got[10] == "Off-Peak"
    assert got[16] == got[19] == "Evening Rush" and got[20] == "Off-Peak"
    assert got[22] == got[23] == got[0] == got[3] == "Late Night" and got[4] == "Off-Peak"
    assert got[24] == "Off-Peak"


def test_round2_scales_then_rounds_half_away_from_zero(spark):
    # 1.005 is stored as 1.00499..., so 100 * x stays below .5; 2.675 * 100 is exactly 267.5.
    got = _one(spark, C.round2("x"), [(1.005,), (2.675,), (0.125,), (-1.5,), (-0.125,), (None,)], "x double")
    assert got == [1.0, 2.68, 0.13, -1.5, -0.13, None]


def test_pickup_day_stays_zoneless(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, C.pickup_day("t"), [(dt.datetime(2025, 3, 9, 2, 30),)], "t timestamp_ntz")
        assert got == [dt.datetime(2025, 3, 9)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_id_and_id_text(spark):
    got = _one(spark, C.month_id("y", "m"), [(2025, 3), (2024, 12), (None, 1)], "y bigint, m bigint")
    assert got == ["2025-03", "2024-12", None]
    assert _one(spark, C.id_text("x"), [(7.0,), (265.0,)], "x double") == ["7", "265"]


def test_impute_only_zero_and_null(spark):
    data = [(0, 2.5), (None, 2.5), (-3, 2.5), (4, 2.5), (0, None)]
    got = _one(spark, C.impute_passengers("p", F.col("m")), data, "p int, m double")
    assert got == [2.5, 2.5, -3.0, 4.0, None]


def test_month_label_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        data = [(dt.datetime(2025, 3, 9, 2, 30),), (dt.datetime(2025, 11, 30, 23, 59, 59),), (None,)]
        assert _one(spark, C.month_label("t"), data, "t timestamp_ntz") == ["2025-03", "2025-11", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
