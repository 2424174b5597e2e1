"""Diagnostics that make the loads' choices visible: what each file holds, what
is dropped, repeated, refunded, resent or late, and how the marts relate.

Each function works on one service's raw rows (declared types) or on silver
and mart DataFrames, and ends in a grouped aggregate whose partial step runs
before the shuffle, so a hot zone, month or trip shrinks on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import (
    PAYMENT_TYPE_LABELS,
    PAYMENT_TYPE_OTHER,
    RATE_CODE_LABELS,
    RATE_CODE_OTHER,
    TRIP_TYPE_LABELS,
    TRIP_TYPE_OTHER,
    VENDOR_LABELS,
    VENDOR_OTHER,
    cents,
    decode,
    month_label,
    surrogate_key,
)
from meterline.model import ALL_REVENUE, ServiceSpec, in_month
from meterline.operators.cleaning import BATCH_KEY, admitted_rows, batch_rows, first_per_batch


def _identity(spec: ServiceSpec) -> list[str]:
    """The five raw columns a trip's key hashes, in key order."""
    return ["VendorID", spec.pickup_col, spec.dropoff_col, "PULocationID", "DOLocationID"]


def _trip_id(spec: ServiceSpec):
    return surrogate_key(*_identity(spec))


# Grouping by the identity columns equals grouping by the trip key (its text is
# one-to-one with them, NULLs grouping together), ships fewer bytes than the
# hex hash and saves hashing every raw row: the key is computed on grouped rows.


def _admitted_flag(spec: ServiceSpec):
    fm = F.col(BATCH_KEY)
    return in_month(F.col(spec.pickup_col), fm) | in_month(F.col(spec.dropoff_col), fm)


def file_profile(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Per monthly file: rows, NULL vendors, NULL pickups, rows in the file's month, and whether the CBD fee is absent."""
    return raw.groupBy(BATCH_KEY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("VendorID").isNull()).alias("null_vendor_rows"),
        F.count_if(F.col(spec.pickup_col).isNull()).alias("null_pickup_rows"),
        F.count_if(_admitted_flag(spec)).alias("in_month_rows"),
        (F.count("cbd_congestion_fee") == 0).alias("cbd_fee_missing"),
    )


def trip_key_counts(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Raw rows per (``trip_id``, file month)."""
    counts = raw.groupBy(*_identity(spec), BATCH_KEY).agg(F.count(F.lit(1)).alias("raw_rows"))
    return counts.select(_trip_id(spec).alias("trip_id"), BATCH_KEY, "raw_rows")


def code_counts(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Raw rows per coded column and code, with the code's standard label."""
    coded = [("vendor", "VendorID"), ("rate_code", "RatecodeID"), ("payment_type", "payment_type")]
    if spec.has_trip_type:
        coded.append(("trip_type", "trip_type"))
    stacked = raw.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("code_column"), F.col(c).cast("long").alias("code")) for name, c in coded]))
    )
    counts = stacked.groupBy("code_column", "code").agg(F.count(F.lit(1)).alias("rows"))
    label = (
        F.when(F.col("code_column") == "vendor", decode("code", VENDOR_LABELS, VENDOR_OTHER))
        .when(F.col("code_column") == "rate_code", decode("code", RATE_CODE_LABELS, RATE_CODE_OTHER))
        .when(F.col("code_column") == "payment_type", decode("code", PAYMENT_TYPE_LABELS, PAYMENT_TYPE_OTHER))
        .otherwise(decode("code", TRIP_TYPE_LABELS, TRIP_TYPE_OTHER))
    )
    return counts.select("code_column", "code", label.alias("label"), "rows")


def amount_profile(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Per file month and money column: raw and absolute sums (exact to the cent), negatives and NULLs.

    All columns are aggregated in one pass and unpivoted afterwards, so the
    rows are never multiplied before the shuffle.
    """
    aggs = []
    for c in spec.money_columns:
        aggs += [
            F.sum(cents(c)).alias(f"{c}__raw"),
            F.sum(F.abs(cents(c))).alias(f"{c}__clean"),
            F.count_if(F.col(c) < 0).alias(f"{c}__neg"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    agg = raw.groupBy(BATCH_KEY).agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("amount_column"),
            (F.col(f"{c}__raw") / F.lit(100.0)).alias("raw_sum"),
            (F.col(f"{c}__clean") / F.lit(100.0)).alias("clean_sum"),
            F.col(f"{c}__neg").alias("negative_rows"),
            F.col(f"{c}__null").alias("null_rows"),
        )
        for c in spec.money_columns
    ]
    return agg.select(BATCH_KEY, F.inline(F.array(*rows)))


def duplicate_keys(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Trip ids occurring in two or more rows of one batch, with copies and distinct versions.

    Versions compare every raw column, NULLs equal (grouping semantics).
    """
    raw_cols = [f.name for f in spec.raw_schema.fields if f.name != BATCH_KEY]
    versions = admitted_rows(raw, spec).groupBy(BATCH_KEY, *raw_cols).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(F.col("total_amount") < 0).alias("_neg")
    )
    per_key = versions.groupBy(BATCH_KEY, *_identity(spec)).agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.coalesce(F.max("_neg"), F.lit(False)).alias("has_negative_total"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        BATCH_KEY, _trip_id(spec).alias("trip_id"), "copies", "distinct_versions", "has_negative_total"
    )


def dropped_rows(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Raw rows a monthly load leaves out, per file month and reason.

    'null_vendor', then 'outside_month' (NULL times count as outside), then
    'duplicate': rows beyond one per ``trip_id`` within the batch.
    """
    reason = F.when(F.col("VendorID").isNull(), F.lit("null_vendor")).when(~_admitted_flag(spec), F.lit("outside_month"))
    early = raw.where(reason.isNotNull()).groupBy(BATCH_KEY, reason.alias("reason")).agg(F.count(F.lit(1)).alias("dropped_rows"))
    per_key = admitted_rows(raw, spec).groupBy(BATCH_KEY, *_identity(spec)).agg(F.count(F.lit(1)).alias("_n"))
    dups = (
        per_key.where(F.col("_n") > 1)
        .groupBy(BATCH_KEY)
        .agg(F.sum(F.col("_n") - 1).alias("dropped_rows"))
        .select(BATCH_KEY, F.lit("duplicate").alias("reason"), "dropped_rows")
    )
    return early.unionByName(dups).where(F.col("dropped_rows") > 0)


def late_trips(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Trips a batch delivers for another pickup month (NULL pickups as their own month), with revenue.

    A trip's pickup is part of its key, so all its rows are late or none is, and only late ones
    are searched for repeats.
    """
    late = first_per_batch(raw.where(~month_label(spec.pickup_col).eqNullSafe(F.col(BATCH_KEY))), spec)
    late = late.withColumn("pickup_month", month_label("pickup_datetime"))
    return late.groupBy(BATCH_KEY, "pickup_month").agg(
        F.count(F.lit(1)).alias("late_trips"),
        (F.sum(cents("total_amount")) / F.lit(100.0)).alias("late_revenue"),
    )


def refund_rows(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Negative-total rows per file month, split into reversals of a charged trip and lone refunds.

    A reversal's trip identity (NULLs equal) also has a positive-total row in
    the same file. Grouping by the five identity columns first keeps the work
    a pair of partial aggregates, with no self-join.
    """
    ident = [F.col("VendorID"), F.col(spec.pickup_col), F.col(spec.dropoff_col), F.col("PULocationID"), F.col("DOLocationID")]
    per_trip = raw.groupBy(BATCH_KEY, *ident).agg(
        F.count_if(F.col("total_amount") < 0).alias("_neg"),
        F.max(F.col("total_amount") > 0).alias("_pos"),
        F.sum(F.when(F.col("total_amount") < 0, cents("total_amount"))).alias("_neg_cents"),
    ).where(F.col("_neg") > 0)
    agg = per_trip.groupBy(BATCH_KEY).agg(
        F.sum("_neg").alias("negative_rows"),
        F.sum(F.when(F.coalesce(F.col("_pos"), F.lit(False)), F.col("_neg")).otherwise(F.lit(0))).alias("reversal_rows"),
        F.sum("_neg_cents").alias("_neg_cents"),
    )
    return agg.select(
        BATCH_KEY,
        "negative_rows",
        "reversal_rows",
        (F.col("negative_rows") - F.col("reversal_rows")).alias("lone_refund_rows"),
        (F.col("_neg_cents") / F.lit(100.0)).alias("negative_total"),
    )


def resent_trips(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Trip ids (vendor known) delivered in two or more file months.

    ``amounts_differ`` compares ``total_amount`` across all copies with NULLs
    equal; ``last_admitted`` tells whether the last file's load takes the trip.
    """
    ident = _identity(spec)
    rows = raw.where(F.col("VendorID").isNotNull()).select(
        *ident, BATCH_KEY, "total_amount", _admitted_flag(spec).alias("_admitted")
    )
    per_file = rows.groupBy(*ident, BATCH_KEY).agg(
        F.min("total_amount").alias("_min"),
        F.max("total_amount").alias("_max"),
        F.count_if(F.col("total_amount").isNull()).alias("_nulls"),
        F.count("total_amount").alias("_values"),
        F.max("_admitted").alias("_admitted"),
    )
    per_trip = per_file.groupBy(*ident).agg(
        F.min(BATCH_KEY).alias("first_file"),
        F.max(BATCH_KEY).alias("last_file"),
        F.count(F.lit(1)).alias("files"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.sum("_nulls").alias("_nulls"),
        F.sum("_values").alias("_values"),
        F.max_by("_admitted", BATCH_KEY).alias("last_admitted"),
    )
    differ = (F.col("_min") != F.col("_max")) | ((F.col("_nulls") > 0) & (F.col("_values") > 0))
    return per_trip.where(F.col("files") >= 2).select(
        _trip_id(spec).alias("trip_id"), "first_file", "last_file", "files", F.coalesce(differ, F.lit(False)).alias("amounts_differ"), "last_admitted"
    )


def imputation_profile(silver: DataFrame) -> DataFrame:
    """Per pickup month: trips, imputed and missing passengers, imputed and zero-defaulted distances, out-of-range rows."""
    pc, ipc = F.col("passenger_count"), F.col("imputed_passenger_count")
    dist, idist = F.col("trip_distance"), F.col("imputed_trip_distance")
    pax_zero = pc.isNull() | (pc == 0)
    dist_zero = dist.isNull() | (dist == 0)
    out_of_range = F.coalesce(~ipc.between(1, 10), F.lit(False)) | F.coalesce(idist < F.lit(0.01), F.lit(False))
    return (
        silver.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(pax_zero & ipc.isNotNull()).alias("passengers_imputed"),
            F.count_if(ipc.isNull()).alias("passengers_missing"),
            F.count_if(dist_zero).alias("distance_imputed"),
            F.count_if(dist_zero & (idist == 0)).alias("distance_default_zero"),
            F.count_if(out_of_range).alias("out_of_range"),
        )
    )


def unknown_zone_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Tagged trips whose pickup zone is NULL or missing from the zone table, per pickup month and id."""
    known = zones.select(F.col("location_id").alias("pickup_location_id"))
    unknown = trips.where(F.col("pickup_datetime").isNotNull()).join(known, "pickup_location_id", "left_anti")
    return unknown.groupBy(
        "service_type",
        F.year("pickup_datetime").alias("pickup_year"),
        F.month("pickup_datetime").alias("pickup_month"),
        "pickup_location_id",
    ).agg(F.count(F.lit(1)).alias("total_trips"))


def mart_counts(daily: DataFrame, hourly: DataFrame, geo: DataFrame, monthly: DataFrame) -> DataFrame:
    """Trip counts of the four counting marts side by side, per service and month."""
    keys = ["service_type", "year", "month"]
    d = daily.groupBy(
        "service_type", F.year("pickup_day").alias("year"), F.month("pickup_day").alias("month")
    ).agg(F.sum("total_trips").alias("daily_trips"))
    h = hourly.groupBy(
        "service_type", F.col("pickup_year").cast("int").alias("year"), F.col("pickup_month").cast("int").alias("month")
    ).agg(F.sum("total_trips").alias("hourly_trips"))
    g = geo.groupBy("service_type", F.col("revenue_year").alias("year"), F.col("revenue_month").alias("month")).agg(
        F.sum("total_trips").alias("geo_trips")
    )
    m = monthly.select("service_type", F.col("revenue_year").alias("year"), F.col("revenue_month").alias("month"), F.col("total_trips").alias("paid_trips"))
    base = d.join(h, keys, "full")
    out = base.join(g, keys, "left").join(m, keys, "left")
    return out.select(
        *keys,
        "daily_trips",
        "hourly_trips",
        "geo_trips",
        "paid_trips",
        F.coalesce(F.col("daily_trips") == F.col("hourly_trips"), F.lit(False)).alias("counts_agree"),
    )


def flow_balance(flow: DataFrame) -> DataFrame:
    """Per month: outflow to services, inflow from fee components and their gap (NULL edges as 0)."""
    rev = F.coalesce(cents("revenue"), F.lit(0))
    agg = flow.groupBy("revenue_year", "revenue_month").agg(
        (F.sum(F.when(F.col("source") == ALL_REVENUE, rev).otherwise(F.lit(0))) / F.lit(100.0)).alias("outflow"),
        (F.sum(F.when(F.col("target") == ALL_REVENUE, rev).otherwise(F.lit(0))) / F.lit(100.0)).alias("inflow"),
    )
    return agg.select("revenue_year", "revenue_month", "outflow", "inflow", (F.col("outflow") - F.col("inflow")).alias("gap"))


__all__ = [
    "amount_profile",
    "batch_rows",
    "code_counts",
    "dropped_rows",
    "duplicate_keys",
    "file_profile",
    "flow_balance",
    "imputation_profile",
    "late_trips",
    "mart_counts",
    "refund_rows",
    "resent_trips",
    "trip_key_counts",
    "unknown_zone_pickups",
]
