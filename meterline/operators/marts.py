"""The five marts built from silver trips of both services.

Each mart takes tagged trips (``union_services``) and a ``Scope``:

* ``Scope.incremental(P)`` keeps trips picked up in month P and stamps P;
* ``Scope.full(P)`` keeps every trip and stamps P on all of them;
* ``Scope.history()`` drops NULL pickups and groups by each trip's own pickup
  year and month, which is what the marts hold once every month has been
  loaded and refreshed.

Money is summed as whole cents (exact, order-independent) and turned into a
double once, so repeated runs and the rounded figures never flip a cent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import (
    cents,
    date_parts,
    exact_distance_avg,
    exact_money_avg,
    exact_money_sum,
    pickup_day,
    round2,
    time_period,
)
from meterline.model import ALL_REVENUE, FLOW_COMPONENTS, SERVICES, Period

# Columns every mart may read from a silver trip, shared by both services.
TRIP_COLUMNS = (
    "pickup_datetime",
    "payment_type",
    "dropoff_location_id",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    *[c for _, c in FLOW_COMPONENTS],
    "total_amount",
)


@dataclass(frozen=True)
class Scope:
    """Which trips a mart build reads and how it labels their period."""

    mode: str  # 'incremental', 'full' or 'history'
    period: Period | None = None

    @classmethod
    def incremental(cls, period: Period) -> Scope:
        return cls("incremental", period)

    @classmethod
    def full(cls, period: Period) -> Scope:
        return cls("full", period)

    @classmethod
    def history(cls) -> Scope:
        return cls("history", None)

    @property
    def grouped_by_period(self) -> bool:
        return self.mode == "history"


def tag_service(silver: DataFrame, label: str) -> DataFrame:
    """Silver trips of one service with the mart columns and ``service_type``."""
    return silver.select(F.lit(label).alias("service_type"), *TRIP_COLUMNS)


def union_services(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both services' trips stacked (``union all``) on the shared mart columns."""
    return tag_service(yellow, "Yellow").unionByName(tag_service(green, "Green"))


def scope_trips(trips: DataFrame, scope: Scope) -> DataFrame:
    """Apply the scope's trip filter (pushed down to the silver scan)."""
    if scope.mode == "incremental":
        return trips.where(scope.period.contains(F.col("pickup_datetime")))
    if scope.mode == "history":
        return trips.where(F.col("pickup_datetime").isNotNull())
    return trips


def period_columns(scope: Scope, year: str = "revenue_year", month: str = "revenue_month") -> list[Column]:
    """Year and month labels (int): the run period's, or the pickup's in history mode."""
    if scope.grouped_by_period:
        return [F.year("pickup_datetime").alias(year), F.month("pickup_datetime").alias(month)]
    return [F.lit(scope.period.year).alias(year), F.lit(scope.period.month).alias(month)]


def daily_distribution(trips: DataFrame, scope: Scope) -> DataFrame:
    """Trips per service and pickup day."""
    return (
        scope_trips(trips, scope)
        .groupBy("service_type", pickup_day("pickup_datetime").alias("pickup_day"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def hourly_distribution(trips: DataFrame, scope: Scope) -> DataFrame:
    """Hour-of-day profile per service and pickup month, with each hour's share of the month."""
    year, month, hour = date_parts("pickup_datetime")
    agg = (
        scope_trips(trips, scope)
        .groupBy("service_type", year.alias("pickup_year"), month.alias("pickup_month"), hour.alias("pickup_hour"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum(F.col("passenger_count").cast("long")).alias("total_passengers"),
            exact_money_avg("total_amount").alias("_avg_fare"),
            exact_money_sum("total_amount").alias("_total_revenue"),
            exact_money_avg("tip_amount").alias("_avg_tip"),
            exact_distance_avg("trip_distance").alias("_avg_distance"),
        )
    )
    return agg.select(
        "service_type",
        "pickup_year",
        "pickup_month",
        "pickup_hour",
        "total_trips",
        "total_passengers",
        round2("_avg_fare").alias("avg_fare"),
        round2("_total_revenue").alias("total_revenue"),
        round2("_avg_tip").alias("avg_tip"),
        round2("_avg_distance").alias("avg_distance_miles"),
        time_period("pickup_hour").alias("time_period"),
        share_of_month("total_trips").alias("pct_of_monthly_service_volume"),
    )


def share_of_month(trips: str) -> Column:
    """Percentage of the service's trips in that year and month, to 2 places (whole-partition frame)."""
    month_window = Window.partitionBy("service_type", "pickup_year", "pickup_month")
    return round2(F.lit(100.0) * F.col(trips) / F.sum(trips).over(month_window))


def paid_trips(trips: DataFrame) -> DataFrame:
    """Trips with a positive fare (fares are already absolute, so zero and NULL go)."""
    return trips.where(F.col("fare_amount") > 0)


def monthly_revenue(trips: DataFrame, scope: Scope) -> DataFrame:
    """Paid trips, fare, tip and revenue totals and tip rate per service and period."""
    agg = (
        paid_trips(scope_trips(trips, scope))
        .groupBy("service_type", *period_columns(scope))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum(cents("fare_amount")).alias("_fare_cents"),
            F.sum(cents("tip_amount")).alias("_tip_cents"),
            F.sum(cents("total_amount")).alias("_total_cents"),
        )
    )
    fare = F.col("_fare_cents") / F.lit(100.0)
    tip = F.col("_tip_cents") / F.lit(100.0)
    return agg.select(
        "service_type",
        F.col("revenue_year").cast("int").alias("revenue_year"),
        F.col("revenue_month").cast("int").alias("revenue_month"),
        "total_trips",
        round2(fare).alias("total_fare_amount"),
        round2(tip).alias("total_tip_amount"),
        round2(F.col("_total_cents") / F.lit(100.0)).alias("total_revenue"),
        round2(F.try_divide(F.lit(100.0) * tip, fare)).alias("avg_tip_percentage"),
    )


def pickup_zone_counts(trips: DataFrame, scope: Scope) -> DataFrame:
    """Trips per service, period and pickup zone id (aggregated before any join)."""
    return (
        scope_trips(trips, scope)
        .groupBy("service_type", *period_columns(scope), F.col("pickup_location_id").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def join_zones(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner join of zone counts to zone names: unknown ids and zones without trips drop out."""
    return counts.join(zones.select("location_id", "borough", "zone"), "location_id", "inner")


def geo_distribution(trips: DataFrame, zones: DataFrame, scope: Scope) -> DataFrame:
    """Pickups per named zone, service and period; ids missing from the zone table drop out.

    ``zones`` has the mart column names (``project_zones``). Both sides are small by then,
    and Spark sends the zones to the counts if they are below its broadcast limit.
    """
    named = join_zones(pickup_zone_counts(trips, scope), zones)
    return named.select(
        "location_id",
        "borough",
        "zone",
        "service_type",
        F.col("revenue_year").cast("int").alias("revenue_year"),
        F.col("revenue_month").cast("int").alias("revenue_month"),
        "total_trips",
    )


def flow_totals(trips: DataFrame, scope: Scope, year: str = "revenue_year", month: str = "revenue_month") -> DataFrame:
    """One row per period: each service's revenue and the eight fee sums, in cents.

    Outside history mode this is an ungrouped aggregate, so an empty month
    still yields its row (with NULL sums).
    """
    scoped = scope_trips(trips, scope)
    aggs = [
        F.sum(F.when(F.col("service_type") == F.lit(s.label), cents("total_amount"))).alias(f"_svc_{s.label}")
        for s in SERVICES
    ] + [F.sum(cents(c)).alias(f"_fee_{c}") for _, c in FLOW_COMPONENTS]
    if scope.grouped_by_period:
        return scoped.groupBy(
            F.year("pickup_datetime").cast("int").alias(year), F.month("pickup_datetime").cast("int").alias(month)
        ).agg(*aggs)
    return scoped.agg(*aggs).select(
        F.lit(scope.period.year).alias(year), F.lit(scope.period.month).alias(month), *[f"_svc_{s.label}" for s in SERVICES],
        *[f"_fee_{c}" for _, c in FLOW_COMPONENTS],
    )


def flow_edges(totals: DataFrame, year: str, month: str, services: bool = True, fees: bool = True) -> DataFrame:
    """Unpivot per-period totals into edges: 'All Revenue' to each service, each fee to 'All Revenue'.

    The stacked array keeps NULL sums as NULL-revenue edges.
    """
    edges = []
    if services:
        edges += [(F.lit(ALL_REVENUE), f"_svc_{s.label}", F.lit(s.label)) for s in SERVICES]
    if fees:
        edges += [(F.lit(label), f"_fee_{c}", F.lit(ALL_REVENUE)) for label, c in FLOW_COMPONENTS]
    structs = [
        F.struct(src.alias("source"), (F.col(v) / F.lit(100.0)).alias("revenue"), tgt.alias("target")) for src, v, tgt in edges
    ]
    return totals.select(F.col(year), F.col(month), F.inline(F.array(*structs)))


def revenue_flow(trips: DataFrame, scope: Scope) -> DataFrame:
    """Ten edges per period: 'All Revenue' to each service, and each fee component to 'All Revenue'.

    Service edges carry the unrounded sum of that service's totals (NULL if
    it has none); fee edges sum each component over both services. Airport
    fees are no inflow, so the flow need not balance.
    """
    edges = flow_edges(flow_totals(trips, scope), "revenue_year", "revenue_month")
    return edges.select(
        "source",
        F.col("revenue").cast("double").alias("revenue"),
        "target",
        F.col("revenue_year").cast("int").alias("revenue_year"),
        F.col("revenue_month").cast("int").alias("revenue_month"),
    )


def fee_totals(trips: DataFrame) -> DataFrame:
    """Sums of the eight fee components per pickup month over both services (NULL sums kept)."""
    totals = flow_totals(trips, Scope.history(), "pickup_year", "pickup_month")
    edges = flow_edges(totals, "pickup_year", "pickup_month", services=False)
    return edges.select(
        "pickup_year", "pickup_month", F.col("source").alias("component"), F.col("revenue").cast("double").alias("amount")
    )


def service_revenue(trips: DataFrame) -> DataFrame:
    """Unrounded revenue per service and pickup month, for every month either service has a trip."""
    totals = flow_totals(trips, Scope.history(), "pickup_year", "pickup_month")
    edges = flow_edges(totals, "pickup_year", "pickup_month", fees=False)
    return edges.select(
        F.col("target").alias("service_type"), "pickup_year", "pickup_month", F.col("revenue").cast("double").alias("revenue")
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Trips and exact sums of money per service, pickup month and payment type label."""
    money = {"total_fare_amount": "fare_amount", "total_tip_amount": "tip_amount", "total_revenue": "total_amount"}
    return (
        scope_trips(trips, Scope.history())
        .groupBy("service_type", *period_columns(Scope.history(), "pickup_year", "pickup_month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("total_trips"), *(exact_money_sum(c).alias(name) for name, c in money.items()))
    )


# How each mart is built from tagged trips, zones and a scope.
MARTS = {
    "fct_daily_distribution": lambda trips, zones, scope: daily_distribution(trips, scope),
    "fct_hourly_distribution": lambda trips, zones, scope: hourly_distribution(trips, scope),
    "fct_monthly_revenue": lambda trips, zones, scope: monthly_revenue(trips, scope),
    "fct_geo_distribution": geo_distribution,
    "fct_revenue_flow": lambda trips, zones, scope: revenue_flow(trips, scope),
}
