"""What stands behind revenue: refunds that count as income, and why it changed from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import cents, surrogate_key
from meterline.model import ServiceSpec
from meterline.operators.cleaning import BATCH_KEY, admitted_rows, first_row_order, standardize
from meterline.operators.marts import Scope, paid_trips, scope_trips


def net_revenue_by_month(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Per pickup month: revenue as the silver table reports it, and net of refunds and reversals.

    Each trip is led back to the raw rows of the batch that supplied its silver row, rows sent twice counting once.
    Their signed totals add up to its net amount. Raw rows are shuffled once, by trip.
    """
    key = surrogate_key("VendorID", spec.pickup_col, spec.dropoff_col, "PULocationID", "DOLocationID")
    rows = admitted_rows(raw, spec).withColumn("trip_id", key).repartition("trip_id").dropDuplicates()
    rows = standardize(rows.withColumn("_signed", cents("total_amount")), spec, keep=("_signed",))
    newest = Window.partitionBy("trip_id").orderBy(F.col(BATCH_KEY).desc())
    # Seen from the newest batch's rows, the default frame holds just that batch.
    rows = rows.withColumn("_net", F.sum("_signed").over(newest)).withColumn("_rank", F.row_number().over(Window.partitionBy("trip_id").orderBy(F.col(BATCH_KEY).desc(), *first_row_order(spec))))
    trips = rows.where((F.col("_rank") == 1) & F.col("pickup_datetime").isNotNull())
    return trips.groupBy(F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        (F.sum(cents("total_amount")) / F.lit(100.0)).alias("reported_revenue"),
        (F.sum("_net") / F.lit(100.0)).alias("net_revenue"),
        F.count_if(~F.col("_net").eqNullSafe(cents("total_amount"))).alias("changed_trips"),
    )


def revenue_change_drivers(trips: DataFrame) -> DataFrame:
    """Split each service's revenue change since its previous stored month into volume, pickup zone mix and price.

    Volume is the change in trips at the old revenue per trip, mix the shift between zones at their old prices,
    price the rest. A zone without trips in the previous month takes that month's mean price; NULL is a zone.
    """
    month = F.year("pickup_datetime") * 12 + F.month("pickup_datetime") - 1
    zones = paid_trips(scope_trips(trips, Scope.history())).groupBy("service_type", month.alias("month"), F.col("pickup_location_id").alias("zone")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(cents("total_amount")), F.lit(0)).alias("r"))
    by_service = Window.partitionBy("service_type").orderBy("month")
    totals = zones.groupBy("service_type", "month").agg(F.sum("n").alias("n1"), F.sum("r").alias("r1"))
    totals = totals.select("*", *(F.lag(c).over(by_service).alias(name) for c, name in (("month", "before"), ("n1", "n0"), ("r1", "r0")))).where("before is not null")
    old = zones.select("service_type", F.col("month").alias("before"), F.col("zone").alias("old_zone"), (F.col("r") / F.col("n")).alias("price"))
    now = zones.join(totals, ["service_type", "month"])
    same = (now["service_type"] == old["service_type"]) & (now["before"] == old["before"]) & now["zone"].eqNullSafe(old["old_zone"])
    priced = now.join(old.drop("zone"), same, "left").select(now["service_type"], "month", "n", "n1", "r1", "n0", "r0", F.coalesce("price", F.col("r0") / F.col("n0")).alias("price"))
    sums = priced.groupBy("service_type", "month", "n1", "r1", "n0", "r0").agg(F.sum(F.col("n") * F.col("price")).alias("s"))
    at_old_price = F.col("n1") * F.col("r0") / F.col("n0")
    effect = lambda c, name: F.round(c / 100, 6).alias(name)
    return sums.select(
        "service_type", F.floor(F.col("month") / 12).cast("int").alias("revenue_year"), (F.col("month") % 12 + 1).cast("int").alias("revenue_month"),
        ((F.col("r1") - F.col("r0")) / F.lit(100.0)).alias("revenue_delta"), effect(at_old_price - F.col("r0"), "volume_effect"),
        effect(F.col("s") - at_old_price, "mix_effect"), effect(F.col("r1") - F.col("s"), "price_effect"))
