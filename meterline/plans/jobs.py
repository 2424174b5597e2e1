"""Named jobs over the raw trip tables under a root folder.

Each job takes ``(spark, root)`` and returns a lazy DataFrame. History jobs
build silver in one pass over every monthly file (see ``cleaning``) and
aggregate it by each trip's own pickup month; period jobs use ``RUN_PERIOD``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.model import GREEN, YELLOW, Period
from meterline.operators import diagnostics as diag
from meterline.operators import demand, forecast, marts, quality, reports, revenue
from meterline.operators.cleaning import BATCH_KEY, batch_rows, silver_history
from meterline.operators.marts import Scope
from meterline.operators.medians import (
    approx_global_medians,
    approx_route_median_distance,
    distance_quantiles,
    global_medians,
    route_median_distance,
)
from meterline.plans.data import TripData
from meterline.session import new_work_dir
from meterline.sources.trips import assert_unique_zone_ids
from meterline.sources.warehouse import Warehouse

# The month the period jobs load and refresh by default.
RUN_PERIOD = Period(2025, 11)


# -- sources ------------------------------------------------------------------


def scan_trip_month(spark: SparkSession, root: str) -> DataFrame:
    """Per service and monthly file: rows as loaded, NULL vendors and pickups, rows in the file's month, CBD fee absence."""
    return TripData(spark, root).per_service(lambda raw, spec: diag.file_profile(raw, spec))


def zone_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the zone dimension with declared types, under mart column names; repeated ids fail."""
    zones = TripData(spark, root).zones()
    assert_unique_zone_ids(zones.withColumnRenamed("location_id", "LocationID"))
    seeds = Warehouse(spark, new_work_dir(spark, "seeds"))
    seeds.write_full(zones, "taxi_zone_lookup")
    return seeds.read_table("taxi_zone_lookup")


def trip_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per trip identity hash and file month, for both services."""
    return TripData(spark, root).per_service(diag.trip_key_counts)


def decode_trip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per coded column and code, with the code's standard label."""
    return TripData(spark, root).per_service(diag.code_counts)


def clean_trip_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per service, file month and money column: raw and absolute sums, negatives and NULLs."""
    return TripData(spark, root).per_service(diag.amount_profile)


# -- medians --------------------------------------------------------------------


def route_median_distance_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact median positive distance per service, monthly batch and directed route."""
    return TripData(spark, root).per_service(lambda raw, spec: route_median_distance(batch_rows(raw, spec), [BATCH_KEY]))


def global_trip_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact batch medians of positive passengers and distances, for every file month of either table."""
    data = TripData(spark, root)
    months = data.file_months()
    out = None
    for spec in (YELLOW, GREEN):
        med = global_medians(batch_rows(data.raw(spec), spec), [BATCH_KEY])
        part = months.join(med, BATCH_KEY, "left").select(
            F.lit(spec.label).alias("service_type"),
            BATCH_KEY,
            "median_passengers",
            "median_distance",
            F.coalesce(F.col("batch_rows"), F.lit(0)).alias("batch_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def approx_route_median_distance_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median positive distance per service, batch and route (bounded memory)."""
    return TripData(spark, root).per_service(lambda raw, spec: approx_route_median_distance(batch_rows(raw, spec), [BATCH_KEY]))


def approx_global_medians_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate batch medians of positive passengers and distances (bounded memory)."""
    return TripData(spark, root).per_service(lambda raw, spec: approx_global_medians(batch_rows(raw, spec), [BATCH_KEY]))


# -- silver ---------------------------------------------------------------------


def yellow_silver_history(spark: SparkSession, root: str) -> DataFrame:
    """The Yellow silver table after every monthly file is loaded in ascending order."""
    return TripData(spark, root).silver(YELLOW)


def green_silver_history(spark: SparkSession, root: str) -> DataFrame:
    """The Green silver table after every monthly file is loaded in ascending order."""
    return TripData(spark, root).silver(GREEN)


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trip identities delivered more than once within one monthly batch, before deduplication."""
    return TripData(spark, root).per_service(diag.duplicate_keys)


def dropped_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the monthly loads leave out, by reason."""
    return TripData(spark, root).per_service(diag.dropped_rows)


def late_trip_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Trips each monthly file delivers for another pickup month."""
    return TripData(spark, root).per_service(diag.late_trips)


def refund_rows_summary(spark: SparkSession, root: str) -> DataFrame:
    """Negative-total rows per file, split into reversals and lone refunds."""
    return TripData(spark, root).per_service(diag.refund_rows)


def cross_file_resends(spark: SparkSession, root: str) -> DataFrame:
    """Trips delivered again in a later monthly file, whether the copy differs and whether its load takes it."""
    return TripData(spark, root).per_service(diag.resent_trips)


def imputation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per service and pickup month, how many silver trips were imputed or stay out of range."""
    return TripData(spark, root).per_service(lambda silver, spec: diag.imputation_profile(silver), source="silver")


# -- checks ---------------------------------------------------------------------


def silver_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The twelve silver data checks with their failing-row counts."""
    data = TripData(spark, root)
    return quality.check_summary(data.silver(YELLOW), YELLOW.label).unionByName(
        quality.check_summary(data.silver(GREEN), GREEN.label)
    )


def quality_check_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every silver row failing a data check, with the check."""
    data = TripData(spark, root)
    return quality.check_failures(data.silver(YELLOW), YELLOW.label).unionByName(
        quality.check_failures(data.silver(GREEN), GREEN.label)
    )


# -- marts for one run period ---------------------------------------------------
# A mart job stores its rows and returns them as the stored mart holds them, in an
# existing ``warehouse`` if one is named: a month replaces rows by key, a full refresh
# the whole mart.


def _load_month(spark: SparkSession, rows: DataFrame, mart: str, period: Period, warehouse: str | None) -> DataFrame:
    """Replace the mart's rows by key, keep its other rows, and return the stored month."""
    stored = Warehouse(spark, warehouse or new_work_dir(spark, mart))
    stored.delete_insert(rows, mart)
    return stored.read_table(mart, [period.label])


def _whole_mart(spark: SparkSession, rows: DataFrame, mart: str, warehouse: str | None) -> DataFrame:
    """Replace the whole mart and return it."""
    stored = Warehouse(spark, warehouse or new_work_dir(spark, mart))
    stored.write_full(rows, mart)
    return stored.read_table(mart)


def daily_distribution_mart(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    rows = marts.daily_distribution(TripData(spark, root).trips(period), Scope.incremental(period))
    return _load_month(spark, rows, "fct_daily_distribution", period, warehouse)


def hourly_distribution_mart(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    rows = marts.hourly_distribution(TripData(spark, root).trips(period), Scope.incremental(period))
    return _load_month(spark, rows, "fct_hourly_distribution", period, warehouse)


def monthly_revenue_mart(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    rows = marts.monthly_revenue(TripData(spark, root).trips(period), Scope.incremental(period))
    return _load_month(spark, rows, "fct_monthly_revenue", period, warehouse)


def geo_distribution_mart(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    data = TripData(spark, root)
    rows = marts.geo_distribution(data.trips(period), data.zones(), Scope.incremental(period))
    return _load_month(spark, rows, "fct_geo_distribution", period, warehouse)


def revenue_flow_mart(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    rows = marts.revenue_flow(TripData(spark, root).trips(period), Scope.incremental(period))
    return _load_month(spark, rows, "fct_revenue_flow", period, warehouse)


def monthly_revenue_full_refresh(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    rows = marts.monthly_revenue(TripData(spark, root).trips(), Scope.full(period))
    return _whole_mart(spark, rows, "fct_monthly_revenue", warehouse)


def geo_distribution_full_refresh(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    data = TripData(spark, root)
    rows = marts.geo_distribution(data.trips(), data.zones(), Scope.full(period))
    return _whole_mart(spark, rows, "fct_geo_distribution", warehouse)


def revenue_flow_full_refresh(spark: SparkSession, root: str, period: Period = RUN_PERIOD, warehouse: str | None = None) -> DataFrame:
    rows = marts.revenue_flow(TripData(spark, root).trips(), Scope.full(period))
    return _whole_mart(spark, rows, "fct_revenue_flow", warehouse)


# -- marts over the whole history -----------------------------------------------


# Stored on first use; every report reads the same stored marts.


def daily_distribution_history(spark: SparkSession, root: str) -> DataFrame:
    return TripData(spark, root).mart("fct_daily_distribution")


def hourly_distribution_history(spark: SparkSession, root: str) -> DataFrame:
    return TripData(spark, root).mart("fct_hourly_distribution")


def monthly_revenue_history(spark: SparkSession, root: str) -> DataFrame:
    return TripData(spark, root).mart("fct_monthly_revenue")


def geo_distribution_history(spark: SparkSession, root: str) -> DataFrame:
    return TripData(spark, root).mart("fct_geo_distribution")


def revenue_flow_history(spark: SparkSession, root: str) -> DataFrame:
    return TripData(spark, root).mart("fct_revenue_flow")


def fee_totals(spark: SparkSession, root: str) -> DataFrame:
    return marts.fee_totals(TripData(spark, root).trips())


def service_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.service_revenue(TripData(spark, root).trips())


def unknown_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    data = TripData(spark, root)
    return diag.unknown_zone_pickups(data.trips(), data.zones())


def mart_count_consistency(spark: SparkSession, root: str) -> DataFrame:
    data = TripData(spark, root)
    return diag.mart_counts(*(data.mart(f"fct_{m}") for m in ("daily_distribution", "hourly_distribution", "geo_distribution", "monthly_revenue")))


def revenue_flow_balance(spark: SparkSession, root: str) -> DataFrame:
    return diag.flow_balance(revenue_flow_history(spark, root))


def zone_demand_forecast(spark: SparkSession, root: str, period: Period = Period(2025, 12)) -> DataFrame:
    """Expected pickups per service, zone and day of a month, from files of earlier months only."""
    data = TripData(spark, root)
    yellow, green = (forecast.known_pickups(data.raw(spec), spec, period) for spec in (YELLOW, GREEN))
    return forecast.zone_demand_forecast(yellow.unionByName(green), data.zones(), period)


# -- report datasets --------------------------------------------------------------


def daily_data(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_data(daily_distribution_history(spark, root))


def hourly_data(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_data(hourly_distribution_history(spark, root))


def latest_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_kpis(monthly_revenue_history(spark, root))


def geo_data(spark: SparkSession, root: str) -> DataFrame:
    return reports.geo_data(geo_distribution_history(spark, root))


def revenue_sources_data(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_sources_data(revenue_flow_history(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.headline_kpis(latest_kpis(spark, root))


def typical_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.typical_day(hourly_data(spark, root))


def year_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_options(revenue_sources_data(spark, root))


def month_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_options(revenue_sources_data(spark, root))


def filtered_revenue(spark: SparkSession, root: str, year: str = "2025", month: str = "All") -> DataFrame:
    return reports.filtered_revenue(revenue_sources_data(spark, root), year, month)


def yellow_trips_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_zones(geo_distribution_history(spark, root), YELLOW.label)


def green_trips_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_zones(geo_distribution_history(spark, root), GREEN.label)


def dropoff_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dropoffs per named zone, service and pickup month."""
    data = TripData(spark, root)
    trips = data.trips().withColumn("pickup_location_id", F.col("dropoff_location_id"))
    return marts.geo_distribution(trips, data.zones(), Scope.history())


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fares, tips and revenue per service, pickup month and payment type."""
    return marts.payment_mix(TripData(spark, root).trips())


def route_flow_top(spark: SparkSession, root: str) -> DataFrame:
    """The 20 busiest directed zone routes per service and pickup month, with median distance and revenue."""
    data = TripData(spark, root)
    return demand.route_flow_top(data.trips(), data.zones())


def distance_quantiles_any_period(spark: SparkSession, root: str, first: Period = Period(2025, 3), last: Period = Period(2025, 8)) -> DataFrame:
    """Typical and extreme distances per route over any range of months, from stored monthly summaries."""
    return distance_quantiles(TripData(spark, root).route_distances(first, last))


def trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """The most trips under way at once per service and hour."""
    data = TripData(spark, root)
    columns = ("pickup_datetime", "dropoff_datetime")
    yellow, green = (data.silver(s).select(F.lit(s.label).alias("service_type"), *columns) for s in (YELLOW, GREEN))
    return demand.trips_in_progress(yellow.unionByName(green))


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose trip count is far from the same weekday in the weeks around."""
    data = TripData(spark, root)
    months = data.per_service(lambda raw, spec: raw.agg(F.min(BATCH_KEY).alias("first_month"), F.max(BATCH_KEY).alias("last_month")))
    return demand.unusual_days(data.mart("fct_daily_distribution"), months)


def net_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reported revenue beside revenue net of refunds and reversals, per service and pickup month."""
    return TripData(spark, root).per_service(revenue.net_revenue_by_month)


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each service's month-on-month revenue change, split into volume, zone mix and price."""
    return revenue.revenue_change_drivers(TripData(spark, root).trips())


def all_time_zone_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.all_time_zone_totals(geo_distribution_history(spark, root))


REPORT_DATASETS = {
    "daily_data": daily_data,
    "hourly_data": hourly_data,
    "latest_kpis": latest_kpis,
    "geo_data": geo_data,
    "revenue_sources_data": revenue_sources_data,
}


# -- stored loads ------------------------------------------------------------------
# These jobs write into a fresh folder under the session's shared checkpoint
# folder (``spark.checkpoint.dir``) and return what the stored tables hold.


def _pipeline(spark: SparkSession, root: str, name: str):
    from meterline.plans.pipeline import Pipeline
    from meterline.session import new_work_dir

    return Pipeline(spark, root, new_work_dir(spark, name))


def _silver_month(spark: SparkSession, root: str, spec, period: Period) -> DataFrame:
    pipe = _pipeline(spark, root, f"{spec.key}-silver-month")
    pipe.load_silver(spec, period)
    pipe.warehouse.write_full(quality.check_summary(pipe.silver(spec), spec.label), "silver_checks")
    return pipe.silver(spec)


def yellow_silver_month(spark: SparkSession, root: str, period: Period = RUN_PERIOD) -> DataFrame:
    """Load one Yellow monthly file into an empty silver table, check it, and return the stored table."""
    return _silver_month(spark, root, YELLOW, period)


def green_silver_month(spark: SparkSession, root: str, period: Period = RUN_PERIOD) -> DataFrame:
    """Load one Green monthly file into an empty silver table, check it, and return the stored table."""
    return _silver_month(spark, root, GREEN, period)


def upsert_silver_batch(spark: SparkSession, root: str, period: Period = RUN_PERIOD) -> DataFrame:
    """Upsert one month's Yellow batch into a Yellow silver table holding every earlier month."""
    pipe = _pipeline(spark, root, "yellow-upsert")
    raw = pipe.data.raw(YELLOW).where(F.col("file_month") < F.lit(period.label))
    pipe.warehouse.write_full(silver_history(raw, YELLOW), "yellow_silver", gathered=True)
    pipe.load_silver(YELLOW, period)
    return pipe.silver(YELLOW)


def run_month(spark: SparkSession, root: str, period: Period = RUN_PERIOD) -> DataFrame:
    """Run one month on top of silver and marts holding every earlier month; return the check summary."""
    pipe = _pipeline(spark, root, "run-month")
    pipe.bootstrap(until=period)
    pipe.refresh_all_marts()
    return pipe.run_month(period)


def backfill_all_months(spark: SparkSession, root: str) -> DataFrame:
    """Build silver and marts from nothing, month by month, and report stored row counts."""
    return _pipeline(spark, root, "backfill").backfill()


def export_report_datasets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the five report datasets, replacing the earlier export in ``target``, and report rows and columns written."""
    from meterline.plans.pipeline import export_report_datasets as export
    from meterline.session import new_work_dir

    datasets = {name: build(spark, root) for name, build in REPORT_DATASETS.items()}
    return export(datasets, target or new_work_dir(spark, "report-export"))


# A sample question for the ad-hoc SQL job: pickups per borough and service.
SAMPLE_QUESTION = """
SELECT g.borough, g.service_type, SUM(g.total_trips) AS total_trips
FROM fct_geo_distribution AS g
WHERE g.revenue_year >= :since_year
GROUP BY g.borough, g.service_type
ORDER BY total_trips DESC, g.borough, g.service_type
"""


def analysis_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Silver, seed and history marts under the names ad-hoc questions use."""
    data = TripData(spark, root)
    return {
        "stg_yellow_trips": data.silver(YELLOW),
        "stg_green_trips": data.silver(GREEN),
        "taxi_zone_lookup": data.zones(),
        **{name: data.mart(name) for name in marts.MARTS},
    }


def adhoc_sql(spark: SparkSession, root: str, text: str = SAMPLE_QUESTION, args: dict | None = None) -> DataFrame:
    """Run a user's SQL question over silver, the zone table and the marts."""
    from meterline.plans.adhoc import adhoc_sql as run

    return run(spark, text, analysis_tables(spark, root), args if args is not None else {"since_year": 2000})
