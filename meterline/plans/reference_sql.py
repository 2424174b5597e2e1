"""Reference SQL (DuckDB dialect) stating what each job returns.

The statements read the raw tables as views named ``yellow_tripdata``,
``green_tripdata`` and ``taxi_zones`` and spell out the same rules as the
Spark jobs in plain SQL: admission to a monthly batch, the trip identity hash,
labels, batch medians, first row per ``trip_id``, imputation, exact cent sums
and the rounding of the marts. Tests run them in DuckDB and compare results
with the Spark jobs row for row.
"""

from __future__ import annotations

from meterline.functions.columns import (
    NULL_KEY_TEXT,
    PAYMENT_TYPE_LABELS,
    PAYMENT_TYPE_OTHER,
    RATE_CODE_LABELS,
    RATE_CODE_OTHER,
    TRIP_TYPE_LABELS,
    TRIP_TYPE_OTHER,
    VENDOR_LABELS,
    VENDOR_OTHER,
)
from meterline.model import FLOW_COMPONENTS, GREEN, YELLOW, ServiceSpec


def _case(col: str, labels: dict[int, str], other: str) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE {col} {whens} ELSE '{other}' END"


def _month_start(fm: str = "file_month") -> str:
    return f"CAST(CAST({fm} || '-01' AS DATE) AS TIMESTAMP)"


def _month_end(fm: str = "file_month") -> str:
    return f"CAST(CAST({fm} || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)"


def _in_file_month(ts: str) -> str:
    return f"coalesce({ts} >= {_month_start()} AND {ts} < {_month_end()}, false)"


def _trip_id(spec: ServiceSpec) -> str:
    parts = ["VendorID", spec.pickup_col, spec.dropoff_col, "PULocationID", "DOLocationID"]
    inner = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '{NULL_KEY_TEXT}')" for p in parts)
    return f"md5(concat_ws('-', {inner}))"


def _cents(x: str) -> str:
    return f"CAST(round({x} * 100) AS BIGINT)"


def _money_sum(x: str) -> str:
    return f"(CAST(sum({_cents(x)}) AS DOUBLE) / 100)"


def _round2(x: str) -> str:
    return f"(round(({x}) * 100) / 100)"


def silver_ctes(spec: ServiceSpec, prefix: str, batch_filter: str = "TRUE") -> str:
    """CTEs ending in ``{prefix}_silver``: the service's silver table over the admitted batches."""
    p = prefix
    codes = [f"{_case('RatecodeID', RATE_CODE_LABELS, RATE_CODE_OTHER)} AS rate_code"]
    if spec.has_trip_type:
        codes.append(f"{_case('trip_type', TRIP_TYPE_LABELS, TRIP_TYPE_OTHER)} AS trip_type")
    codes.append(f"{_case('payment_type', PAYMENT_TYPE_LABELS, PAYMENT_TYPE_OTHER)} AS payment_type")
    money = ", ".join(f"abs({c}) AS {c}" for c in spec.money_columns)
    order_cols = [c for c in spec.silver_columns if c not in ("trip_id", "imputed_passenger_count", "imputed_trip_distance")]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in order_cols)
    plain = ", ".join(f"d.{c}" for c in order_cols)
    return f"""
{p}_adm AS (
    SELECT * FROM {spec.table}
    WHERE VendorID IS NOT NULL
      AND ({_in_file_month(spec.pickup_col)} OR {_in_file_month(spec.dropoff_col)})
      AND ({batch_filter})
),
{p}_std AS (
    SELECT {_trip_id(spec)} AS trip_id,
           {_case('VendorID', VENDOR_LABELS, VENDOR_OTHER)} AS vendor,
           {spec.pickup_col} AS pickup_datetime,
           {spec.dropoff_col} AS dropoff_datetime,
           CAST(passenger_count AS INTEGER) AS passenger_count,
           CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
           PULocationID AS pickup_location_id,
           DOLocationID AS dropoff_location_id,
           {", ".join(codes)},
           {money},
           file_month
    FROM {p}_adm
),
{p}_route AS (
    SELECT file_month, pickup_location_id, dropoff_location_id,
           CAST(floor(quantile_cont(CAST(CAST(trip_distance * 1000 AS BIGINT) AS DOUBLE), 0.5)) / 1000 AS DECIMAL(18,3)) AS route_median,
           count(*) AS positive_trips
    FROM {p}_std
    WHERE trip_distance > 0 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    GROUP BY file_month, pickup_location_id, dropoff_location_id
),
{p}_glob AS (
    SELECT file_month,
           quantile_cont(CAST(passenger_count AS DOUBLE), 0.5) FILTER (WHERE passenger_count > 0) AS med_pax,
           CAST(floor(quantile_cont(CAST(CAST(trip_distance * 1000 AS BIGINT) AS DOUBLE), 0.5) FILTER (WHERE trip_distance > 0)) / 1000 AS DECIMAL(18,3)) AS med_dist,
           count(*) AS batch_rows
    FROM {p}_std
    GROUP BY file_month
),
{p}_dedup AS (
    SELECT * FROM {p}_std
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY file_month DESC, {order}) = 1
),
{p}_silver AS (
    SELECT d.trip_id, {plain},
           coalesce(CAST(nullif(d.passenger_count, 0) AS DOUBLE), g.med_pax) AS imputed_passenger_count,
           CAST(coalesce(nullif(d.trip_distance, 0), r.route_median, g.med_dist, 0) AS DECIMAL(18,3)) AS imputed_trip_distance,
           d.file_month
    FROM {p}_dedup d
    LEFT JOIN {p}_route r
      ON d.file_month = r.file_month AND d.pickup_location_id = r.pickup_location_id
     AND d.dropoff_location_id = r.dropoff_location_id
    LEFT JOIN {p}_glob g ON d.file_month = g.file_month
)"""


_TRIP_COLS = (
    "pickup_datetime, passenger_count, trip_distance, pickup_location_id, "
    + ", ".join(c for _, c in FLOW_COMPONENTS)
    + ", total_amount"
)


def trips_ctes(batch_filter: str = "TRUE") -> str:
    """CTEs ending in ``trips``: both silver tables tagged with ``service_type``."""
    return (
        "WITH "
        + silver_ctes(YELLOW, "y", batch_filter)
        + ","
        + silver_ctes(GREEN, "g", batch_filter)
        + f""",
trips AS (
    SELECT 'Yellow' AS service_type, {_TRIP_COLS} FROM y_silver
    UNION ALL
    SELECT 'Green' AS service_type, {_TRIP_COLS} FROM g_silver
),
zones AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
)"""
    )


def _hist_filter() -> str:
    return "pickup_datetime IS NOT NULL"


def _period_filter(year: int, month: int) -> str:
    start = f"TIMESTAMP '{year:04d}-{month:02d}-01 00:00:00'"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    end = f"TIMESTAMP '{ny:04d}-{nm:02d}-01 00:00:00'"
    return f"pickup_datetime >= {start} AND pickup_datetime < {end}"


# -- marts -------------------------------------------------------------------------


def _daily(where: str) -> str:
    return f"""
daily AS (
    SELECT service_type, CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP) AS pickup_day, count(*) AS total_trips
    FROM trips WHERE {where}
    GROUP BY ALL
)"""


def _hourly(where: str) -> str:
    avg = lambda x: f"(CAST(sum({_cents(x)}) AS DOUBLE) / (CAST(count({x}) AS DOUBLE) * 100))"
    return f"""
hourly_agg AS (
    SELECT service_type,
           year(pickup_datetime) AS pickup_year, month(pickup_datetime) AS pickup_month, hour(pickup_datetime) AS pickup_hour,
           count(*) AS total_trips,
           CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
           {avg('total_amount')} AS a_fare,
           {_money_sum('total_amount')} AS t_rev,
           {avg('tip_amount')} AS a_tip,
           (CAST(sum(CAST(trip_distance * 1000 AS BIGINT)) AS DOUBLE) / (CAST(count(trip_distance) AS DOUBLE) * 1000)) AS a_dist
    FROM trips WHERE {where}
    GROUP BY ALL
),
hourly AS (
    SELECT service_type, CAST(pickup_year AS BIGINT) AS pickup_year, CAST(pickup_month AS BIGINT) AS pickup_month,
           CAST(pickup_hour AS BIGINT) AS pickup_hour, total_trips, total_passengers,
           {_round2('a_fare')} AS avg_fare, {_round2('t_rev')} AS total_revenue, {_round2('a_tip')} AS avg_tip,
           {_round2('a_dist')} AS avg_distance_miles,
           CASE WHEN pickup_hour BETWEEN 6 AND 9 THEN 'Morning Rush'
                WHEN pickup_hour BETWEEN 16 AND 19 THEN 'Evening Rush'
                WHEN pickup_hour >= 22 OR pickup_hour <= 3 THEN 'Late Night'
                ELSE 'Off-Peak' END AS time_period,
           {_round2("CAST(100 AS DOUBLE) * CAST(total_trips AS DOUBLE) / CAST(sum(total_trips) OVER (PARTITION BY service_type, pickup_year, pickup_month) AS DOUBLE)")} AS pct_of_monthly_service_volume
    FROM hourly_agg
)"""


def _period_cols(stamp: tuple[int, int] | None, year: str = "revenue_year", month: str = "revenue_month") -> str:
    if stamp is None:
        return f"CAST(year(pickup_datetime) AS INTEGER) AS {year}, CAST(month(pickup_datetime) AS INTEGER) AS {month}"
    return f"CAST({stamp[0]} AS INTEGER) AS {year}, CAST({stamp[1]} AS INTEGER) AS {month}"


def _monthly(where: str, stamp: tuple[int, int] | None) -> str:
    fare = "(CAST(fc AS DOUBLE) / 100)"
    tip = "(CAST(tc AS DOUBLE) / 100)"
    return f"""
monthly_agg AS (
    SELECT service_type, {_period_cols(stamp)}, count(*) AS total_trips,
           sum({_cents('fare_amount')}) AS fc, sum({_cents('tip_amount')}) AS tc, sum({_cents('total_amount')}) AS vc
    FROM trips WHERE ({where}) AND fare_amount > 0
    GROUP BY ALL
),
monthly AS (
    SELECT service_type, revenue_year, revenue_month, total_trips,
           {_round2(fare)} AS total_fare_amount, {_round2(tip)} AS total_tip_amount,
           {_round2('(CAST(vc AS DOUBLE) / 100)')} AS total_revenue,
           {_round2(f"CAST(100 AS DOUBLE) * {tip} / nullif({fare}, 0)")} AS avg_tip_percentage
    FROM monthly_agg
)"""


def _geo(where: str, stamp: tuple[int, int] | None) -> str:
    return f"""
geo_counts AS (
    SELECT service_type, {_period_cols(stamp)}, pickup_location_id AS location_id, count(*) AS total_trips
    FROM trips WHERE {where}
    GROUP BY ALL
),
geo AS (
    SELECT z.location_id, z.borough, z.zone, c.service_type, c.revenue_year, c.revenue_month, c.total_trips
    FROM geo_counts c JOIN zones z ON c.location_id = z.location_id
)"""


def _flow(where: str, stamp: tuple[int, int] | None, year: str = "revenue_year", month: str = "revenue_month") -> str:
    fee_sums = ", ".join(f"sum({_cents(c)}) AS f_{c}" for _, c in FLOW_COMPONENTS)
    svc = ", ".join(
        f"sum(CASE WHEN service_type = '{s}' THEN {_cents('total_amount')} END) AS s_{s}" for s in ("Yellow", "Green")
    )
    if stamp is None:
        totals = f"""
flow_totals AS (
    SELECT {_period_cols(None, year, month)}, {svc}, {fee_sums}
    FROM trips WHERE {where}
    GROUP BY ALL
)"""
    else:
        totals = f"""
flow_totals AS (
    SELECT {_period_cols(stamp, year, month)}, {svc}, {fee_sums}
    FROM trips WHERE {where}
)"""
    edges = [("'All Revenue'", f"s_{s}", f"'{s}'") for s in ("Yellow", "Green")] + [
        (f"'{label}'", f"f_{c}", "'All Revenue'") for label, c in FLOW_COMPONENTS
    ]
    union = "\n    UNION ALL\n    ".join(
        f"SELECT {src} AS source, CAST({v} AS DOUBLE) / 100 AS revenue, {tgt} AS target, {year}, {month} FROM flow_totals"
        for src, v, tgt in edges
    )
    return totals + f""",
flow AS (
    {union}
)"""


def _mart_sql(body: str, select: str) -> str:
    return body + "\nSELECT " + select


HIST = _hist_filter()
P = (2025, 11)
PF = _period_filter(*P)

DAILY_HIST = trips_ctes() + "," + _daily(HIST)
HOURLY_HIST = trips_ctes() + "," + _hourly(HIST)
MONTHLY_HIST = trips_ctes() + "," + _monthly(HIST, None)
GEO_HIST = trips_ctes() + "," + _geo(HIST, None)
FLOW_HIST = trips_ctes() + "," + _flow(HIST, None)

_SILVER_Y_COLS = ", ".join(YELLOW.silver_columns)
_SILVER_G_COLS = ", ".join(GREEN.silver_columns)

ORACLE_SQL: dict[str, str] = {}

ORACLE_SQL["yellow_silver_history"] = "WITH " + silver_ctes(YELLOW, "y") + f"\nSELECT {_SILVER_Y_COLS} FROM y_silver"
ORACLE_SQL["green_silver_history"] = "WITH " + silver_ctes(GREEN, "g") + f"\nSELECT {_SILVER_G_COLS} FROM g_silver"
ORACLE_SQL["yellow_silver_month"] = (
    "WITH " + silver_ctes(YELLOW, "y", "file_month = '2025-11'") + f"\nSELECT {_SILVER_Y_COLS} FROM y_silver"
)
ORACLE_SQL["green_silver_month"] = (
    "WITH " + silver_ctes(GREEN, "g", "file_month = '2025-11'") + f"\nSELECT {_SILVER_G_COLS} FROM g_silver"
)
ORACLE_SQL["upsert_silver_batch"] = (
    "WITH " + silver_ctes(YELLOW, "y", "file_month <= '2025-11'") + f"\nSELECT {_SILVER_Y_COLS} FROM y_silver"
)
ORACLE_SQL["trip_stream_silver"] = ORACLE_SQL["yellow_silver_history"]

ORACLE_SQL["daily_distribution_history"] = DAILY_HIST + "\nSELECT * FROM daily"
ORACLE_SQL["streaming_daily_counts"] = ORACLE_SQL["daily_distribution_history"]
ORACLE_SQL["hourly_distribution_history"] = HOURLY_HIST + "\nSELECT * FROM hourly"
ORACLE_SQL["monthly_revenue_history"] = MONTHLY_HIST + "\nSELECT * FROM monthly"
ORACLE_SQL["geo_distribution_history"] = GEO_HIST + "\nSELECT * FROM geo"
ORACLE_SQL["revenue_flow_history"] = FLOW_HIST + "\nSELECT * FROM flow"

ORACLE_SQL["daily_distribution_mart"] = trips_ctes() + "," + _daily(PF) + "\nSELECT * FROM daily"
ORACLE_SQL["hourly_distribution_mart"] = trips_ctes() + "," + _hourly(PF) + "\nSELECT * FROM hourly"
ORACLE_SQL["monthly_revenue_mart"] = trips_ctes() + "," + _monthly(PF, P) + "\nSELECT * FROM monthly"
ORACLE_SQL["geo_distribution_mart"] = trips_ctes() + "," + _geo(PF, P) + "\nSELECT * FROM geo"
ORACLE_SQL["revenue_flow_mart"] = trips_ctes() + "," + _flow(PF, P) + "\nSELECT * FROM flow"
ORACLE_SQL["monthly_revenue_full_refresh"] = trips_ctes() + "," + _monthly("TRUE", P) + "\nSELECT * FROM monthly"
ORACLE_SQL["geo_distribution_full_refresh"] = trips_ctes() + "," + _geo("TRUE", P) + "\nSELECT * FROM geo"
ORACLE_SQL["revenue_flow_full_refresh"] = trips_ctes() + "," + _flow("TRUE", P) + "\nSELECT * FROM flow"

_FEES = trips_ctes() + "," + _flow(HIST, None, "pickup_year", "pickup_month")
ORACLE_SQL["fee_totals"] = _FEES + (
    "\nSELECT pickup_year, pickup_month, source AS component, revenue AS amount FROM flow WHERE target = 'All Revenue'"
)
ORACLE_SQL["service_revenue"] = _FEES + (
    "\nSELECT target AS service_type, pickup_year, pickup_month, revenue FROM flow WHERE source = 'All Revenue'"
)

# -- report datasets ------------------------------------------------------------------

ORACLE_SQL["daily_data"] = DAILY_HIST + "\nSELECT pickup_day, total_trips, service_type FROM daily WHERE year(pickup_day) <> 2023"

_HOURLY_DATA = (
    HOURLY_HIST
    + """,
hourly_data AS (
    SELECT service_type, CAST(pickup_year AS VARCHAR) || '-' || lpad(CAST(pickup_month AS VARCHAR), 2, '0') AS month_id,
           pickup_hour, total_trips, avg_fare, avg_tip, 'Monthly Trend' AS grouping_level
    FROM hourly
    UNION ALL
    SELECT service_type, 'All Time' AS month_id, pickup_hour, CAST(sum(total_trips) AS BIGINT) AS total_trips,
           CAST(sum(CAST(round(avg_fare * 100) AS BIGINT) * total_trips) AS DOUBLE) / nullif(CAST(sum(total_trips) * 100 AS DOUBLE), 0) AS avg_fare,
           CAST(sum(CAST(round(avg_tip * 100) AS BIGINT) * total_trips) AS DOUBLE) / nullif(CAST(sum(total_trips) * 100 AS DOUBLE), 0) AS avg_tip,
           'Total Aggregate' AS grouping_level
    FROM hourly GROUP BY service_type, pickup_hour
)"""
)
ORACLE_SQL["hourly_data"] = _HOURLY_DATA + "\nSELECT * FROM hourly_data"
ORACLE_SQL["typical_day"] = _HOURLY_DATA + "\nSELECT * FROM hourly_data WHERE month_id = 'All Time'"

_KPIS = (
    MONTHLY_HIST
    + """,
kpis AS (
    SELECT *, make_date(revenue_year, revenue_month, 1) AS full_date,
           total_revenue - lag(total_revenue) OVER w AS revenue_delta,
           (total_revenue - lag(total_revenue) OVER w) / nullif(lag(total_revenue) OVER w, 0) AS revenue_pct_change,
           CAST(total_trips - lag(total_trips) OVER w AS DOUBLE) / nullif(CAST(lag(total_trips) OVER w AS DOUBLE), 0) AS trips_pct_change
    FROM monthly
    WINDOW w AS (PARTITION BY service_type ORDER BY revenue_year, revenue_month)
)"""
)
ORACLE_SQL["latest_kpis"] = _KPIS + "\nSELECT * FROM kpis"
ORACLE_SQL["headline_kpis"] = _KPIS + (
    "\nSELECT service_type, full_date, total_revenue, total_trips, revenue_pct_change, trips_pct_change,"
    " max(full_date) OVER () AS data_through FROM kpis"
    " QUALIFY row_number() OVER (PARTITION BY service_type ORDER BY full_date DESC) = 1"
)
ORACLE_SQL["geo_data"] = GEO_HIST + "\nSELECT * FROM geo"
ORACLE_SQL["revenue_sources_data"] = FLOW_HIST + "\nSELECT revenue_year, revenue_month, source, target, revenue FROM flow"
ORACLE_SQL["year_options"] = FLOW_HIST + (
    "\nSELECT 'All' AS revenue_year UNION ALL SELECT DISTINCT CAST(CAST(revenue_year AS BIGINT) AS VARCHAR) FROM flow"
    " WHERE revenue_year IS NOT NULL"
)
ORACLE_SQL["month_options"] = FLOW_HIST + (
    "\nSELECT 'All' AS revenue_month UNION ALL SELECT DISTINCT CAST(CAST(revenue_month AS BIGINT) AS VARCHAR) FROM flow"
    " WHERE revenue_month IS NOT NULL"
)
ORACLE_SQL["filtered_revenue"] = FLOW_HIST + (
    "\nSELECT revenue_year, revenue_month, source, target, revenue FROM flow"
    " WHERE CAST(CAST(revenue_year AS BIGINT) AS VARCHAR) = '2025'"
)
for _svc in ("Yellow", "Green"):
    ORACLE_SQL[f"{_svc.lower()}_trips_by_zone"] = GEO_HIST + (
        "\nSELECT CAST(CAST(location_id AS BIGINT) AS VARCHAR) AS LocationID, zone, CAST(sum(total_trips) AS BIGINT) AS total_trips"
        f" FROM geo WHERE service_type = '{_svc}' GROUP BY location_id, zone"
        " ORDER BY total_trips DESC, location_id LIMIT 20"
    )
ORACLE_SQL["all_time_zone_totals"] = GEO_HIST + (
    "\nSELECT service_type, location_id, zone, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM geo"
    " GROUP BY service_type, location_id, zone"
)

# -- cross-mart and silver diagnostics ------------------------------------------------

ORACLE_SQL["mart_count_consistency"] = (
    trips_ctes()
    + ","
    + _daily(HIST)
    + ","
    + _hourly(HIST)
    + ","
    + _geo(HIST, None)
    + ","
    + _monthly(HIST, None)
    + """,
d AS (SELECT service_type, CAST(year(pickup_day) AS INTEGER) AS year, CAST(month(pickup_day) AS INTEGER) AS month,
             CAST(sum(total_trips) AS BIGINT) AS daily_trips FROM daily GROUP BY ALL),
h AS (SELECT service_type, CAST(pickup_year AS INTEGER) AS year, CAST(pickup_month AS INTEGER) AS month,
             CAST(sum(total_trips) AS BIGINT) AS hourly_trips FROM hourly GROUP BY ALL),
gg AS (SELECT service_type, revenue_year AS year, revenue_month AS month, CAST(sum(total_trips) AS BIGINT) AS geo_trips
       FROM geo GROUP BY ALL),
m AS (SELECT service_type, revenue_year AS year, revenue_month AS month, total_trips AS paid_trips FROM monthly),
k AS (SELECT service_type, year, month FROM d UNION SELECT service_type, year, month FROM h)
SELECT k.service_type, k.year, k.month, d.daily_trips, h.hourly_trips, gg.geo_trips, m.paid_trips,
       coalesce(d.daily_trips = h.hourly_trips, false) AS counts_agree
FROM k
LEFT JOIN d USING (service_type, year, month)
LEFT JOIN h USING (service_type, year, month)
LEFT JOIN gg USING (service_type, year, month)
LEFT JOIN m USING (service_type, year, month)"""
)

ORACLE_SQL["revenue_flow_balance"] = FLOW_HIST + (
    "\nSELECT revenue_year, revenue_month,"
    " CAST(sum(CASE WHEN source = 'All Revenue' THEN coalesce(CAST(round(revenue * 100) AS BIGINT), 0) ELSE 0 END) AS DOUBLE) / 100 AS outflow,"
    " CAST(sum(CASE WHEN target = 'All Revenue' THEN coalesce(CAST(round(revenue * 100) AS BIGINT), 0) ELSE 0 END) AS DOUBLE) / 100 AS inflow,"
    " (CAST(sum(CASE WHEN source = 'All Revenue' THEN coalesce(CAST(round(revenue * 100) AS BIGINT), 0) ELSE 0 END) AS DOUBLE) / 100)"
    " - (CAST(sum(CASE WHEN target = 'All Revenue' THEN coalesce(CAST(round(revenue * 100) AS BIGINT), 0) ELSE 0 END) AS DOUBLE) / 100) AS gap"
    " FROM flow GROUP BY revenue_year, revenue_month"
)

ORACLE_SQL["unknown_zone_trips"] = trips_ctes() + (
    "\nSELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,"
    " pickup_location_id, count(*) AS total_trips FROM trips"
    " WHERE pickup_datetime IS NOT NULL AND (pickup_location_id IS NULL OR pickup_location_id NOT IN (SELECT location_id FROM zones))"
    " GROUP BY ALL"
)

_SILVER_BOTH = (
    "WITH "
    + silver_ctes(YELLOW, "y")
    + ","
    + silver_ctes(GREEN, "g")
    + """,
silver AS (
    SELECT 'Yellow' AS service_type, trip_id, pickup_datetime, passenger_count, trip_distance,
           imputed_passenger_count, imputed_trip_distance FROM y_silver
    UNION ALL
    SELECT 'Green', trip_id, pickup_datetime, passenger_count, trip_distance,
           imputed_passenger_count, imputed_trip_distance FROM g_silver
)"""
)

ORACLE_SQL["imputation_summary"] = _SILVER_BOTH + """
SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       count(*) AS trips,
       count(*) FILTER (WHERE coalesce(passenger_count, 0) = 0 AND imputed_passenger_count IS NOT NULL) AS passengers_imputed,
       count(*) FILTER (WHERE imputed_passenger_count IS NULL) AS passengers_missing,
       count(*) FILTER (WHERE coalesce(trip_distance, 0) = 0) AS distance_imputed,
       count(*) FILTER (WHERE coalesce(trip_distance, 0) = 0 AND imputed_trip_distance = 0) AS distance_default_zero,
       count(*) FILTER (WHERE coalesce(imputed_passenger_count NOT BETWEEN 1 AND 10, false)
                           OR coalesce(imputed_trip_distance < 0.01, false)) AS out_of_range
FROM silver WHERE pickup_datetime IS NOT NULL
GROUP BY ALL"""

_CHECK_ROWS = """
checks AS (
    SELECT service_type, 'unique' AS check_name, 'trip_id' AS column_name,
           coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failing_rows
    FROM (SELECT service_type, trip_id, count(*) AS n FROM silver WHERE trip_id IS NOT NULL GROUP BY ALL) GROUP BY service_type
    UNION ALL
    SELECT service_type, 'not_null', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM silver GROUP BY service_type
    UNION ALL
    SELECT service_type, 'not_null', 'imputed_passenger_count', count(*) FILTER (WHERE imputed_passenger_count IS NULL)
    FROM silver GROUP BY service_type
    UNION ALL
    SELECT service_type, 'not_null', 'imputed_trip_distance', count(*) FILTER (WHERE imputed_trip_distance IS NULL)
    FROM silver GROUP BY service_type
    UNION ALL
    SELECT service_type, 'range', 'imputed_passenger_count',
           count(*) FILTER (WHERE imputed_passenger_count NOT BETWEEN 1 AND 10) FROM silver GROUP BY service_type
    UNION ALL
    SELECT service_type, 'range', 'imputed_trip_distance',
           count(*) FILTER (WHERE imputed_trip_distance < 0.01) FROM silver GROUP BY service_type
)
SELECT service_type, check_name, column_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed
FROM checks"""

ORACLE_SQL["silver_quality_checks"] = _SILVER_BOTH + "," + _CHECK_ROWS
ORACLE_SQL["run_month"] = (
    "WITH "
    + silver_ctes(YELLOW, "y", "file_month <= '2025-11'")
    + ","
    + silver_ctes(GREEN, "g", "file_month <= '2025-11'")
    + """,
silver AS (
    SELECT 'Yellow' AS service_type, trip_id, imputed_passenger_count, imputed_trip_distance FROM y_silver
    UNION ALL
    SELECT 'Green', trip_id, imputed_passenger_count, imputed_trip_distance FROM g_silver
),"""
    + _CHECK_ROWS
)

ORACLE_SQL["quality_check_failures"] = _SILVER_BOTH + """
SELECT service_type, trip_id, 'unique' AS check_name, 'trip_id' AS column_name, trip_id AS value
FROM silver WHERE trip_id IN (SELECT trip_id FROM silver s2 WHERE s2.trip_id IS NOT NULL AND s2.service_type = silver.service_type
                              GROUP BY trip_id HAVING count(*) > 1)
UNION ALL
SELECT service_type, trip_id, 'not_null', 'trip_id', NULL FROM silver WHERE trip_id IS NULL
UNION ALL
SELECT service_type, trip_id, 'not_null', 'imputed_passenger_count', NULL FROM silver WHERE imputed_passenger_count IS NULL
UNION ALL
SELECT service_type, trip_id, 'not_null', 'imputed_trip_distance', NULL FROM silver WHERE imputed_trip_distance IS NULL
UNION ALL
SELECT service_type, trip_id, 'range', 'imputed_passenger_count', CAST(imputed_passenger_count AS VARCHAR)
FROM silver WHERE imputed_passenger_count NOT BETWEEN 1 AND 10
UNION ALL
SELECT service_type, trip_id, 'range', 'imputed_trip_distance', CAST(imputed_trip_distance AS VARCHAR)
FROM silver WHERE imputed_trip_distance < 0.01"""


# -- raw-file diagnostics -------------------------------------------------------------------


def _per_service(body) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({body(spec)})" for spec in (YELLOW, GREEN))


ORACLE_SQL["scan_trip_month"] = _per_service(
    lambda s: f"SELECT '{s.label}' AS service_type, file_month, count(*) AS raw_rows,"
    f" count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows,"
    f" count(*) FILTER (WHERE {s.pickup_col} IS NULL) AS null_pickup_rows,"
    f" count(*) FILTER (WHERE {_in_file_month(s.pickup_col)} OR {_in_file_month(s.dropoff_col)}) AS in_month_rows,"
    f" count(cbd_congestion_fee) = 0 AS cbd_fee_missing FROM {s.table} GROUP BY file_month"
)

ORACLE_SQL["trip_surrogate_keys"] = _per_service(
    lambda s: f"SELECT '{s.label}' AS service_type, {_trip_id(s)} AS trip_id, file_month, count(*) AS raw_rows"
    f" FROM {s.table} GROUP BY ALL"
)


def _codes(s: ServiceSpec) -> str:
    cols = [("vendor", "VendorID", VENDOR_LABELS, VENDOR_OTHER), ("rate_code", "RatecodeID", RATE_CODE_LABELS, RATE_CODE_OTHER),
            ("payment_type", "payment_type", PAYMENT_TYPE_LABELS, PAYMENT_TYPE_OTHER)]
    if s.has_trip_type:
        cols.append(("trip_type", "trip_type", TRIP_TYPE_LABELS, TRIP_TYPE_OTHER))
    return " UNION ALL ".join(
        f"SELECT '{s.label}' AS service_type, '{name}' AS code_column, CAST({c} AS BIGINT) AS code,"
        f" {_case(c, labels, other)} AS label, count(*) AS rows FROM {s.table} GROUP BY ALL"
        for name, c, labels, other in cols
    )


ORACLE_SQL["decode_trip_codes"] = _per_service(_codes)


def _amounts(s: ServiceSpec) -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.label}' AS service_type, file_month, '{c}' AS amount_column,"
        f" CAST(sum({_cents(c)}) AS DOUBLE) / 100 AS raw_sum,"
        f" CAST(sum(abs({_cents(c)})) AS DOUBLE) / 100 AS clean_sum,"
        f" count(*) FILTER (WHERE {c} < 0) AS negative_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows"
        f" FROM {s.table} GROUP BY file_month"
        for c in s.money_columns
    )


ORACLE_SQL["clean_trip_amounts"] = _per_service(_amounts)

ORACLE_SQL["route_median_distance"] = _per_service(
    lambda s: "WITH " + silver_ctes(s, "x") + f"\nSELECT '{s.label}' AS service_type, file_month, pickup_location_id,"
    " dropoff_location_id, route_median AS median_distance, positive_trips FROM x_route"
)

ORACLE_SQL["global_trip_medians"] = (
    "WITH "
    + silver_ctes(YELLOW, "y")
    + ","
    + silver_ctes(GREEN, "g")
    + """,
months AS (SELECT file_month FROM yellow_tripdata UNION SELECT file_month FROM green_tripdata)
SELECT 'Yellow' AS service_type, m.file_month, y.med_pax AS median_passengers, y.med_dist AS median_distance,
       coalesce(y.batch_rows, 0) AS batch_rows
FROM months m LEFT JOIN y_glob y USING (file_month)
UNION ALL
SELECT 'Green', m.file_month, g.med_pax, g.med_dist, coalesce(g.batch_rows, 0)
FROM months m LEFT JOIN g_glob g USING (file_month)"""
)


def _raw_cols(s: ServiceSpec) -> str:
    return ", ".join(f.name for f in s.raw_schema.fields if f.name != "file_month")


ORACLE_SQL["duplicate_trip_keys"] = _per_service(
    lambda s: "WITH " + silver_ctes(s, "x") + f"""
, v AS (SELECT file_month, {_trip_id(s)} AS trip_id, {_raw_cols(s)}, count(*) AS n,
               bool_or(total_amount < 0) AS neg
        FROM x_adm GROUP BY ALL)
SELECT '{s.label}' AS service_type, file_month, trip_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_versions,
       coalesce(bool_or(neg), false) AS has_negative_total
FROM v GROUP BY file_month, trip_id HAVING sum(n) >= 2"""
)

ORACLE_SQL["dropped_raw_rows"] = _per_service(
    lambda s: f"""SELECT * FROM (
SELECT '{s.label}' AS service_type, file_month,
       CASE WHEN VendorID IS NULL THEN 'null_vendor' ELSE 'outside_month' END AS reason, count(*) AS dropped_rows
FROM {s.table}
WHERE VendorID IS NULL OR NOT ({_in_file_month(s.pickup_col)} OR {_in_file_month(s.dropoff_col)})
GROUP BY ALL
UNION ALL
SELECT '{s.label}', file_month, 'duplicate', CAST(sum(n - 1) AS BIGINT)
FROM (SELECT file_month, {_trip_id(s)} AS trip_id, count(*) AS n FROM {s.table}
      WHERE VendorID IS NOT NULL AND ({_in_file_month(s.pickup_col)} OR {_in_file_month(s.dropoff_col)})
      GROUP BY ALL)
GROUP BY file_month HAVING sum(n - 1) > 0)"""
)


def _late(s: ServiceSpec) -> str:
    order_cols = [c for c in s.silver_columns if c not in ("trip_id", "imputed_passenger_count", "imputed_trip_distance")]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in order_cols)
    return "WITH " + silver_ctes(s, "x") + f"""
, kept AS (SELECT * FROM x_std QUALIFY row_number() OVER (PARTITION BY file_month, trip_id ORDER BY {order}) = 1),
l AS (SELECT file_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, total_amount FROM kept)
SELECT '{s.label}' AS service_type, file_month, pickup_month, count(*) AS late_trips,
       CAST(sum({_cents('total_amount')}) AS DOUBLE) / 100 AS late_revenue
FROM l WHERE pickup_month IS DISTINCT FROM file_month GROUP BY ALL"""


ORACLE_SQL["late_trip_reconciliation"] = _per_service(_late)

ORACLE_SQL["refund_rows_summary"] = _per_service(
    lambda s: f"""
WITH t AS (
    SELECT file_month, VendorID, {s.pickup_col}, {s.dropoff_col}, PULocationID, DOLocationID,
           count(*) FILTER (WHERE total_amount < 0) AS neg, coalesce(bool_or(total_amount > 0), false) AS pos,
           sum(CASE WHEN total_amount < 0 THEN {_cents('total_amount')} END) AS neg_cents
    FROM {s.table} GROUP BY ALL
)
SELECT '{s.label}' AS service_type, file_month, CAST(sum(neg) AS BIGINT) AS negative_rows,
       CAST(sum(CASE WHEN pos THEN neg ELSE 0 END) AS BIGINT) AS reversal_rows,
       CAST(sum(neg) - sum(CASE WHEN pos THEN neg ELSE 0 END) AS BIGINT) AS lone_refund_rows,
       CAST(sum(neg_cents) AS DOUBLE) / 100 AS negative_total
FROM t WHERE neg > 0 GROUP BY file_month"""
)

ORACLE_SQL["cross_file_resends"] = _per_service(
    lambda s: f"""
WITH r AS (
    SELECT {_trip_id(s)} AS trip_id, file_month, total_amount,
           {_in_file_month(s.pickup_col)} OR {_in_file_month(s.dropoff_col)} AS admitted
    FROM {s.table} WHERE VendorID IS NOT NULL
),
f AS (SELECT trip_id, file_month, bool_or(admitted) AS admitted FROM r GROUP BY ALL),
a AS (SELECT trip_id, count(DISTINCT coalesce(CAST(total_amount AS VARCHAR), '<null>')) AS versions FROM r GROUP BY trip_id)
SELECT '{s.label}' AS service_type, f.trip_id, min(file_month) AS first_file, max(file_month) AS last_file,
       count(*) AS files, any_value(a.versions) > 1 AS amounts_differ, arg_max(admitted, file_month) AS last_admitted
FROM f JOIN a USING (trip_id)
GROUP BY f.trip_id HAVING count(*) >= 2"""
)

ORACLE_SQL["zone_lookup_load"] = (
    "SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones"
)

# -- stored-table and export summaries -------------------------------------------------

_ALL_HIST = (
    trips_ctes()
    + ","
    + _daily(HIST)
    + ","
    + _hourly(HIST)
    + ","
    + _monthly(HIST, None)
    + ","
    + _geo(HIST, None)
    + ","
    + _flow(HIST, None)
)

ORACLE_SQL["backfill_all_months"] = _ALL_HIST + """
SELECT 'yellow_silver' AS table_name, count(*) AS stored_rows FROM y_silver
UNION ALL SELECT 'green_silver', count(*) FROM g_silver
UNION ALL SELECT 'fct_daily_distribution', count(*) FROM daily
UNION ALL SELECT 'fct_hourly_distribution', count(*) FROM hourly
UNION ALL SELECT 'fct_monthly_revenue', count(*) FROM monthly
UNION ALL SELECT 'fct_geo_distribution', count(*) FROM geo
UNION ALL SELECT 'fct_revenue_flow', count(*) FROM flow"""

ORACLE_SQL["export_report_datasets"] = _ALL_HIST + """,
hourly_months AS (SELECT DISTINCT service_type, pickup_hour FROM hourly)
SELECT 'daily_data' AS dataset, count(*) AS rows_written, CAST(3 AS INTEGER) AS columns_written
FROM daily WHERE year(pickup_day) <> 2023
UNION ALL SELECT 'hourly_data', (SELECT count(*) FROM hourly) + (SELECT count(*) FROM hourly_months), CAST(7 AS INTEGER)
UNION ALL SELECT 'latest_kpis', (SELECT count(*) FROM monthly), CAST(12 AS INTEGER)
UNION ALL SELECT 'geo_data', (SELECT count(*) FROM geo), CAST(7 AS INTEGER)
UNION ALL SELECT 'revenue_sources_data', (SELECT count(*) FROM flow), CAST(5 AS INTEGER)"""
