"""DuckDB SQL stating what the queries return, for tests.

Each constant is one SELECT over the landed tables ``trip_records``,
``landed_files`` and ``zone_lookup`` (registered as views), written from the
query definitions rather than from the Spark code. Tests run them in DuckDB
and compare with the Spark results. Rounding uses the same exact integer
arithmetic: amounts become integer cents, and a rounded ratio is
``(2|n| + |d|) // (2|d|)`` with the sign restored.
"""

from __future__ import annotations

from tripcraft.config import REQUIRED_TRIP_COLUMNS


def _rr(num: str, den: str, places: int, num_scale: int = 0) -> str:
    shift = places - num_scale
    n = f"(({num}) * {10 ** shift})" if shift > 0 else f"({num})"
    d = f"(({den}) * {10 ** (-shift)})" if shift < 0 else f"({den})"
    return (
        f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
        f" * ((abs({n}) * 2 + abs({d})) // (abs({d}) * 2)) / {10 ** places} END)"
    )


def _c(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS BIGINT)"


def _r2(x: str) -> str:
    return f"(round(({x}) * 100) / 100)"


def _mean2(x: str) -> str:
    return _rr(f"sum({_c(x)})", f"count({x})", 2, 2)


_REQ = "[" + ", ".join(f"'{c}'" for c in REQUIRED_TRIP_COLUMNS) + "]"
_RAW_COLS = ", ".join(REQUIRED_TRIP_COLUMNS + ("file_id",))
_SECS = "((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000)"

RULES = {
    1: "tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'",
    2: "fare_amount > 0",
    3: "trip_distance > 0",
    4: "tpep_dropoff_datetime > tpep_pickup_datetime",
    5: "fare_amount <= 500",
    6: "trip_distance <= 100",
    7: "total_amount >= fare_amount",
    8: "NOT (trip_distance >= 0.5 AND total_amount / trip_distance > 200)",
}


def _staged_select(rules: tuple[int, ...]) -> str:
    where = " AND ".join(f"({RULES[n]})" for n in rules)
    dur = _rr(_SECS, "60", 2)
    return f"""
SELECT CAST(VendorID AS BIGINT) AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS pickup_day_of_week,
  CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month,
  CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
  {dur} AS trip_duration_minutes,
  passenger_count, {_r2('trip_distance')} AS trip_distance_miles, RatecodeID AS rate_code_id,
  store_and_fwd_flag, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type,
  {_r2('fare_amount')} AS fare_amount, {_r2('extra')} AS extra, {_r2('mta_tax')} AS mta_tax,
  {_r2('tip_amount')} AS tip_amount, {_r2('tolls_amount')} AS tolls_amount,
  {_r2('improvement_surcharge')} AS improvement_surcharge, {_r2('total_amount')} AS total_amount,
  {_r2('congestion_surcharge')} AS congestion_surcharge, {_r2('Airport_fee')} AS airport_fee,
  {_r2('cbd_congestion_fee')} AS cbd_congestion_fee,
  coalesce(PULocationID IN (132, 138), false) AS is_airport_pickup,
  coalesce(payment_type = 1, false) AS is_credit_card,
  coalesce(dayofweek(tpep_pickup_datetime) + 1 IN (1, 7), false) AS is_weekend
FROM raw WHERE {where}"""


# Shared models: manifest verdicts, current files, raw, staged and fact trips,
# zones and calendar, as CTEs every statement starts from.
MODELS_CTE = f"""
WITH files AS (SELECT DISTINCT file_id, file_name, file_month, landed_at, column_names FROM landed_files),
validated AS (
  SELECT file_id, file_name, file_month, landed_at,
    list_filter({_REQ}, lambda c: NOT list_contains(column_names, c)) AS missing_columns,
    list_filter(column_names, lambda c: NOT list_contains({_REQ}, c)) AS extra_columns,
    len(list_filter({_REQ}, lambda c: NOT list_contains(column_names, c))) = 0 AS is_valid,
    coalesce(regexp_full_match(file_month, '2025-(0[1-9]|1[0-2])'), false) AS in_year
  FROM files),
current_files AS (
  SELECT file_id, file_month, CAST(substr(file_month, 6, 2) AS BIGINT) AS month FROM (
    SELECT *, row_number() OVER (PARTITION BY file_month ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM validated WHERE is_valid AND in_year) WHERE rn = 1),
raw AS (
  SELECT {_RAW_COLS}, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
  FROM trip_records WHERE file_id IN (SELECT file_id FROM current_files)),
stg AS ({_staged_select(tuple(range(1, 9)))}),
fact AS (
  SELECT pickup_location_id, dropoff_location_id, pickup_date, pickup_datetime, dropoff_datetime, pickup_hour,
    pickup_day_of_week, pickup_month, pickup_year, trip_duration_minutes, trip_distance_miles, passenger_count,
    rate_code_id, payment_type, fare_amount, tip_amount, tolls_amount, total_amount, extra, mta_tax,
    improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee,
    ({_c('fare_amount')} + coalesce({_c('tip_amount')}, 0)) / 100 AS fare_plus_tip,
    CASE WHEN {_c('trip_distance_miles')} > 0 THEN {_rr(_c('total_amount'), _c('trip_distance_miles'), 2)} END AS revenue_per_mile,
    CASE WHEN {_c('trip_duration_minutes')} > 0 THEN {_rr(_c('total_amount') + ' * 60', _c('trip_duration_minutes'), 2)} END AS revenue_per_hour,
    is_airport_pickup, is_credit_card, is_weekend, vendor_id
  FROM stg),
raw_zones AS (
  SELECT CAST(LocationID AS BIGINT) AS LocationID,
    CASE WHEN Borough IN ('N/A', '') THEN NULL ELSE Borough END AS Borough,
    CASE WHEN Zone IN ('N/A', '') THEN NULL ELSE Zone END AS Zone,
    CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
  FROM zone_lookup),
stg_zones AS (
  SELECT LocationID AS location_id, coalesce(Borough, 'Unknown') AS borough, coalesce(Zone, 'Unknown') AS zone_name, service_zone
  FROM raw_zones WHERE LocationID IS NOT NULL),
dim_zone AS (
  SELECT location_id, zone_name, borough, service_zone, coalesce(location_id IN (132, 138), false) AS is_airport FROM stg_zones),
zone_one AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY location_id
    ORDER BY zone_name ASC NULLS FIRST, borough ASC NULLS FIRST, service_zone ASC NULLS FIRST) AS rn FROM dim_zone) WHERE rn = 1),
dim_date AS (
  SELECT date_id, CAST(year(date_id) AS BIGINT) AS year, CAST(month(date_id) AS BIGINT) AS month_num,
    strftime(date_id, '%B') AS month_name, strftime(date_id, '%b') AS month_short,
    CAST(quarter(date_id) AS BIGINT) AS quarter,
    CAST((dayofyear(date_id) + 7 - (dayofweek(date_id) + 1)) // 7 AS BIGINT) AS week_of_year,
    CAST(dayofyear(date_id) AS BIGINT) AS day_of_year, CAST(day(date_id) AS BIGINT) AS day_of_month,
    CAST(dayofweek(date_id) + 1 AS BIGINT) AS day_of_week_num,
    strftime(date_id, '%A') AS day_name, strftime(date_id, '%a') AS day_short,
    dayofweek(date_id) IN (0, 6) AS is_weekend,
    CASE WHEN dayofweek(date_id) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date_id))
"""

VALIDATE_LANDED_FILES_SQL = MODELS_CTE + "SELECT file_id, file_name, file_month, landed_at, missing_columns, extra_columns, is_valid, in_year FROM validated"

INGEST_TRIP_MONTHS_SQL = MODELS_CTE + "SELECT * FROM raw"

LOAD_MONTH_STATUS_SQL = MODELS_CTE + """,
months AS (SELECT CAST(range AS BIGINT) AS month FROM range(1, 13)),
per_month AS (
  SELECT CAST(substr(file_month, 6, 2) AS BIGINT) AS month, count(*) AS landed,
    count(DISTINCT CASE WHEN NOT is_valid THEN file_id END) AS rejected_files
  FROM validated WHERE in_year GROUP BY 1),
rows_per_file AS (SELECT file_id, count(*) AS n FROM trip_records WHERE file_id IN (SELECT file_id FROM current_files) GROUP BY 1),
s AS (
  SELECT m.month, c.file_id,
    CASE WHEN c.file_id IS NOT NULL THEN 'loaded' WHEN coalesce(p.landed, 0) > 0 THEN 'failed' ELSE 'missing' END AS status,
    CAST(coalesce(p.rejected_files, 0) AS BIGINT) AS rejected_files, CAST(coalesce(r.n, 0) AS BIGINT) AS rows_loaded
  FROM months m LEFT JOIN per_month p USING (month) LEFT JOIN current_files c ON c.month = m.month
  LEFT JOIN rows_per_file r ON r.file_id = c.file_id)
SELECT *, CAST(sum(rows_loaded) OVER () AS BIGINT) AS table_rows FROM s"""

INGEST_ZONE_LOOKUP_SQL = MODELS_CTE + "SELECT * FROM raw_zones"
STAGE_TRIPS_SQL = MODELS_CTE + "SELECT * FROM stg"
STAGE_TRIPS_BASIC_SQL = MODELS_CTE + f", basic AS ({_staged_select((1, 2, 3, 4, 5, 6))}) SELECT * FROM basic"
BUILD_FACT_TRIPS_SQL = MODELS_CTE + "SELECT * FROM fact"
STAGE_ZONES_SQL = MODELS_CTE + "SELECT * FROM stg_zones"
STAGE_ZONES_UNFILLED_SQL = MODELS_CTE + "SELECT LocationID AS location_id, Borough AS borough, Zone AS zone_name, service_zone FROM raw_zones WHERE LocationID IS NOT NULL"
BUILD_DIM_ZONE_SQL = MODELS_CTE + "SELECT * FROM dim_zone"

_FIRST_FAILED = "CASE " + " ".join(f"WHEN NOT coalesce(({RULES[n]}), false) THEN {n}" for n in range(1, 9)) + " ELSE 0 END"

CLEANING_RULE_DROPS_SQL = MODELS_CTE + f""",
rules AS (SELECT * FROM (VALUES (0, 'kept'), (1, 'year'), (2, 'positive_fare'), (3, 'positive_distance'),
  (4, 'dropoff_after_pickup'), (5, 'fare_cap'), (6, 'distance_cap'), (7, 'total_covers_fare'), (8, 'revenue_per_mile')) t(rule, rule_name)),
counts AS (SELECT {_FIRST_FAILED} AS rule, count(*) AS trips FROM raw GROUP BY 1)
SELECT CAST(r.rule AS BIGINT) AS rule, r.rule_name, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips FROM rules r LEFT JOIN counts c USING (rule)"""

MART_HOURLY_DEMAND_SQL = MODELS_CTE + f""",
g AS (
  SELECT f.pickup_hour, f.pickup_day_of_week, d.day_name, d.day_type, f.pickup_month, d.month_name, f.pickup_location_id,
    count(*) AS total_trips, sum({_c('f.total_amount')}) AS rev_s,
    {_mean2('f.total_amount')} AS avg_revenue_per_trip, {_mean2('f.revenue_per_hour')} AS avg_revenue_per_hour,
    {_mean2('f.trip_distance_miles')} AS avg_distance_miles, {_mean2('f.trip_duration_minutes')} AS avg_duration_minutes
  FROM fact f LEFT JOIN dim_date d ON d.date_id = f.pickup_date
  GROUP BY ALL)
SELECT g.pickup_hour, g.pickup_day_of_week, g.day_name, g.day_type, g.pickup_month, g.month_name, g.pickup_location_id,
  z.zone_name AS pickup_zone, z.borough AS pickup_borough, CAST(g.total_trips AS BIGINT) AS total_trips, g.rev_s / 100 AS total_revenue,
  g.avg_revenue_per_trip, g.avg_revenue_per_hour, g.avg_distance_miles, g.avg_duration_minutes,
  {_rr('g.total_trips * 100', 'sum(g.total_trips) OVER ()', 4)} AS demand_pct_of_total
FROM g LEFT JOIN zone_one z ON z.location_id = g.pickup_location_id"""

MART_REVENUE_EFFICIENCY_SQL = MODELS_CTE + f"""
SELECT f.pickup_hour, f.pickup_month, d.month_name, d.day_type, z.borough, CAST(count(*) AS BIGINT) AS total_trips,
  {_mean2('f.revenue_per_hour')} AS avg_revenue_per_hour, {_mean2('f.revenue_per_mile')} AS avg_revenue_per_mile,
  {_mean2('f.total_amount')} AS avg_revenue_per_trip, sum({_c('f.total_amount')}) / 100 AS total_revenue,
  {_mean2('f.tip_amount')} AS avg_tip, {_rr('count(*) FILTER (WHERE f.tip_amount > 0) * 100', 'count(*)', 1)} AS pct_trips_with_tip,
  {_mean2('f.trip_distance_miles')} AS avg_distance, {_mean2('f.trip_duration_minutes')} AS avg_duration_minutes,
  {_rr('sum(' + _c('coalesce(f.cbd_congestion_fee, 0)') + ')', 'count(*)', 2, 2)} AS avg_cbd_fee,
  sum({_c('coalesce(f.cbd_congestion_fee, 0)')}) / 100 AS total_cbd_fees_collected
FROM fact f LEFT JOIN dim_date d ON d.date_id = f.pickup_date LEFT JOIN zone_one z ON z.location_id = f.pickup_location_id
GROUP BY f.pickup_hour, f.pickup_month, d.month_name, d.day_type, z.borough"""

_ROUTES = f"""
routes AS (
  SELECT f.pickup_location_id, f.dropoff_location_id, pz.zone_name AS pickup_zone, pz.borough AS pickup_borough,
    dz.zone_name AS dropoff_zone, dz.borough AS dropoff_borough,
    coalesce(pz.borough = dz.borough, false) AS is_same_borough,
    coalesce(pz.is_airport OR dz.is_airport, false) AS is_airport_route,
    CAST(count(*) AS BIGINT) AS total_trips, {_mean2('f.total_amount')} AS avg_revenue_per_trip,
    sum({_c('f.total_amount')}) / 100 AS total_revenue, {_mean2('f.revenue_per_mile')} AS avg_revenue_per_mile,
    {_mean2('f.trip_distance_miles')} AS avg_distance_miles, {_mean2('f.trip_duration_minutes')} AS avg_duration_minutes,
    {_mean2('f.tip_amount')} AS avg_tip
  FROM fact f LEFT JOIN zone_one pz ON pz.location_id = f.pickup_location_id
  LEFT JOIN zone_one dz ON dz.location_id = f.dropoff_location_id
  GROUP BY ALL HAVING count(*) >= 100)"""

MART_ROUTE_ANALYSIS_SQL = MODELS_CTE + "," + _ROUTES + " SELECT * FROM routes"

_ZONE_KPIS = f"""
peaks AS (
  SELECT pickup_location_id, pickup_hour AS peak_hour, n AS peak_hour_trips FROM (
    SELECT pickup_location_id, pickup_hour, count(*) AS n,
      row_number() OVER (PARTITION BY pickup_location_id ORDER BY count(*) DESC, pickup_hour ASC) AS rn
    FROM fact GROUP BY 1, 2) WHERE rn = 1),
zs AS (
  SELECT pickup_location_id, count(*) AS n,
    sum({_c('total_amount')}) AS trip_s, count(total_amount) AS trip_n,
    sum({_c('revenue_per_mile')}) AS rpm_s, count(revenue_per_mile) AS rpm_n,
    sum({_c('revenue_per_hour')}) AS rph_s, count(revenue_per_hour) AS rph_n,
    {_mean2('fare_amount')} AS avg_fare, {_mean2('tip_amount')} AS avg_tip,
    {_mean2('trip_distance_miles')} AS avg_distance_miles, {_mean2('trip_duration_minutes')} AS avg_duration_minutes,
    count(*) FILTER (WHERE is_credit_card) AS cc, count(*) FILTER (WHERE is_airport_pickup) AS ap
  FROM fact GROUP BY 1),
zs2 AS (
  SELECT *, trip_s / trip_n / 100 AS mean_total, (rpm_s / rpm_n / 100) * (rph_s / rph_n / 100) / 100 AS eff FROM zs),
zone_kpis AS (
  SELECT s.pickup_location_id AS zone_id, z.zone_name, z.borough, z.service_zone, z.is_airport,
    CAST(s.n AS BIGINT) AS total_trips, s.trip_s / 100 AS total_revenue,
    {_rr('s.trip_s', 's.trip_n', 2, 2)} AS avg_revenue_per_trip, {_rr('s.rpm_s', 's.rpm_n', 2, 2)} AS avg_revenue_per_mile,
    {_rr('s.rph_s', 's.rph_n', 2, 2)} AS avg_revenue_per_hour, s.avg_fare, s.avg_tip, s.avg_distance_miles, s.avg_duration_minutes,
    {_rr('s.cc * 100', 's.n', 1)} AS pct_credit_card, {_rr('s.ap * 100', 's.n', 1)} AS pct_airport_trips,
    {_rr('CAST(s.rpm_s AS HUGEINT) * s.rph_s', 'CAST(s.rpm_n AS HUGEINT) * s.rph_n', 2, 6)} AS zone_efficiency_score,
    round(((s.n / max(s.n) OVER ()) * 0.5
      + (CASE WHEN max(s.mean_total) OVER () <> 0 THEN s.mean_total / max(s.mean_total) OVER () END) * 0.3
      + (CASE WHEN max(s.eff) OVER () <> 0 THEN s.eff / max(s.eff) OVER () END) * 0.2) * 100 * 10) / 10 AS fleet_priority_score,
    {_rr('p.peak_hour_trips * 24', 's.n', 2)} AS peak_load_factor,
    {_rr('s.n * count(*) OVER ()', 'sum(s.n) OVER ()', 2)} AS zone_utilization_proxy,
    CAST(p.peak_hour AS BIGINT) AS peak_hour
  FROM zs2 s LEFT JOIN zone_one z ON z.location_id = s.pickup_location_id
  LEFT JOIN peaks p ON p.pickup_location_id IS NOT DISTINCT FROM s.pickup_location_id)"""

MART_ZONE_KPIS_SQL = MODELS_CTE + "," + _ZONE_KPIS + " SELECT * FROM zone_kpis"

PEAK_HOUR_BY_ZONE_SQL = MODELS_CTE + "," + _ZONE_KPIS.split("zs AS (")[0].rstrip().rstrip(",") + """
SELECT pickup_location_id, CAST(peak_hour AS BIGINT) AS peak_hour, CAST(peak_hour_trips AS BIGINT) AS peak_hour_trips FROM peaks"""

AIRPORT_REVENUE_COMPARISON_SQL = MODELS_CTE + f""",
a AS (SELECT sum({_c('total_amount')}) FILTER (WHERE is_airport_pickup) AS a_s, count(total_amount) FILTER (WHERE is_airport_pickup) AS a_n,
  sum({_c('total_amount')}) FILTER (WHERE NOT is_airport_pickup) AS o_s, count(total_amount) FILTER (WHERE NOT is_airport_pickup) AS o_n FROM fact)
SELECT a_s / a_n / 100 AS airport_avg, o_s / o_n / 100 AS non_airport_avg FROM a WHERE a_n > 0 AND o_n > 0"""

CHECK_AIRPORT_PREMIUM_SQL = "SELECT * FROM (" + AIRPORT_REVENUE_COMPARISON_SQL + ") WHERE airport_avg <= non_airport_avg"

AIRPORT_VS_CITYWIDE_REVENUE_SQL = MODELS_CTE + f""",
a AS (SELECT count(*) FILTER (WHERE is_airport_pickup) AS airport_trips,
  sum({_c('total_amount')}) FILTER (WHERE is_airport_pickup) AS a_s, count(total_amount) FILTER (WHERE is_airport_pickup) AS a_n,
  sum({_c('total_amount')}) AS c_s, count(total_amount) AS c_n FROM fact)
SELECT CAST(airport_trips AS BIGINT) AS airport_trips, {_rr('a_s', 'a_n', 2, 2)} AS airport_avg_revenue_per_trip,
  {_rr('c_s', 'c_n', 2, 2)} AS citywide_avg_revenue_per_trip,
  CASE WHEN a_n > 0 THEN {_rr('CAST(a_s AS HUGEINT) * c_n', 'CAST(a_n AS HUGEINT) * c_s', 2)} END AS airport_multiple FROM a"""

EVENING_PEAK_SHARE_SQL = MODELS_CTE + f"""
SELECT CAST(count(*) FILTER (WHERE pickup_hour IN (17, 18)) AS BIGINT) AS peak_trips, CAST(count(*) AS BIGINT) AS total_trips,
  {_rr('count(*) FILTER (WHERE pickup_hour IN (17, 18)) * 100', 'count(*)', 2)} AS peak_share_pct FROM fact"""

BOROUGH_SHARE_AND_PREMIUM_SQL = MODELS_CTE + f""",
b AS (SELECT z.borough, count(*) AS n, sum({_c('f.revenue_per_mile')}) AS s, count(f.revenue_per_mile) AS c
  FROM fact f LEFT JOIN zone_one z ON z.location_id = f.pickup_location_id GROUP BY 1),
m AS (SELECT *, max(CASE WHEN borough = 'Manhattan' THEN s END) OVER () AS ms, max(CASE WHEN borough = 'Manhattan' THEN c END) OVER () AS mc FROM b)
SELECT borough, CAST(n AS BIGINT) AS total_trips, {_rr('n * 100', 'sum(n) OVER ()', 2)} AS pct_of_trips,
  {_rr('s', 'c', 2, 2)} AS avg_revenue_per_mile,
  CASE WHEN c > 0 AND mc > 0 THEN {_rr('(CAST(s AS HUGEINT) * mc - CAST(ms AS HUGEINT) * c) * 100', 'CAST(ms AS HUGEINT) * c', 1)} END AS premium_vs_manhattan_pct
FROM m"""

HOUR_BY_WEEKDAY_HEATMAP_SQL = MODELS_CTE + """,
h AS (SELECT CAST(range AS BIGINT) AS pickup_hour FROM range(0, 24))
SELECT h.pickup_hour""" + "".join(
    f", CAST(count(f.pickup_hour) FILTER (WHERE f.pickup_day_of_week = {d}) AS BIGINT) AS {name}"
    for d, name in ((1, "sunday"), (2, "monday"), (3, "tuesday"), (4, "wednesday"), (5, "thursday"), (6, "friday"), (7, "saturday"))
) + " FROM h LEFT JOIN fact f ON f.pickup_hour = h.pickup_hour GROUP BY h.pickup_hour"

WEEKDAY_WEEKEND_HOURLY_CURVE_SQL = MODELS_CTE + f""",
days AS (SELECT day_type, count(*) AS days FROM dim_date GROUP BY 1),
grid AS (SELECT CAST(h.range AS BIGINT) AS pickup_hour, d.day_type, d.days FROM range(0, 24) h, days d),
t AS (SELECT f.pickup_hour, d.day_type, count(*) AS trips FROM fact f JOIN dim_date d ON d.date_id = f.pickup_date GROUP BY 1, 2)
SELECT g.pickup_hour, g.day_type, CAST(coalesce(t.trips, 0) AS BIGINT) AS trips, CAST(g.days AS BIGINT) AS days,
  {_rr('coalesce(t.trips, 0)', 'g.days', 2)} AS avg_trips_per_day
FROM grid g LEFT JOIN t USING (pickup_hour, day_type)"""

DAILY_TRIP_SERIES_SQL = MODELS_CTE + f""",
t AS (SELECT pickup_date, count(*) AS trips, sum({_c('total_amount')}) AS s FROM fact GROUP BY 1)
SELECT d.date_id, d.day_type, CAST(coalesce(t.trips, 0) AS BIGINT) AS trips, coalesce(t.s, 0) / 100 AS revenue
FROM dim_date d LEFT JOIN t ON t.pickup_date = d.date_id"""

MONTHLY_REVENUE_SUMMARY_SQL = MODELS_CTE + f"""
SELECT pickup_month, strftime(make_date(2025, CAST(pickup_month AS INTEGER), 1), '%B') AS month_name, CAST(count(*) AS BIGINT) AS total_trips,
  sum({_c('total_amount')}) / 100 AS total_revenue, {_mean2('total_amount')} AS avg_revenue_per_trip,
  sum({_c('coalesce(cbd_congestion_fee, 0)')}) / 100 AS total_cbd_fees FROM fact GROUP BY 1"""

CBD_FEE_IMPACT_SQL = MODELS_CTE + f"""
SELECT CASE WHEN cbd_congestion_fee > 0 THEN 'charged' ELSE 'not_charged' END AS fee_group, CAST(count(*) AS BIGINT) AS trips,
  sum({_c('coalesce(cbd_congestion_fee, 0)')}) / 100 AS total_fees, {_mean2('trip_duration_minutes')} AS avg_duration_minutes,
  {_mean2('total_amount')} AS avg_revenue_per_trip FROM fact GROUP BY 1"""

NULL_PROFILE_SQL = MODELS_CTE + """
SELECT count(*) FILTER (WHERE VendorID IS NULL) AS null_VendorID, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_dropoff, count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
  count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance, count(*) FILTER (WHERE fare_amount IS NULL) AS null_fare,
  count(*) FILTER (WHERE tip_amount IS NULL) AS null_tip, count(*) FILTER (WHERE total_amount IS NULL) AS null_total,
  count(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_zone, count(*) FILTER (WHERE DOLocationID IS NULL) AS null_dropoff_zone,
  count(*) FILTER (WHERE Airport_fee IS NULL) AS null_airport_fee, count(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS null_cbd_fee,
  count(*) AS total_rows FROM raw"""

NULL_PROFILE_BY_VENDOR_SQL = MODELS_CTE + f"""
SELECT VendorID, CAST(count(*) AS BIGINT) AS total_trips, CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passengers,
  CAST(count(*) FILTER (WHERE Airport_fee IS NULL) AS BIGINT) AS null_airport_fee,
  {_rr('count(*) FILTER (WHERE passenger_count IS NULL) * 100', 'count(*)', 1)} AS pct_null FROM raw GROUP BY 1"""

FARE_DISTRIBUTION_EXACT_SQL = MODELS_CTE + f"""
SELECT min(fare_amount) AS min_fare, quantile_disc(fare_amount, 0.25) AS p25, quantile_disc(fare_amount, 0.5) AS median,
  quantile_disc(fare_amount, 0.75) AS p75, quantile_disc(fare_amount, 0.95) AS p95, quantile_disc(fare_amount, 0.99) AS p99,
  max(fare_amount) AS max_fare, sum({_c('fare_amount')}) / count(fare_amount) / 100 AS avg_fare,
  CAST(count(*) FILTER (WHERE fare_amount <= 0) AS BIGINT) AS zero_or_negative_fares, CAST(count(*) AS BIGINT) AS total FROM raw"""

_BILLABLE = "raw WHERE fare_amount > 0 AND trip_distance > 0"

TRIPS_BY_HOUR_SQL = MODELS_CTE + f"""
SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour_of_day, CAST(count(*) AS BIGINT) AS total_trips, {_mean2('fare_amount')} AS avg_fare
FROM {_BILLABLE} GROUP BY 1"""

TRIPS_BY_WEEKDAY_SQL = MODELS_CTE + f"""
SELECT strftime(tpep_pickup_datetime, '%A') AS day_name, CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS day_num,
  CAST(count(*) AS BIGINT) AS total_trips, {_mean2('fare_amount')} AS avg_fare FROM {_BILLABLE} GROUP BY 1, 2"""

TRIPS_BY_MONTH_SQL = MODELS_CTE + f"""
SELECT CAST(month(tpep_pickup_datetime) AS BIGINT) AS month_num, strftime(tpep_pickup_datetime, '%b') AS month_name,
  CAST(count(*) AS BIGINT) AS total_trips, {_mean2('fare_amount')} AS avg_fare FROM {_BILLABLE} GROUP BY 1, 2"""

TOP_PICKUP_ZONES_SQL = MODELS_CTE + f"""
SELECT PULocationID AS zone_id, CAST(count(*) AS BIGINT) AS total_trips, {_mean2('fare_amount')} AS avg_fare, {_mean2('trip_distance')} AS avg_distance
FROM {_BILLABLE} GROUP BY 1 ORDER BY total_trips DESC, zone_id ASC NULLS LAST LIMIT 15"""

ROWS_PER_PICKUP_DATE_SQL = MODELS_CTE + "SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT file_id) AS BIGINT) AS files FROM raw GROUP BY 1"

LATE_ROW_REPORT_SQL = MODELS_CTE + """,
fm AS (SELECT DISTINCT file_id, file_month FROM landed_files),
r AS (SELECT fm.file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, tpep_pickup_datetime FROM raw JOIN fm USING (file_id))
SELECT file_month, pickup_month, CAST(count(*) AS BIGINT) AS trips, min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM r WHERE pickup_month IS NULL OR pickup_month <> file_month GROUP BY 1, 2"""

DUPLICATE_TRIP_REPORT_SQL = f"""
WITH g AS (SELECT {_RAW_COLS}, count(*) AS copies FROM trip_records GROUP BY ALL)
SELECT file_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies, CAST(max(copies) AS BIGINT) AS largest_group
FROM g GROUP BY file_id HAVING sum(copies) > count(*)"""

CHECK_NO_NEGATIVE_DURATION_SQL = MODELS_CTE + "SELECT pickup_datetime, dropoff_datetime, pickup_location_id, trip_duration_minutes FROM fact WHERE trip_duration_minutes < 0"
CHECK_REVENUE_PER_MILE_CAP_SQL = MODELS_CTE + """SELECT pickup_datetime, pickup_location_id, total_amount, trip_distance_miles, revenue_per_mile FROM fact
WHERE trip_distance_miles >= 0.5 AND (revenue_per_mile > 200 OR revenue_per_mile < 0)"""
CHECK_TOTAL_COVERS_FARE_SQL = MODELS_CTE + """SELECT pickup_datetime, pickup_location_id, fare_amount, total_amount, total_amount - fare_amount AS difference
FROM fact WHERE total_amount < fare_amount"""

CHECK_ACCEPTED_VALUES_SQL = MODELS_CTE + """
SELECT 'stg_zones' AS model, 'borough' AS column_name, borough AS value, CAST(count(*) AS BIGINT) AS rows FROM stg_zones
  WHERE borough IS NOT NULL AND borough NOT IN ('Manhattan', 'Queens', 'Brooklyn', 'Bronx', 'Staten Island', 'EWR', 'Unknown') GROUP BY 3
UNION ALL SELECT 'dim_date', 'day_type', day_type, CAST(count(*) AS BIGINT) FROM dim_date WHERE day_type NOT IN ('Weekday', 'Weekend') GROUP BY 3
UNION ALL SELECT 'dim_date', 'quarter', CAST(quarter AS VARCHAR), CAST(count(*) AS BIGINT) FROM dim_date WHERE quarter NOT IN (1, 2, 3, 4) GROUP BY 3"""

CHECK_UNIQUE_KEYS_SQL = MODELS_CTE + "," + _ZONE_KPIS + """
SELECT 'stg_zones' AS model, 'location_id' AS column_name, location_id AS value, CAST(count(*) AS BIGINT) AS occurrences
  FROM stg_zones WHERE location_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_zone', 'location_id', location_id, CAST(count(*) AS BIGINT) FROM dim_zone WHERE location_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_date', 'date_id', CAST(strftime(date_id, '%Y%m%d') AS BIGINT), CAST(count(*) AS BIGINT) FROM dim_date GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'mart_zone_kpis', 'zone_id', zone_id, CAST(count(*) AS BIGINT) FROM zone_kpis WHERE zone_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1"""

BEST_AND_WORST_ZONES_SQL = MODELS_CTE + "," + _ZONE_KPIS + """,
s AS (SELECT zone_id, zone_name, borough, total_trips, zone_efficiency_score,
  rank() OVER (ORDER BY zone_efficiency_score DESC) AS rb, rank() OVER (ORDER BY zone_efficiency_score ASC) AS rw
  FROM zone_kpis WHERE zone_efficiency_score IS NOT NULL)
SELECT 'best' AS side, zone_id, zone_name, borough, total_trips, zone_efficiency_score FROM s WHERE rb <= 5
UNION ALL SELECT 'worst', zone_id, zone_name, borough, total_trips, zone_efficiency_score FROM s WHERE rw <= 5"""

TOP_ROUTES_SQL = MODELS_CTE + "," + _ROUTES + """
SELECT pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone, total_trips, avg_revenue_per_trip, is_airport_route
FROM (SELECT *, rank() OVER (ORDER BY total_trips DESC) AS r FROM routes) WHERE r <= 10"""

TOP_ZONE_REVENUE_SHARE_SQL = MODELS_CTE + "," + _ZONE_KPIS + f""",
top AS (SELECT zone_id FROM (SELECT zone_id, rank() OVER (ORDER BY fleet_priority_score DESC) AS r FROM zone_kpis
  WHERE fleet_priority_score IS NOT NULL) WHERE r <= 10),
t AS (SELECT count(DISTINCT zone_id) FILTER (WHERE zone_id IN (SELECT zone_id FROM top)) AS zones_counted,
  sum({_c('total_revenue')}) FILTER (WHERE zone_id IN (SELECT zone_id FROM top)) AS top_s, sum({_c('total_revenue')}) AS all_s FROM zone_kpis)
SELECT CAST(zones_counted AS BIGINT) AS zones_counted, coalesce(top_s, 0) / 100 AS top_revenue, coalesce(all_s, 0) / 100 AS total_revenue,
  {_rr('coalesce(top_s, 0) * 100', 'all_s', 1)} AS revenue_share_pct FROM t"""

_DOWN = "OVER (ORDER BY total_trips DESC)"
ZONES_BY_VOLUME_SQL = MODELS_CTE + "," + _ZONE_KPIS + f"""
SELECT CAST(rank() {_DOWN} AS BIGINT) AS position, zone_id, zone_name, borough, total_trips, total_revenue,
  {_rr(f"100 * sum(total_trips) {_DOWN}", "sum(total_trips) OVER ()", 2)} AS cumulative_trips_pct,
  {_rr(f"100 * sum({_c('total_revenue')}) {_DOWN}", f"sum({_c('total_revenue')}) OVER ()", 2)} AS cumulative_revenue_pct
FROM zone_kpis"""

ROUTES_BY_VOLUME_SQL = MODELS_CTE + "," + _ROUTES + f"""
SELECT CAST(rank() {_DOWN} AS BIGINT) AS position, pickup_location_id, dropoff_location_id, pickup_zone, dropoff_zone,
  total_trips, total_revenue, {_rr(f"100 * sum(total_trips) {_DOWN}", "(SELECT count(*) FROM stg)", 2)} AS cumulative_trips_pct
FROM routes"""

_NOT_NULL_MODELS = (
    ("stg_zones", "stg_zones", ("location_id", "borough", "zone_name")),
    ("stg_trips", "stg", ("pickup_datetime", "dropoff_datetime", "pickup_date", "pickup_location_id", "fare_amount", "total_amount", "trip_distance_miles")),
    ("dim_zone", "dim_zone", ("location_id", "zone_name", "borough", "is_airport")),
    ("dim_date", "dim_date", ("date_id", "month_name", "day_type", "quarter")),
    ("fact_trips", "fact", ("pickup_location_id", "dropoff_location_id", "pickup_date", "total_amount", "fare_amount", "trip_distance_miles", "is_airport_pickup", "is_credit_card", "is_weekend")),
)

CHECK_NOT_NULL_COLUMNS_SQL = (
    MODELS_CTE
    + ","
    + _ROUTES
    + ","
    + _ZONE_KPIS
    + ", g AS (SELECT f.pickup_hour, f.pickup_day_of_week, f.pickup_month, f.pickup_location_id, count(*) AS total_trips FROM fact f GROUP BY ALL),"
    + " hourly AS (SELECT pickup_hour, CAST(total_trips AS BIGINT) AS total_trips, "
    + _rr("total_trips * 100", "sum(total_trips) OVER ()", 4)
    + " AS demand_pct_of_total FROM g),"
    + " efficiency AS (SELECT f.pickup_hour, sum("
    + _c("f.total_amount")
    + ") / 100 AS total_revenue, "
    + _mean2("f.total_amount")
    + " AS avg_revenue_per_trip FROM fact f LEFT JOIN dim_date d ON d.date_id = f.pickup_date LEFT JOIN zone_one z ON z.location_id = f.pickup_location_id GROUP BY f.pickup_hour, f.pickup_month, d.month_name, d.day_type, z.borough) "
    + " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{col}' AS column_name, CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS failures, "
        f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM {cte}"
        for model, cte, cols in _NOT_NULL_MODELS
        for col in cols
    )
)

NULL_PROFILE_LONG_SQL = "UNPIVOT (" + NULL_PROFILE_SQL + ") ON COLUMNS(*) INTO NAME metric VALUE value"

_RULE_NAMES = {1: "year", 2: "positive_fare", 3: "positive_distance", 4: "dropoff_after_pickup", 5: "fare_cap", 6: "distance_cap", 7: "total_covers_fare", 8: "revenue_per_mile"}

QUARANTINE_REJECTED_TRIPS_SQL = MODELS_CTE + ", q AS (SELECT *, list_filter([" + ", ".join(
    f"CASE WHEN NOT coalesce(({RULES[n]}), false) THEN '{_RULE_NAMES[n]}' END" for n in range(1, 9)
) + "], lambda x: x IS NOT NULL) AS failed_rules FROM raw) SELECT *, failed_rules[1] AS first_failed_rule FROM q WHERE len(failed_rules) > 0"

CHECK_LAYER_RECONCILIATION_SQL = (
    MODELS_CTE
    + ","
    + _ZONE_KPIS
    + f""",
rej AS (SELECT count(*) AS n FROM raw WHERE NOT ({" AND ".join(f"coalesce(({RULES[n]}), false)" for n in range(1, 9))})),
hd AS (SELECT count(*) AS total_trips FROM fact f GROUP BY f.pickup_hour, f.pickup_day_of_week, f.pickup_month, f.pickup_location_id),
ef AS (SELECT count(*) AS total_trips FROM fact f LEFT JOIN dim_date d ON d.date_id = f.pickup_date LEFT JOIN zone_one z ON z.location_id = f.pickup_location_id
  GROUP BY f.pickup_hour, f.pickup_month, d.month_name, d.day_type, z.borough),
counts AS (SELECT (SELECT count(*) FROM raw) AS raw_n, (SELECT count(*) FROM stg) AS stg_n, (SELECT count(*) FROM fact) AS fact_n,
  (SELECT n FROM rej) AS rej_n, (SELECT coalesce(sum(total_trips), 0) FROM zone_kpis) AS zk_n,
  (SELECT coalesce(sum(total_trips), 0) FROM hd) AS hd_n, (SELECT coalesce(sum(total_trips), 0) FROM ef) AS ef_n)
SELECT 'fact_vs_staged' AS check_name, CAST(fact_n AS BIGINT) AS left_count, CAST(stg_n AS BIGINT) AS right_count, fact_n = stg_n AS passed FROM counts
UNION ALL SELECT 'hourly_demand_total', CAST(hd_n AS BIGINT), CAST(fact_n AS BIGINT), hd_n = fact_n FROM counts
UNION ALL SELECT 'revenue_efficiency_total', CAST(ef_n AS BIGINT), CAST(fact_n AS BIGINT), ef_n = fact_n FROM counts
UNION ALL SELECT 'zone_kpis_total', CAST(zk_n AS BIGINT), CAST(fact_n AS BIGINT), zk_n = fact_n FROM counts
UNION ALL SELECT 'raw_vs_clean', CAST(stg_n + rej_n AS BIGINT), CAST(raw_n AS BIGINT), stg_n + rej_n = raw_n FROM counts"""
)

TOP_PICKUP_ZONES_NAMED_SQL = MODELS_CTE + f"""
SELECT r.PULocationID AS zone_id, z.Zone AS zone_name, z.Borough AS borough, CAST(count(*) AS BIGINT) AS total_trips,
  {_mean2('r.fare_amount')} AS avg_fare, {_mean2('r.trip_distance')} AS avg_distance
FROM raw r LEFT JOIN (SELECT DISTINCT LocationID, Zone, Borough FROM raw_zones) z ON z.LocationID = r.PULocationID
WHERE r.fare_amount > 0 AND r.trip_distance > 0
GROUP BY 1, 2, 3 ORDER BY total_trips DESC, zone_id ASC NULLS LAST, zone_name ASC NULLS LAST, borough ASC NULLS LAST LIMIT 15"""


# Trips under way after each instant, from one running sum over all pickups, dropoffs and full hours.
FLEET_IN_USE_BY_HOUR_SQL = MODELS_CTE + f""",
spent AS (SELECT unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h,
  pickup_datetime AS s, dropoff_datetime AS e FROM fact),
hours AS (SELECT h, sum(epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h))) AS us FROM spent GROUP BY h),
events AS (SELECT pickup_datetime AS ts, 1 AS n FROM fact UNION ALL SELECT dropoff_datetime, -1 FROM fact UNION ALL SELECT h, 0 FROM hours),
running AS (SELECT ts, sum(sum(n)) OVER (ORDER BY ts) AS busy FROM events GROUP BY ts),
peaks AS (SELECT date_trunc('hour', ts) AS h, max(busy) AS peak FROM running GROUP BY 1)
SELECT CAST(h AS TIMESTAMP) AS hour_start, CAST(peak AS BIGINT) AS peak_trips, {_rr("us", "60000000", 2)} AS occupied_minutes FROM hours JOIN peaks USING (h)"""

_ENDS = """,
ends AS (SELECT pickup_location_id AS location_id, pickup_datetime AS ts, 1 AS p, 0 AS d FROM fact
  UNION ALL SELECT dropoff_location_id, dropoff_datetime, 0, 1 FROM fact)
"""

ZONE_FLEET_BALANCE_SQL = MODELS_CTE + _ENDS + """
SELECT location_id, CAST(hour(ts) AS BIGINT) AS hour, CASE WHEN dayofweek(ts) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs, CAST(sum(d) - sum(p) AS BIGINT) AS net_arrivals
FROM ends WHERE location_id IS NOT NULL GROUP BY 1, 2, 3"""

OPENING_FLEET_BY_ZONE_SQL = MODELS_CTE + _ENDS + """,
instants AS (SELECT location_id, CAST(ts AS DATE) AS service_date, ts, sum(p) AS p, sum(d) AS d FROM ends WHERE location_id IS NOT NULL GROUP BY 1, 2, 3),
running AS (SELECT *, sum(p - d) OVER (PARTITION BY location_id, service_date ORDER BY ts) AS short FROM instants)
SELECT location_id, service_date, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs, CAST(greatest(max(short), 0) AS BIGINT) AS taxis_needed
FROM running GROUP BY 1, 2 HAVING sum(p) > 0"""

COMPARE_REDELIVERED_MONTHS_SQL = (
    "WITH files AS (SELECT DISTINCT file_id, file_month, landed_at, column_names FROM landed_files), pairs AS (SELECT * FROM (SELECT file_month, file_id,"
    " lag(file_id) OVER w AS previous_file_id, column_names AS a, lag(column_names) OVER w AS b FROM files WINDOW w AS (PARTITION BY file_month ORDER BY landed_at, file_id))"
    " WHERE previous_file_id IS NOT NULL), kinds AS (SELECT p.file_id, "
    + ", ".join(f"CASE WHEN list_contains(a, '{c}') AND list_contains(b, '{c}') THEN {c} END AS c{k}" for k, c in enumerate(REQUIRED_TRIP_COLUMNS))
    + ", count(*) FILTER (WHERE t.file_id = p.file_id) AS n, count(*) FILTER (WHERE t.file_id <> p.file_id) AS m,"
    + f" sum(coalesce({_c('total_amount')}, 0) * CASE WHEN t.file_id = p.file_id THEN 1 ELSE -1 END) AS change"
    + " FROM pairs p JOIN trip_records t ON t.file_id IN (p.file_id, p.previous_file_id) GROUP BY ALL)"
    + """
SELECT p.file_month, p.file_id, p.previous_file_id, CAST(coalesce(sum(m), 0) AS BIGINT) AS previous_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS new_rows,
  CAST(coalesce(sum(least(m, n)), 0) AS BIGINT) AS unchanged_rows, CAST(coalesce(sum(m - least(m, n)), 0) AS BIGINT) AS removed_rows,
  CAST(coalesce(sum(n - least(m, n)), 0) AS BIGINT) AS added_rows, coalesce(sum(change), 0) / 100 AS revenue_change
FROM pairs p LEFT JOIN kinds USING (file_id) GROUP BY 1, 2, 3"""
)

CHECK_FOREIGN_KEYS_SQL = MODELS_CTE + " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS trips, sum({_c('total_amount')}) / 100 AS revenue"
    f" FROM fact WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {dimension}) GROUP BY 2"
    for column, key, dimension in (("pickup_location_id", "location_id", "dim_zone"), ("dropoff_location_id", "location_id", "dim_zone"), ("pickup_date", "date_id", "dim_date"))
)


# The original models: six cleaning rules, and zones without filled names.
_ORIGINAL = (
    (_staged_select(tuple(range(1, 9))), _staged_select(tuple(range(1, 7)))),
    ("coalesce(Borough, 'Unknown') AS borough, coalesce(Zone, 'Unknown') AS zone_name", "Borough AS borough, Zone AS zone_name"),
)
_COMPARED_MARTS = {
}


def _compared(mart: str, sql: str, keys: str, columns: str) -> str:
    """One row per column of ``mart``, from its two versions paired on the keys."""
    original = sql
    for now, before in _ORIGINAL:
        original = original.replace(now, before)
    same = " AND ".join(f"o.{k} IS NOT DISTINCT FROM c.{k}" for k in keys.split())
    pair = "o.there AND c.there"
    rows = " UNION ALL ".join(
        f"""SELECT '{mart}' AS mart, '{c}' AS column_name, count(*) FILTER (WHERE c.there IS NULL) AS original_only,
        count(*) FILTER (WHERE o.there IS NULL) AS current_only, count(*) FILTER (WHERE {pair}) AS paired_rows,
        count(*) FILTER (WHERE {pair} AND o.{c} IS DISTINCT FROM c.{c}) AS changed_rows,
        max(CASE WHEN typeof(c.{c}) IN ('BIGINT', 'DOUBLE') THEN abs(TRY_CAST(c.{c} AS DOUBLE) - TRY_CAST(o.{c} AS DOUBLE)) END) AS largest_change
        FROM o FULL JOIN c ON {same}"""
        for c in columns.split()
    )
    return f"SELECT * FROM (WITH o AS MATERIALIZED (SELECT true AS there, * FROM ({original})), c AS MATERIALIZED (SELECT true AS there, * FROM ({sql})) {rows})"


COMPARE_MODEL_VERSIONS_SQL = " UNION ALL ".join(_compared(mart, *parts) for mart, parts in _COMPARED_MARTS.items())


# Query name -> DuckDB SQL of its result.
ORACLE_SQL: dict[str, str] = {
}
