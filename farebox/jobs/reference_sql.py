"""Reference SQL (DuckDB dialect) for the jobs, over the same tables registered as
views: ``green_trips``, ``yellow_trips``, ``raw_files``, ``taxi_zones``, ``delivery_notes``.

The statements re-derive staging and the fact independently of the Spark code:
good months from the manifest, conforming casts spelled out, and the insert-only
loads as ``NOT EXISTS`` over the eight key fields compared NULL-safely (DuckDB has
no XXH64, so results that carry ``code_trip`` have no reference here). Tests run
each statement and compare it with the job's result.
"""

from __future__ import annotations


def _to_int(col: str) -> str:
    """A double conformed to int: truncated toward zero, NULL when not representable."""
    return (f"CASE WHEN isfinite({col}) AND trunc({col}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(trunc({col}) AS INTEGER) END")


_GREEN_DECLARED = ("['vendorid','lpep_pickup_datetime','lpep_dropoff_datetime','passenger_count',"
                   "'trip_distance','ratecodeid','store_and_fwd_flag','pulocationid','dolocationid',"
                   "'payment_type','fare_amount','extra','mta_tax','tip_amount','tolls_amount',"
                   "'improvement_surcharge','total_amount','congestion_surcharge','ehail_fee','trip_type']")
_YELLOW_DECLARED = ("['vendorid','tpep_pickup_datetime','tpep_dropoff_datetime','passenger_count',"
                    "'trip_distance','ratecodeid','store_and_fwd_flag','pulocationid','dolocationid',"
                    "'payment_type','fare_amount','extra','mta_tax','tip_amount','tolls_amount',"
                    "'improvement_surcharge','total_amount','congestion_surcharge','airport_fee']")

_NAME = r"'([a-z]+)/([0-9]{4})/([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet$'"

# Month status of every expected (service, year, month) of 2022-2023.
MONTH_STATUS_CTE = f"""
objects AS (
  SELECT regexp_extract(object_path, {_NAME}, 3) AS service,
         CAST(regexp_extract(object_path, {_NAME}, 4) AS INTEGER) AS year,
         CAST(regexp_extract(object_path, {_NAME}, 5) AS INTEGER) AS month,
         CASE WHEN coalesce(magic, '') <> 'PAR1' OR footer_columns IS NULL THEN 2
              WHEN NOT list_has_all(list_transform(footer_columns, lambda x: lower(x)),
                   CASE WHEN regexp_extract(object_path, {_NAME}, 3) = 'green'
                        THEN {_GREEN_DECLARED} ELSE {_YELLOW_DECLARED} END) THEN 1
              ELSE 0 END AS rank
  FROM raw_files
  WHERE regexp_matches(object_path, {_NAME})
    AND regexp_extract(object_path, {_NAME}, 1) = regexp_extract(object_path, {_NAME}, 3)
    AND regexp_extract(object_path, {_NAME}, 2) = regexp_extract(object_path, {_NAME}, 4)
    AND regexp_extract(object_path, {_NAME}, 3) IN ('green', 'yellow')
),
expected AS (
  SELECT s.service, y.year, m.month
  FROM (VALUES ('green'), ('yellow')) s(service), (VALUES (2022), (2023)) y(year), range(1, 13) m(month)
),
month_status AS (
  SELECT e.service, CAST(e.year AS INTEGER) AS year, CAST(e.month AS INTEGER) AS month,
         CASE WHEN min(o.rank) = 0 THEN 'loaded' ELSE 'failed' END AS status,
         CASE WHEN min(o.rank) IS NULL THEN 'missing' WHEN min(o.rank) = 2 THEN 'not_parquet'
              WHEN min(o.rank) = 1 THEN 'missing_column' END AS reason
  FROM expected e LEFT JOIN objects o ON o.service = e.service AND o.year = e.year AND o.month = e.month
  GROUP BY ALL
)"""

CONFORM_GREEN_SQL = f"""
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
  {_to_int('passenger_count')} AS passenger_count, trip_distance, {_to_int('RatecodeID')} AS RatecodeID,
  store_and_fwd_flag, TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
  TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID, {_to_int('payment_type')} AS payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, ehail_fee, {_to_int('trip_type')} AS trip_type, src_year, src_month
FROM green_trips"""

CONFORM_YELLOW_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  {_to_int('passenger_count')} AS passenger_count, trip_distance, {_to_int('RatecodeID')} AS RatecodeID,
  store_and_fwd_flag, TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
  TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID, TRY_CAST(payment_type AS INTEGER) AS payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
  congestion_surcharge, Airport_fee AS airport_fee, src_year, src_month
FROM yellow_trips"""

# Staged rows of both services (good months of 2022-2023) and the fact after loads
# A (files of 2022), B (2022-07..2023-12) and B again.
FACT_CTE = f"""WITH {MONTH_STATUS_CTE.strip()},
good AS (SELECT service, year, month FROM month_status WHERE status = 'loaded'),
staged_green AS (
  SELECT c.VendorID, c.lpep_pickup_datetime AS pickup_datetime, c.lpep_dropoff_datetime AS dropoff_datetime,
    c.passenger_count, c.trip_distance, c.RatecodeID, c.store_and_fwd_flag, c.PULocationID, c.DOLocationID,
    c.payment_type, c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.improvement_surcharge,
    c.total_amount, c.congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee, c.ehail_fee, c.trip_type,
    c.src_year, c.src_month, 'green' AS taxi_type
  FROM ({CONFORM_GREEN_SQL}) c
  JOIN good g ON g.service = 'green' AND g.year = c.src_year AND g.month = c.src_month
),
staged_yellow AS (
  SELECT c.VendorID, c.tpep_pickup_datetime AS pickup_datetime, c.tpep_dropoff_datetime AS dropoff_datetime,
    c.passenger_count, c.trip_distance, c.RatecodeID, c.store_and_fwd_flag, c.PULocationID, c.DOLocationID,
    c.payment_type, c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.improvement_surcharge,
    c.total_amount, c.congestion_surcharge, c.airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee,
    CAST(NULL AS INTEGER) AS trip_type, c.src_year, c.src_month, 'yellow' AS taxi_type
  FROM ({CONFORM_YELLOW_SQL}) c
  JOIN good g ON g.service = 'yellow' AND g.year = c.src_year AND g.month = c.src_month
),
staged AS (SELECT * FROM staged_green UNION ALL SELECT * FROM staged_yellow),
fact_rows AS (
  SELECT CASE taxi_type WHEN 'green' THEN 'Green' ELSE 'Yellow' END AS taxi_type,
    VendorID AS vendor_id, pickup_datetime, dropoff_datetime,
    CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, CAST(RatecodeID AS BIGINT) AS ratecodeid,
    store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS pickup_location_id,
    CAST(DOLocationID AS BIGINT) AS dropoff_location_id, CAST(payment_type AS BIGINT) AS payment_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
    airport_fee, total_amount, CAST(trip_type AS BIGINT) AS trip_type, src_year, src_month
  FROM staged
),
fact_a AS (SELECT * FROM fact_rows WHERE src_year = 2022),
fact_all AS (
  SELECT * FROM fact_a
  UNION ALL
  SELECT b.* FROM fact_rows b
  WHERE b.src_year = 2023 AND NOT EXISTS (
    SELECT 1 FROM fact_a a
    WHERE a.taxi_type = b.taxi_type
      AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
      AND a.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime
      AND a.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime
      AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count
      AND a.trip_distance IS NOT DISTINCT FROM b.trip_distance
      AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
      AND a.dropoff_location_id IS NOT DISTINCT FROM b.dropoff_location_id)
),
fact AS (SELECT * EXCLUDE (src_year, src_month) FROM fact_all),
zones AS (SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones)
"""

SCAN_YEAR_WITH_FAILURES_SQL = f"""WITH {MONTH_STATUS_CTE.strip()},
counts AS (
  SELECT 'green' AS service, src_year AS year, src_month AS month, count(*) AS n FROM green_trips GROUP BY ALL
  UNION ALL
  SELECT 'yellow', src_year, src_month, count(*) FROM yellow_trips GROUP BY ALL
)
SELECT s.service, s.year, s.month, s.status, s.reason,
       CASE WHEN s.status = 'loaded' THEN CAST(coalesce(c.n, 0) AS BIGINT) END AS rows
FROM month_status s LEFT JOIN counts c USING (service, year, month)"""

LOAD_REPORT_SQL = f"""WITH {MONTH_STATUS_CTE.strip()},
counts AS (
  SELECT 'green' AS service, src_year AS year, src_month AS month, count(*) AS n FROM green_trips GROUP BY ALL
  UNION ALL
  SELECT 'yellow', src_year, src_month, count(*) FROM yellow_trips GROUP BY ALL
)
SELECT s.service, s.year, s.month, s.status, s.reason,
       CAST(CASE WHEN s.status = 'loaded' THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS rows_loaded
FROM month_status s LEFT JOIN counts c USING (service, year, month)"""

LANDING_AUDIT_SQL = f"""WITH objs AS (
  SELECT regexp_extract(object_path, {_NAME}, 3) AS service,
         CAST(regexp_extract(object_path, {_NAME}, 4) AS INTEGER) AS year,
         CAST(regexp_extract(object_path, {_NAME}, 5) AS INTEGER) AS month,
         coalesce(magic = 'PAR1', false) AS ok
  FROM raw_files
  WHERE regexp_matches(object_path, {_NAME})
    AND regexp_extract(object_path, {_NAME}, 1) = regexp_extract(object_path, {_NAME}, 3)
    AND regexp_extract(object_path, {_NAME}, 2) = regexp_extract(object_path, {_NAME}, 4)
),
months AS (
  SELECT s.service, CAST(y.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
         coalesce((SELECT bool_or(ok) FROM objs o WHERE o.service = s.service AND o.year = y.year
                   AND o.month = m.month), false) AS landed
  FROM (VALUES ('green'), ('yellow')) s(service), (VALUES (2022), (2023)) y(year), range(1, 13) m(month)
)
SELECT service, year, month, landed,
       bool_and(landed) OVER (PARTITION BY service, year ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_first_run
FROM months"""

SCHEMA_DRIFT_REPORT_SQL = f"""
SELECT object_path, service,
  list_sort(list_distinct(list_filter(d, lambda x: NOT list_contains(f, x)))) AS missing,
  list_sort(list_distinct(list_filter(f, lambda x: NOT list_contains(d, x)))) AS extra
FROM (
  SELECT object_path, service, list_transform(footer_columns, lambda x: lower(x)) AS f,
         CASE service WHEN 'green' THEN {_GREEN_DECLARED} ELSE {_YELLOW_DECLARED} END AS d
  FROM raw_files
  WHERE service IN ('green', 'yellow') AND magic = 'PAR1' AND footer_columns IS NOT NULL
)"""

TAG_SERVICE_SQL = """
SELECT src_year, src_month, VendorID, 'green' AS taxi_type FROM green_trips
UNION ALL
SELECT src_year, src_month, VendorID, 'yellow' FROM yellow_trips"""

RENAME_TIMESTAMPS_SQL = """
SELECT 'green' AS service, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
FROM green_trips
UNION ALL
SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips"""

SCAN_MONTH_SQL = "SELECT * FROM yellow_trips WHERE src_year = 2023 AND src_month = 3"

BATCH_ROW_COUNTS_SQL = """
SELECT 'green' AS service, src_year, src_month, count(*) AS rows FROM green_trips GROUP BY ALL
UNION ALL
SELECT 'yellow', src_year, src_month, count(*) FROM yellow_trips GROUP BY ALL"""

BATCH_PREVIEW_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, total_amount
FROM green_trips WHERE src_year = 2022 AND src_month = 1
ORDER BY lpep_pickup_datetime NULLS LAST, VendorID NULLS LAST, PULocationID NULLS LAST,
         DOLocationID NULLS LAST, fare_amount NULLS LAST, total_amount NULLS LAST
LIMIT 5"""

ZONES_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

DIM_VENDOR_SQL = """SELECT * FROM (VALUES (1::BIGINT, 'Creative Mobile Technologies, LLC'),
  (2, 'Curb Mobility, LLC'), (6, 'Myle Technologies Inc'), (7, 'Helix')) t(VendorID, vendor_name)"""
DIM_PAYMENT_SQL = """SELECT * FROM (VALUES (0::BIGINT, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'),
  (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')) t(payment_type, payment_desc)"""
DIM_RATE_CODE_SQL = """SELECT * FROM (VALUES (1::BIGINT, 'Standard rate'), (2, 'JFK'), (3, 'Newark'),
  (4, 'Nassau or Westchester'), (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Null/unknown'))
  t(ratecodeid, rateid_desc)"""
DIM_STORE_FWD_FLAG_SQL = """SELECT * FROM (VALUES ('Y', 'Store and forward trip'),
  ('N', 'Not a store and forward trip')) t(payment_type, payment_desc)"""

BUILD_DIMENSIONS_SQL = """
SELECT * FROM (VALUES ('vendor', 4::BIGINT), ('payment', 7), ('rate_code', 7), ('store_fwd_flag', 2))
  t(dimension, rows)
UNION ALL SELECT 'location', count(*) FROM taxi_zones"""

TRUNCATE_STAGING_SQL = f"""{FACT_CTE}
SELECT 'green' AS service, count(*) AS rows, 24 AS columns FROM staged_green WHERE src_year = 2022
UNION ALL SELECT 'yellow', 0, 23"""

PERFORMANCE_SUMMARY_SQL = f"""{FACT_CTE}
SELECT f.taxi_type, CAST(year(f.pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(f.pickup_datetime) AS INTEGER) AS pickup_month, z.Borough AS pickup_borough,
  count(*) AS trips, CAST(sum(f.passenger_count) AS BIGINT) AS passengers, sum(f.trip_distance) AS distance,
  sum(f.fare_amount) AS fare, sum(f.tip_amount) AS tips, sum(f.total_amount) AS revenue
FROM fact f LEFT JOIN zones z ON z.LocationID = f.pickup_location_id
GROUP BY ALL"""

TOP_ZONE_PAIRS_SQL = f"""{FACT_CTE},
agg AS (
  SELECT taxi_type, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, pickup_location_id,
         dropoff_location_id, count(*) AS trips, sum(total_amount) AS revenue
  FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT taxi_type, pickup_year, CAST(rank AS INTEGER) AS rank, pickup_location_id, dropoff_location_id, trips, revenue
FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type, pickup_year
        ORDER BY trips DESC, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST) AS rank
      FROM agg)
WHERE rank <= 20"""

TOP_PICKUP_ZONES_MONTHLY_SQL = f"""{FACT_CTE},
agg AS (
  SELECT taxi_type, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, pickup_location_id, count(*) AS trips
  FROM fact WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY ALL
)
SELECT a.taxi_type, a.pickup_year, a.pickup_month, CAST(a.rank AS INTEGER) AS rank, a.pickup_location_id,
       z.Zone AS zone, a.trips
FROM (SELECT *, row_number() OVER (PARTITION BY taxi_type, pickup_year, pickup_month
        ORDER BY trips DESC, pickup_location_id) AS rank FROM agg) a
LEFT JOIN zones z ON z.LocationID = a.pickup_location_id
WHERE a.rank <= 10"""

HOURLY_DEMAND_BY_BOROUGH_SQL = f"""{FACT_CTE}
SELECT CAST(f.pickup_datetime AS DATE) AS pickup_date, CAST(hour(f.pickup_datetime) AS INTEGER) AS pickup_hour,
       z.Borough AS pickup_borough, count(*) AS trips, sum(f.total_amount) AS revenue
FROM fact f LEFT JOIN zones z ON z.LocationID = f.pickup_location_id
WHERE f.pickup_datetime IS NOT NULL
GROUP BY ALL"""

_MINUTES = "((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0)"

WEEKDAY_HOUR_PROFILE_SQL = f"""{FACT_CTE}
SELECT taxi_type, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips, avg({_MINUTES}) AS avg_minutes
FROM fact WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY ALL"""

PAYMENT_MIX_MONTHLY_SQL = f"""{FACT_CTE},
pay AS ({DIM_PAYMENT_SQL}),
agg AS (
  SELECT s.taxi_type, s.src_year, s.src_month, p.payment_desc, count(*) AS trips, sum(s.total_amount) AS revenue
  FROM staged s LEFT JOIN pay p ON p.payment_type = s.payment_type GROUP BY ALL
)
SELECT taxi_type, src_year, src_month, payment_desc, trips,
       trips / sum(trips) OVER (PARTITION BY taxi_type, src_year, src_month) AS trip_share, revenue
FROM agg"""

TIP_RATE_BY_BOROUGH_SQL = f"""{FACT_CTE}
SELECT f.taxi_type, z.Borough AS pickup_borough, count(*) AS trips,
       sum(f.tip_amount) / sum(f.fare_amount) AS tip_rate,
       count(*) FILTER (WHERE f.tip_amount = 0) / count(*) AS zero_tip_share
FROM fact f LEFT JOIN zones z ON z.LocationID = f.pickup_location_id
WHERE f.payment_type = 1 AND f.fare_amount > 0
GROUP BY ALL"""

DURATION_STATS_BY_BOROUGH_SQL = f"""{FACT_CTE},
d AS (
  SELECT f.taxi_type, z.Borough AS pickup_borough, {_MINUTES.replace('dropoff_datetime', 'f.dropoff_datetime').replace('pickup_datetime', 'f.pickup_datetime')} AS minutes
  FROM fact f LEFT JOIN zones z ON z.LocationID = f.pickup_location_id
  WHERE f.pickup_datetime IS NOT NULL AND f.dropoff_datetime IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type, pickup_borough ORDER BY minutes) AS rn,
         count(*) OVER (PARTITION BY taxi_type, pickup_borough) AS n
  FROM d
)
SELECT taxi_type, pickup_borough, count(*) AS trips, avg(minutes) AS mean_minutes,
       min(minutes) FILTER (WHERE rn >= (n + 1) // 2) AS median_minutes,
       min(minutes) FILTER (WHERE rn >= (9 * n + 9) // 10) AS p90_minutes,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes
FROM r GROUP BY ALL"""

AIRPORT_TRIPS_MONTHLY_SQL = f"""{FACT_CTE},
t AS (
  SELECT f.*, CASE WHEN zp.service_zone = 'Airports' THEN 'from'
                   WHEN zd.service_zone = 'Airports' THEN 'to' END AS direction
  FROM fact f
  LEFT JOIN zones zp ON zp.LocationID = f.pickup_location_id
  LEFT JOIN zones zd ON zd.LocationID = f.dropoff_location_id
  WHERE f.pickup_datetime IS NOT NULL
)
SELECT taxi_type, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, direction, count(*) AS trips,
       sum(airport_fee) AS airport_fees, sum(total_amount) AS revenue
FROM t WHERE direction IS NOT NULL GROUP BY ALL"""

VENDOR_SHARE_MONTHLY_SQL = f"""{FACT_CTE},
v AS ({DIM_VENDOR_SQL}),
agg AS (
  SELECT taxi_type, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month, vendor_id, count(*) AS trips
  FROM fact WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT a.taxi_type, a.pickup_year, a.pickup_month, a.vendor_id, v.vendor_name, a.trips,
       a.trips / sum(a.trips) OVER (PARTITION BY a.taxi_type, a.pickup_year, a.pickup_month) AS share
FROM agg a LEFT JOIN v ON v.VendorID = a.vendor_id"""

REVENUE_ROLLUP_SQL = f"""{FACT_CTE},
m AS (SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, total_amount FROM fact)
SELECT 'month' AS level, taxi_type, month, count(*) AS trips, sum(total_amount) AS revenue FROM m GROUP BY taxi_type, month
UNION ALL
SELECT 'service', taxi_type, CAST(NULL AS DATE), count(*), sum(total_amount) FROM m GROUP BY taxi_type
UNION ALL
SELECT 'total', NULL, CAST(NULL AS DATE), count(*), sum(total_amount) FROM m"""

MONTHLY_REVENUE_TREND_SQL = f"""{FACT_CTE},
agg AS (
  SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, sum(total_amount) AS revenue
  FROM fact WHERE pickup_datetime >= TIMESTAMP '2022-01-01' AND pickup_datetime < TIMESTAMP '2024-01-01'
  GROUP BY ALL
)
SELECT taxi_type, month, revenue,
       sum(revenue) OVER (PARTITION BY taxi_type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_revenue,
       revenue - lag(revenue) OVER (PARTITION BY taxi_type ORDER BY month) AS change
FROM agg"""

FARE_PER_MILE_BY_RATE_CODE_SQL = f"""{FACT_CTE},
r AS ({DIM_RATE_CODE_SQL}),
agg AS (
  SELECT taxi_type, ratecodeid, count(*) AS trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
  FROM fact WHERE trip_distance > 0 AND fare_amount IS NOT NULL GROUP BY ALL
)
SELECT a.taxi_type, a.ratecodeid, r.rateid_desc, a.trips, a.fare_per_mile
FROM agg a LEFT JOIN r ON r.ratecodeid = a.ratecodeid"""

ZONE_DAILY_COUNTS_SQL = f"""{FACT_CTE},
ev AS (
  SELECT CAST(pickup_datetime AS DATE) AS day, pickup_location_id AS location_id, 1 AS p, 0 AS d FROM fact
  UNION ALL
  SELECT CAST(dropoff_datetime AS DATE), dropoff_location_id, 0, 1 FROM fact
)
SELECT day, location_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
FROM ev WHERE day IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL"""

PASSENGER_DISTRIBUTION_SQL = f"""{FACT_CTE},
agg AS (SELECT taxi_type, passenger_count, count(*) AS trips FROM fact GROUP BY ALL)
SELECT taxi_type, passenger_count, trips, trips / sum(trips) OVER (PARTITION BY taxi_type) AS share FROM agg"""

SURCHARGES_MONTHLY_SQL = f"""{FACT_CTE}
SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS trips,
       sum(congestion_surcharge) AS congestion, sum(airport_fee) AS airport_fees, sum(tolls_amount) AS tolls,
       sum(improvement_surcharge) AS improvement
FROM fact WHERE pickup_datetime >= TIMESTAMP '2022-01-01' AND pickup_datetime < TIMESTAMP '2024-01-01'
GROUP BY ALL"""

STORE_FWD_SHARE_BY_VENDOR_SQL = f"""{FACT_CTE}
SELECT taxi_type, vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS stored,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL OR upper(trim(store_and_fwd_flag)) NOT IN ('Y', 'N'))
         AS unflagged
FROM fact GROUP BY ALL"""

SERVICE_ZONE_SUMMARY_SQL = f"""{FACT_CTE}
SELECT f.taxi_type, CAST(year(f.pickup_datetime) AS INTEGER) AS pickup_year, z.service_zone,
       count(*) AS trips, sum(f.trip_distance) AS distance, sum(f.total_amount) AS revenue
FROM fact f LEFT JOIN zones z ON z.LocationID = f.pickup_location_id
GROUP BY ALL"""

ZONE_NAME_REVENUE_SQL = f"""{FACT_CTE}
SELECT z.Zone AS zone, count(DISTINCT f.pickup_location_id) AS zone_ids, count(*) AS trips,
       sum(f.total_amount) AS revenue
FROM fact f JOIN zones z ON z.LocationID = f.pickup_location_id
GROUP BY ALL"""

TRIP_QUALITY_REPORT_SQL = f"""{FACT_CTE}
SELECT taxi_type, src_year, src_month, count(*) AS rows,
  count(*) FILTER (WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS negative_duration,
  count(*) FILTER (WHERE {_MINUTES} > 1440) AS over_day,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE fare_amount < 0 OR total_amount < 0) AS negative_amount,
  count(*) FILTER (WHERE pickup_datetime IS NOT NULL
                   AND year(pickup_datetime) * 12 + month(pickup_datetime) <> src_year * 12 + src_month)
    AS outside_month
FROM staged GROUP BY ALL"""

UNMATCHED_CODES_SQL = f"""{FACT_CTE},
v AS ({DIM_VENDOR_SQL}), p AS ({DIM_PAYMENT_SQL}), r AS ({DIM_RATE_CODE_SQL}), s AS ({DIM_STORE_FWD_FLAG_SQL})
SELECT 'vendor' AS dimension, CAST(vendor_id AS VARCHAR) AS code, count(*) AS trips FROM fact
  WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT VendorID FROM v) GROUP BY ALL
UNION ALL SELECT 'payment', CAST(payment_type AS VARCHAR), count(*) FROM fact
  WHERE payment_type IS NOT NULL AND payment_type NOT IN (SELECT payment_type FROM p) GROUP BY ALL
UNION ALL SELECT 'rate_code', CAST(ratecodeid AS VARCHAR), count(*) FROM fact
  WHERE ratecodeid IS NOT NULL AND ratecodeid NOT IN (SELECT ratecodeid FROM r) GROUP BY ALL
UNION ALL SELECT 'store_fwd_flag', store_and_fwd_flag, count(*) FROM fact
  WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN (SELECT payment_type FROM s) GROUP BY ALL
UNION ALL SELECT 'pickup_location', CAST(pickup_location_id AS VARCHAR), count(*) FROM fact
  WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT LocationID FROM zones) GROUP BY ALL
UNION ALL SELECT 'dropoff_location', CAST(dropoff_location_id AS VARCHAR), count(*) FROM fact
  WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT LocationID FROM zones) GROUP BY ALL"""

NULL_CODE_COUNTS_SQL = f"""{FACT_CTE},
c AS (
  SELECT taxi_type, count(*) AS rows,
    count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
    count(*) FILTER (WHERE ratecodeid IS NULL) AS ratecodeid,
    count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
    count(*) FILTER (WHERE pickup_location_id IS NULL) AS pickup_location_id,
    count(*) FILTER (WHERE dropoff_location_id IS NULL) AS dropoff_location_id,
    count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
    count(*) FILTER (WHERE trip_type IS NULL) AS trip_type
  FROM fact GROUP BY taxi_type
)
SELECT taxi_type, column_name, nulls, rows FROM c
UNPIVOT (nulls FOR column_name IN (vendor_id, passenger_count, ratecodeid, store_and_fwd_flag,
                                   pickup_location_id, dropoff_location_id, payment_type, trip_type))"""

STAGING_FACT_RECONCILIATION_SQL = f"""{FACT_CTE},
s AS (SELECT CASE taxi_type WHEN 'green' THEN 'Green' ELSE 'Yellow' END AS taxi_type,
             CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, 1 AS s, 0 AS f FROM staged
      UNION ALL
      SELECT taxi_type, CAST(date_trunc('month', pickup_datetime) AS DATE), 0, 1 FROM fact)
SELECT taxi_type, pickup_month, CAST(sum(s) AS BIGINT) AS staged, CAST(sum(f) AS BIGINT) AS in_fact,
       CAST(sum(s) - sum(f) AS BIGINT) AS gap
FROM s GROUP BY ALL"""

LAND_RAW_MONTHS_SQL = """
SELECT 'green' AS service, src_year, src_month, VendorID, PULocationID, DOLocationID, trip_distance,
       fare_amount, total_amount, store_and_fwd_flag FROM green_trips
UNION ALL
SELECT 'yellow', src_year, src_month, VendorID, PULocationID, DOLocationID, trip_distance,
       fare_amount, total_amount, store_and_fwd_flag FROM yellow_trips"""


# Results that carry code_trip, stated without it (tests drop the key before comparing).
_FACT_COLS = ("taxi_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
              "ratecodeid, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, "
              "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
              "congestion_surcharge, airport_fee, total_amount, trip_type")

_SAME_KEY = """a.taxi_type = b.taxi_type
      AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
      AND a.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime
      AND a.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime
      AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count
      AND a.trip_distance IS NOT DISTINCT FROM b.trip_distance
      AND a.pickup_location_id IS NOT DISTINCT FROM b.pickup_location_id
      AND a.dropoff_location_id IS NOT DISTINCT FROM b.dropoff_location_id"""

STAGE_GREEN_2022_SQL = f"""{FACT_CTE}
SELECT * EXCLUDE (airport_fee) FROM staged_green WHERE src_year = 2022"""

STAGE_YELLOW_2022_SQL = f"""{FACT_CTE}
SELECT * EXCLUDE (ehail_fee, trip_type) FROM staged_yellow WHERE src_year = 2022"""

STAGE_GREEN_LAST_MONTH_2022_SQL = f"""{FACT_CTE}
SELECT * EXCLUDE (airport_fee) FROM staged_green
WHERE src_year = 2022 AND src_month = (SELECT max(src_month) FROM staged_green WHERE src_year = 2022)"""

UNION_SERVICES_ROWS_SQL = f"""{FACT_CTE}
SELECT {_FACT_COLS} FROM fact_rows"""

NEW_TRIPS_2023_ROWS_SQL = f"""{FACT_CTE}
SELECT {_FACT_COLS} FROM fact_all WHERE src_year = 2023"""

REPLACE_AS_WRITTEN_ROWS_SQL = f"""{FACT_CTE},
b AS (SELECT * FROM fact_rows WHERE src_year * 100 + src_month BETWEEN 202207 AND 202312),
new_in_b AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM fact_a a WHERE {_SAME_KEY}))
SELECT {_FACT_COLS} FROM b AS a WHERE NOT EXISTS (
  SELECT 1 FROM new_in_b b WHERE {_SAME_KEY})"""

RUN_SERVICE_YEAR_ROWS_SQL = f"""{FACT_CTE}
SELECT {_FACT_COLS} FROM fact_a
UNION ALL
SELECT {_FACT_COLS} FROM fact_rows b
WHERE b.taxi_type = 'Yellow' AND b.src_year = 2023
  AND NOT EXISTS (SELECT 1 FROM fact_a a WHERE {_SAME_KEY})"""

LATEST_VERSION_ROWS_SQL = f"""{FACT_CTE},
ranked AS (
  SELECT *, max(src_year * 100 + src_month) OVER (PARTITION BY taxi_type, vendor_id, pickup_datetime,
         dropoff_datetime, passenger_count, trip_distance, pickup_location_id, dropoff_location_id) AS last_ym
  FROM fact_rows
)
SELECT {_FACT_COLS} FROM ranked WHERE src_year * 100 + src_month = last_ym"""

FIRST_VERSION_ROWS_SQL = f"""{FACT_CTE},
ranked AS (
  SELECT *, min(src_year * 100 + src_month) OVER (PARTITION BY taxi_type, vendor_id, pickup_datetime,
         dropoff_datetime, passenger_count, trip_distance, pickup_location_id, dropoff_location_id) AS first_ym
  FROM fact_rows
)
SELECT {_FACT_COLS} FROM ranked WHERE src_year * 100 + src_month = first_ym"""

LATE_TRIPS_ROWS_SQL = f"""{FACT_CTE}
SELECT taxi_type, src_year, src_month, pickup_datetime,
       CAST(src_year * 12 + src_month - (year(pickup_datetime) * 12 + month(pickup_datetime)) AS INTEGER)
         AS months_early
FROM staged
WHERE pickup_datetime IS NOT NULL
  AND year(pickup_datetime) * 12 + month(pickup_datetime) <> src_year * 12 + src_month"""

FARE_RECONCILIATION_ROWS_SQL = f"""{FACT_CTE},
c AS (
  SELECT taxi_type, src_year, src_month, total_amount,
    coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
    + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
    + coalesce(airport_fee, 0) + coalesce(ehail_fee, 0) AS components
  FROM staged
)
SELECT taxi_type, src_year, src_month, total_amount, components, total_amount - components AS difference
FROM c WHERE total_amount IS NULL OR abs(total_amount - components) > 0.01"""


def keyless_by_query() -> dict[str, str]:
    """Reference SQL for results that carry code_trip, to compare with the key column dropped."""
    return {
        "stage_green_year": STAGE_GREEN_2022_SQL,
        "stage_yellow_year": STAGE_YELLOW_2022_SQL,
        "write_staging_overwrite": STAGE_GREEN_2022_SQL,
        "cap_output_files": STAGE_GREEN_2022_SQL,
        "stage_last_month_as_written": STAGE_GREEN_LAST_MONTH_2022_SQL,
        "union_services": UNION_SERVICES_ROWS_SQL,
        "new_trips": NEW_TRIPS_2023_ROWS_SQL,
        "production_delta": NEW_TRIPS_2023_ROWS_SQL,
        "load_fact_incremental": FACT_CTE + " SELECT * FROM fact",
        "load_fact_replace_as_written": REPLACE_AS_WRITTEN_ROWS_SQL,
        "run_service_year": RUN_SERVICE_YEAR_ROWS_SQL,
        "backfill_all_years": FACT_CTE + " SELECT * FROM fact",
        "resume_after_stop": FACT_CTE + " SELECT * FROM fact",
        "upsert_resent_trips": LATEST_VERSION_ROWS_SQL,
        "late_trips": LATE_TRIPS_ROWS_SQL,
        "fare_reconciliation": FARE_RECONCILIATION_ROWS_SQL,
    }


_KEY_PARTITION = ("taxi_type, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, "
                  "pickup_location_id, dropoff_location_id")

ENRICH_TRIPS_ROWS_SQL = f"""{FACT_CTE},
v AS ({DIM_VENDOR_SQL}), p AS ({DIM_PAYMENT_SQL}), r AS ({DIM_RATE_CODE_SQL}), s AS ({DIM_STORE_FWD_FLAG_SQL})
SELECT f.taxi_type, f.vendor_id, f.pickup_datetime, f.total_amount, v.vendor_name, p.payment_desc, r.rateid_desc,
       f.store_and_fwd_flag, s.payment_desc AS store_and_fwd_desc,
       zp.Borough AS pickup_borough, zp.Zone AS pickup_zone, zp.service_zone AS pickup_service_zone,
       zd.Borough AS dropoff_borough, zd.Zone AS dropoff_zone, zd.service_zone AS dropoff_service_zone
FROM fact f
LEFT JOIN v ON v.VendorID = f.vendor_id
LEFT JOIN p ON p.payment_type = f.payment_type
LEFT JOIN r ON r.ratecodeid = f.ratecodeid
LEFT JOIN s ON s.payment_type = f.store_and_fwd_flag
LEFT JOIN zones zp ON zp.LocationID = f.pickup_location_id
LEFT JOIN zones zd ON zd.LocationID = f.dropoff_location_id"""

ADD_TRIP_KEY_ROWS_SQL = """
SELECT 'green' AS taxi_type, lpep_pickup_datetime AS pickup_datetime, TRY_CAST(PULocationID AS INTEGER) AS PULocationID
FROM green_trips
UNION ALL
SELECT 'yellow', tpep_pickup_datetime, TRY_CAST(PULocationID AS INTEGER) FROM yellow_trips"""

PROJECT_GREEN_FACT_ROWS_SQL = f"""{FACT_CTE}
SELECT {_FACT_COLS} FROM fact_rows WHERE taxi_type = 'Green'"""

PROJECT_YELLOW_FACT_ROWS_SQL = f"""{FACT_CTE}
SELECT {_FACT_COLS} FROM fact_rows WHERE taxi_type = 'Yellow'"""

FACT_WITH_MONTH_ROWS_SQL = f"""{FACT_CTE}
SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month FROM fact"""

GREEN_2022_TWICE_ROWS_SQL = f"""{FACT_CTE}
SELECT * EXCLUDE (airport_fee) FROM staged_green WHERE src_year = 2022
UNION ALL
SELECT * EXCLUDE (airport_fee) FROM staged_green WHERE src_year = 2022"""

GREEN_2022_PICKUPS_2022_ROWS_SQL = f"""{FACT_CTE}
SELECT * EXCLUDE (airport_fee) FROM staged_green WHERE src_year = 2022 AND year(pickup_datetime) = 2022"""

STAGED_BOTH_ROWS_SQL = f"""{FACT_CTE}
SELECT VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, src_year, src_month,
       taxi_type, ehail_fee, trip_type
FROM staged"""

RESENT_TRIP_CHANGES_ROWS_SQL = f"""{FACT_CTE},
k AS (
  SELECT *, src_year * 12 + src_month AS ym,
         count(DISTINCT src_year * 12 + src_month) OVER w AS months,
         min(src_year * 12 + src_month) OVER w AS first_ym, max(src_year * 12 + src_month) OVER w AS last_ym
  FROM staged
  WINDOW w AS (PARTITION BY taxi_type, VendorID, pickup_datetime, dropoff_datetime, passenger_count,
                            trip_distance, PULocationID, DOLocationID)
),
money AS (
  SELECT taxi_type, VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, PULocationID,
         DOLocationID, count(*) AS variants
  FROM (SELECT DISTINCT taxi_type, VendorID, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
               PULocationID, DOLocationID, total_amount, fare_amount FROM staged)
  GROUP BY ALL
)
SELECT k.taxi_type,
       make_date(CAST((first_ym - 1) // 12 AS BIGINT), CAST((first_ym - 1) % 12 + 1 AS BIGINT), 1) AS first_month,
       make_date(CAST((last_ym - 1) // 12 AS BIGINT), CAST((last_ym - 1) % 12 + 1 AS BIGINT), 1) AS last_month,
       max(total_amount) FILTER (WHERE ym = first_ym) AS first_total,
       max(total_amount) FILTER (WHERE ym = last_ym) AS last_total
FROM k JOIN money m ON m.taxi_type = k.taxi_type
  AND m.VendorID IS NOT DISTINCT FROM k.VendorID AND m.pickup_datetime IS NOT DISTINCT FROM k.pickup_datetime
  AND m.dropoff_datetime IS NOT DISTINCT FROM k.dropoff_datetime
  AND m.passenger_count IS NOT DISTINCT FROM k.passenger_count
  AND m.trip_distance IS NOT DISTINCT FROM k.trip_distance
  AND m.PULocationID IS NOT DISTINCT FROM k.PULocationID AND m.DOLocationID IS NOT DISTINCT FROM k.DOLocationID
WHERE k.months >= 2 AND m.variants >= 2
GROUP BY k.taxi_type, k.VendorID, k.pickup_datetime, k.dropoff_datetime, k.passenger_count, k.trip_distance,
         k.PULocationID, k.DOLocationID, first_ym, last_ym"""

DUPLICATE_TRIP_KEYS_ROWS_SQL = f"""{FACT_CTE},
per_key AS (
  SELECT count(*) AS rows, count(DISTINCT row({_FACT_COLS})) AS variants
  FROM fact
  GROUP BY {_KEY_PARTITION}
)
SELECT rows, variants = 1 AS identical FROM per_key WHERE rows > 1"""

STREAM_HOURLY_PICKUPS_SQL = f"""{FACT_CTE}
SELECT CAST(date_trunc('hour', s.pickup_datetime) AS TIMESTAMP) AS window_start, z.Borough AS pickup_borough,
       count(*) AS trips, sum(s.total_amount) AS revenue
FROM staged s LEFT JOIN zones z ON z.LocationID = s.PULocationID
WHERE s.pickup_datetime IS NOT NULL
GROUP BY ALL"""


def keyless_extra() -> dict[str, str]:
    """More key-carrying results, stated without the key."""
    return {
        "enrich_trips": ENRICH_TRIPS_ROWS_SQL,
        "add_trip_key": ADD_TRIP_KEY_ROWS_SQL,
        "project_green_fact": PROJECT_GREEN_FACT_ROWS_SQL,
        "project_yellow_fact": PROJECT_YELLOW_FACT_ROWS_SQL,
        "read_table_absent_as_empty": FACT_CTE + " SELECT * FROM fact",
        "fact_partitioned_by_pickup_month": FACT_WITH_MONTH_ROWS_SQL,
        "append_partitioned_by_vendor": GREEN_2022_TWICE_ROWS_SQL,
        "materialize_table": GREEN_2022_PICKUPS_2022_ROWS_SQL,
        "resent_trip_changes": RESENT_TRIP_CHANGES_ROWS_SQL,
        "duplicate_trip_keys": DUPLICATE_TRIP_KEYS_ROWS_SQL,
        "stream_raw_to_staging": STAGED_BOTH_ROWS_SQL,
        "stream_fact_load": FIRST_VERSION_ROWS_SQL,
        "fare_outliers_by_route": FARE_OUTLIERS_BY_ROUTE_ROWS_SQL,
        "prune_anti_join_by_month": FIRST_VERSION_ROWS_SQL,
    }


BOROUGH_PAIR_SPEED_SQL = f"""{FACT_CTE},
t AS (
  SELECT f.taxi_type, zp.Borough AS pickup_borough, zd.Borough AS dropoff_borough, f.trip_distance,
         {_MINUTES.replace('dropoff_datetime', 'f.dropoff_datetime').replace('pickup_datetime', 'f.pickup_datetime')} AS minutes
  FROM fact f
  LEFT JOIN zones zp ON zp.LocationID = f.pickup_location_id
  LEFT JOIN zones zd ON zd.LocationID = f.dropoff_location_id
)
SELECT taxi_type, pickup_borough, dropoff_borough, count(*) AS trips, sum(trip_distance) / sum(minutes / 60.0) AS avg_mph
FROM t WHERE minutes > 0 AND minutes <= 1440 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL"""


# Counts trips under way at each pickup and each midnight by comparing it with every trip.
PEAK_TRIPS_IN_PROGRESS_SQL = f"""{FACT_CTE},
t AS (SELECT taxi_type, pickup_datetime AS a, dropoff_datetime AS b FROM fact WHERE dropoff_datetime > pickup_datetime),
ordinary AS (SELECT * FROM t WHERE b - a < INTERVAL 3 DAY),
long AS (SELECT * FROM t WHERE b - a >= INTERVAL 3 DAY),
moments AS (
  SELECT DISTINCT taxi_type, a AS moment FROM t
  UNION
  SELECT taxi_type, unnest(range(date_trunc('day', min(a)), max(b), INTERVAL 1 DAY)) FROM t GROUP BY taxi_type
),
short_count AS (
  SELECT m.taxi_type, m.moment, count(*) AS n FROM moments m
  JOIN ordinary o ON o.taxi_type = m.taxi_type AND o.a <= m.moment AND o.b > m.moment GROUP BY ALL
),
long_count AS (
  SELECT m.taxi_type, m.moment, count(*) AS n FROM moments m
  JOIN long o ON o.taxi_type = m.taxi_type AND o.a <= m.moment AND o.b > m.moment GROUP BY ALL
),
under_way AS (SELECT taxi_type, moment, sum(n) AS n FROM (FROM short_count UNION ALL FROM long_count) GROUP BY ALL)
SELECT taxi_type, CAST(moment AS DATE) AS day, CAST(n AS BIGINT) AS peak, moment AS peak_from FROM under_way
QUALIFY row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"""

DELIVERY_RECONCILIATION_SQL = """WITH trips AS (
  SELECT 'green' AS service, src_year, src_month, VendorID, total_amount FROM green_trips
  UNION ALL SELECT 'yellow', src_year, src_month, VendorID, total_amount FROM yellow_trips
),
landed AS (
  SELECT service, src_year AS file_year, src_month AS file_month, VendorID, count(*) AS n,
         sum(CASE WHEN isfinite(total_amount) THEN CAST(round(round(total_amount, 2) * 100) AS BIGINT) ELSE 0 END) AS cents
  FROM trips GROUP BY ALL
),
stated AS (
  SELECT lower(trim(service)) AS service, file_year, file_month, VendorID, sum(records) AS n, sum(amount_cents) AS cents
  FROM delivery_notes GROUP BY ALL
)
SELECT coalesce(s.service, l.service) AS service, coalesce(s.file_year, l.file_year) AS file_year,
       coalesce(s.file_month, l.file_month) AS file_month, coalesce(s.VendorID, l.VendorID) AS VendorID,
       CAST(coalesce(s.n, 0) AS BIGINT) AS stated_records, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_records,
       CAST(coalesce(s.cents, 0) AS BIGINT) AS stated_cents, CAST(coalesce(l.cents, 0) AS BIGINT) AS landed_cents,
       coalesce(s.n, 0) = coalesce(l.n, 0) AND coalesce(s.cents, 0) = coalesce(l.cents, 0) AS complete
FROM stated s FULL JOIN landed l ON s.service = l.service AND s.file_year = l.file_year AND s.file_month = l.file_month
  AND s.VendorID IS NOT DISTINCT FROM l.VendorID"""

LONGEST_FEED_GAPS_SQL = f"""{FACT_CTE},
months AS (
  SELECT g.service AS taxi_type, g.year AS src_year, g.month AS src_month, v.VendorID,
         CAST(make_date(g.year, g.month, 1) AS TIMESTAMP) AS a,
         CAST(make_date(g.year, g.month, 1) AS TIMESTAMP) + INTERVAL 1 MONTH AS b
  FROM good g JOIN (SELECT DISTINCT taxi_type, VendorID FROM staged WHERE VendorID IS NOT NULL) v ON v.taxi_type = g.service
),
points AS (
  SELECT taxi_type, src_year, src_month, VendorID, a AS moment FROM months
  UNION ALL SELECT taxi_type, src_year, src_month, VendorID, b FROM months
  UNION ALL
  SELECT s.taxi_type, s.src_year, s.src_month, s.VendorID, s.pickup_datetime FROM staged s
  JOIN months m USING (taxi_type, src_year, src_month, VendorID) WHERE s.pickup_datetime >= m.a AND s.pickup_datetime < m.b
),
gaps AS (SELECT *, lead(moment) OVER (PARTITION BY taxi_type, src_year, src_month, VendorID ORDER BY moment) AS until FROM points)
SELECT taxi_type, src_year, src_month, VendorID, moment AS gap_from, until AS gap_to, epoch(until - moment) / 3600.0 AS gap_hours
FROM gaps WHERE until IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY taxi_type, src_year, src_month, VendorID ORDER BY until - moment DESC, moment) = 1"""

EXPIRING_LANDED_FILES_SQL = f"""{FACT_CTE},
loaded AS (SELECT * FROM staged WHERE src_year = 2022),
raw AS (
  SELECT 'green' AS taxi_type, * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
  FROM ({CONFORM_GREEN_SQL})
  UNION ALL BY NAME
  SELECT 'yellow' AS taxi_type, * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
  FROM ({CONFORM_YELLOW_SQL})
),
files AS (
  SELECT object_path, landed_at, regexp_extract(object_path, {_NAME}, 3) AS service,
         CAST(regexp_extract(object_path, {_NAME}, 4) AS INTEGER) AS year, CAST(regexp_extract(object_path, {_NAME}, 5) AS INTEGER) AS month
  FROM raw_files WHERE magic = 'PAR1' AND regexp_matches(object_path, {_NAME})
),
counts AS (
  SELECT a.taxi_type, a.src_year, a.src_month, count(*) AS trips, count(*) FILTER (NOT EXISTS (
    SELECT 1 FROM loaded b WHERE a.taxi_type = b.taxi_type
      AND a.VendorID IS NOT DISTINCT FROM b.VendorID AND a.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime
      AND a.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count
      AND a.trip_distance IS NOT DISTINCT FROM b.trip_distance AND a.PULocationID IS NOT DISTINCT FROM b.PULocationID
      AND a.DOLocationID IS NOT DISTINCT FROM b.DOLocationID)) AS missing
  FROM raw a GROUP BY ALL
)
SELECT f.object_path, f.landed_at + INTERVAL 60 DAY AS deleted_at, coalesce(c.trips, 0) AS trips, coalesce(c.missing, 0) AS missing
FROM files f LEFT JOIN counts c ON c.taxi_type = f.service AND c.src_year = f.year AND c.src_month = f.month
WHERE f.service IN ('green', 'yellow') AND f.month BETWEEN 1 AND 12"""

FARE_OUTLIERS_BY_ROUTE_ROWS_SQL = f"""{FACT_CTE},
charged AS (SELECT taxi_type, pickup_location_id, dropoff_location_id, fare_amount FROM fact
            WHERE isfinite(fare_amount) AND fare_amount > 0 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL),
usual AS (
  SELECT pickup_location_id, dropoff_location_id, quantile_disc(fare_amount, 0.5) AS usual_fare,
         quantile_disc(fare_amount, 0.75) + 3 * (quantile_disc(fare_amount, 0.75) - quantile_disc(fare_amount, 0.25)) AS fare_limit
  FROM charged GROUP BY ALL
)
SELECT taxi_type, pickup_location_id, dropoff_location_id, fare_amount, usual_fare, fare_limit
FROM charged JOIN usual USING (pickup_location_id, dropoff_location_id) WHERE fare_amount > fare_limit + 0.005"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by the job it checks."""
    return {
        "conform_green": CONFORM_GREEN_SQL,
        "conform_yellow": CONFORM_YELLOW_SQL,
        "tag_service": TAG_SERVICE_SQL,
        "rename_timestamps": RENAME_TIMESTAMPS_SQL,
        "scan_month": SCAN_MONTH_SQL,
        "scan_year_with_failures": SCAN_YEAR_WITH_FAILURES_SQL,
        "load_report": LOAD_REPORT_SQL,
        "landing_audit": LANDING_AUDIT_SQL,
        "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
        "batch_row_counts": BATCH_ROW_COUNTS_SQL,
        "batch_preview": BATCH_PREVIEW_SQL,
        "read_zone_seed": ZONES_SQL,
        "dim_location": ZONES_SQL,
        "dim_vendor": DIM_VENDOR_SQL,
        "dim_payment": DIM_PAYMENT_SQL,
        "dim_rate_code": DIM_RATE_CODE_SQL,
        "dim_store_fwd_flag": DIM_STORE_FWD_FLAG_SQL,
        "build_dimensions": BUILD_DIMENSIONS_SQL,
        "truncate_staging": TRUNCATE_STAGING_SQL,
        "land_raw_months": LAND_RAW_MONTHS_SQL,
        "performance_summary": PERFORMANCE_SUMMARY_SQL,
        "top_zone_pairs": TOP_ZONE_PAIRS_SQL,
        "top_pickup_zones_monthly": TOP_PICKUP_ZONES_MONTHLY_SQL,
        "hourly_demand_by_borough": HOURLY_DEMAND_BY_BOROUGH_SQL,
        "weekday_hour_profile": WEEKDAY_HOUR_PROFILE_SQL,
        "payment_mix_monthly": PAYMENT_MIX_MONTHLY_SQL,
        "tip_rate_by_borough": TIP_RATE_BY_BOROUGH_SQL,
        "duration_stats_by_borough": DURATION_STATS_BY_BOROUGH_SQL,
        "airport_trips_monthly": AIRPORT_TRIPS_MONTHLY_SQL,
        "vendor_share_monthly": VENDOR_SHARE_MONTHLY_SQL,
        "revenue_rollup": REVENUE_ROLLUP_SQL,
        "monthly_revenue_trend": MONTHLY_REVENUE_TREND_SQL,
        "fare_per_mile_by_rate_code": FARE_PER_MILE_BY_RATE_CODE_SQL,
        "zone_daily_counts": ZONE_DAILY_COUNTS_SQL,
        "passenger_distribution": PASSENGER_DISTRIBUTION_SQL,
        "surcharges_monthly": SURCHARGES_MONTHLY_SQL,
        "store_fwd_share_by_vendor": STORE_FWD_SHARE_BY_VENDOR_SQL,
        "service_zone_summary": SERVICE_ZONE_SUMMARY_SQL,
        "zone_name_revenue": ZONE_NAME_REVENUE_SQL,
        "trip_quality_report": TRIP_QUALITY_REPORT_SQL,
        "unmatched_codes": UNMATCHED_CODES_SQL,
        "null_code_counts": NULL_CODE_COUNTS_SQL,
        "staging_fact_reconciliation": STAGING_FACT_RECONCILIATION_SQL,
        "stream_hourly_pickups": STREAM_HOURLY_PICKUPS_SQL,
        "borough_pair_speed": BOROUGH_PAIR_SPEED_SQL,
        "peak_trips_in_progress": PEAK_TRIPS_IN_PROGRESS_SQL,
        "delivery_reconciliation": DELIVERY_RECONCILIATION_SQL,
        "longest_feed_gaps": LONGEST_FEED_GAPS_SQL,
        "expiring_landed_files": EXPIRING_LANDED_FILES_SQL,
    }
