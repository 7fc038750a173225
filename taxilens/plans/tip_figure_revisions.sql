WITH tip_trips AS (
  SELECT source_file, tpep_pickup_datetime AS pickup_ts, payment_type, tip_amount, tolls_amount, total_amount
  FROM trip_records
  WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false))
    AND tpep_pickup_datetime IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND payment_type = 1
), ratios AS (
  SELECT source_file, pickup_ts, tip_amount / NULLIF(total_amount - tolls_amount, 0) AS ratio FROM tip_trips
), arrivals AS (
  SELECT DISTINCT source_file, date_trunc('month', pickup_ts) AS m FROM ratios WHERE ratio IS NOT NULL
), figures AS (
  SELECT a.source_file, a.m, count(*) AS n, avg(ratio) AS p,
         nullif(count(*) FILTER (r.source_file < a.source_file), 0) AS previous_n, avg(ratio) FILTER (r.source_file < a.source_file) AS previous_p
  FROM arrivals a JOIN ratios r ON date_trunc('month', r.pickup_ts) = a.m AND r.source_file <= a.source_file
  WHERE ratio IS NOT NULL GROUP BY ALL
)
SELECT source_file, CAST(year(m) AS VARCHAR) || '-' || CAST(month(m) AS VARCHAR) AS month, n AS trips_number, p AS tip_percentage,
       previous_n AS previous_trips_number, previous_p AS previous_tip_percentage
FROM figures ORDER BY source_file, m
