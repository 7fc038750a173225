WITH tip_trips AS (
  SELECT tpep_pickup_datetime AS pickup_ts, payment_type, tip_amount, tolls_amount, total_amount
  FROM trip_records
  WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false))
    AND tpep_pickup_datetime IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND payment_type = 1
)
SELECT CAST(year(pickup_ts) AS VARCHAR) || '-' || CAST(month(pickup_ts) AS VARCHAR) AS month,
       count(tip_amount / NULLIF(total_amount - tolls_amount, 0)) AS trips_number, count(*) AS trips_number_sql,
       count(*) - count(tip_amount / NULLIF(total_amount - tolls_amount, 0)) AS undefined_ratio_trips
FROM tip_trips
GROUP BY year(pickup_ts), month(pickup_ts) ORDER BY year(pickup_ts), month(pickup_ts)
