WITH zones AS (
  SELECT location_id, borough, zone, service_zone, label FROM (
    SELECT *, coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') AS label,
           row_number() OVER (PARTITION BY location_id ORDER BY coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') DESC) AS rn
    FROM taxi_zones WHERE location_id IS NOT NULL
  ) WHERE rn = 1
), t AS (
  SELECT tpep_pickup_datetime AS pickup_ts, pu_location_id, tip_amount / NULLIF(total_amount - tolls_amount, 0) AS ratio
  FROM trip_records
  WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false))
    AND tpep_pickup_datetime IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00' AND payment_type = 1
)
SELECT CAST(year(t.pickup_ts) AS VARCHAR) || '-' || CAST(month(t.pickup_ts) AS VARCHAR) AS month, z.borough, avg(t.ratio) AS tip_percentage, count(*) AS trips_number
FROM t LEFT JOIN zones z ON t.pu_location_id = z.location_id
WHERE t.ratio IS NOT NULL
GROUP BY year(t.pickup_ts), month(t.pickup_ts), z.borough
