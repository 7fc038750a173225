WITH t AS (
  SELECT tpep_pickup_datetime AS pickup_ts, pu_location_id, payment_type = 1 AS card,
         CASE WHEN payment_type = 1 THEN tip_amount / NULLIF(total_amount - tolls_amount, 0) END AS ratio
  FROM trip_records
  WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false)) AND payment_type IS NOT NULL AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
)
SELECT CAST(year(pickup_ts) AS VARCHAR) || '-' || CAST(month(pickup_ts) AS VARCHAR) AS month, pu_location_id, count(*) AS trips,
       count(*) FILTER (WHERE card) AS card_trips, avg(ratio) AS tip_percentage
FROM t GROUP BY year(pickup_ts), month(pickup_ts), pu_location_id
