WITH pickup_trips AS (
  SELECT tpep_pickup_datetime AS pickup_ts, pu_location_id, payment_type, tip_amount,
         strftime(tpep_pickup_datetime, '%Y-%m-%d-%H') AS hour, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS day
  FROM trip_records
  WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false))
    AND tpep_pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL
    AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
), pay AS (
  SELECT hour, payment_type, count(*) AS trips FROM pickup_trips GROUP BY hour, payment_type
), ranked AS (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY trips DESC, payment_type) AS INTEGER) AS rank,
         payment_type, trips FROM pay
)
SELECT hour, rank, payment_type, trips FROM ranked
