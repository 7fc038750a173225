WITH kept AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM (SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file FROM trip_records WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false)))
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
    AND tpep_dropoff_datetime > tpep_pickup_datetime
), hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2021-12-01', TIMESTAMP '2022-02-28 23:00:00', INTERVAL 1 HOUR)) AS h
), parts AS (
  SELECT h, a, b, greatest(a, h) AS from_, least(b, h + INTERVAL 1 HOUR) AS until
  FROM hours JOIN kept ON a < h + INTERVAL 1 HOUR AND b > h
), peaks AS (
  -- The number under way is highest right after some trip of the hour begins, or at the hour's start.
  SELECT x.h, x.from_, count(*) AS n FROM (SELECT DISTINCT h, from_ FROM parts) x
  JOIN parts y ON x.h = y.h AND y.from_ <= x.from_ AND y.until > x.from_ GROUP BY ALL
)
SELECT strftime(h, '%Y-%m-%d-%H') AS hour, count(*) AS trips,
       (SELECT max(n) FROM peaks WHERE peaks.h = parts.h) AS peak,
       sum(date_diff('microsecond', from_, until)) / 3600000000.0 AS mean_busy
FROM parts GROUP BY h
