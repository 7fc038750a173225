WITH dropoff_trips AS (
  SELECT tpep_pickup_datetime AS pickup_ts, passenger_count, do_location_id, fare_amount,
         strftime(tpep_pickup_datetime, '%Y-%m-%d') AS day
  FROM trip_records
  WHERE NOT ((coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false)) AND NOT coalesce(store_and_fwd_flag = '' OR source_file = '', false))
    AND passenger_count IS NOT NULL AND NOT coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false)
    AND fare_amount IS NOT NULL AND NOT coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false)
    AND do_location_id IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
), dstats AS (
  SELECT day, do_location_id, count(*) AS trips, avg(passenger_count) AS avg_pax,
         avg(fare_amount) AS avg_fare, stddev_pop(fare_amount) AS stddev_fare
  FROM dropoff_trips GROUP BY day, do_location_id
), dranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY trips DESC, do_location_id) AS INTEGER) AS rank FROM dstats
)
SELECT day, rank, do_location_id, trips FROM dranked
