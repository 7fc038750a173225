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
), zones AS (
  SELECT location_id, borough, zone, service_zone, label FROM (
    SELECT *, coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') AS label,
           row_number() OVER (PARTITION BY location_id ORDER BY coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') DESC) AS rn
    FROM taxi_zones WHERE location_id IS NOT NULL
  ) WHERE rn = 1
), top AS (
  SELECT d.day, d.rank, z.label, d.avg_pax, d.avg_fare, d.stddev_fare
  FROM dranked d LEFT JOIN zones z ON d.do_location_id = z.location_id
  WHERE d.rank <= 5
)
SELECT day,
       max(CASE WHEN rank = 1 THEN label END) AS DO0,
       max(CASE WHEN rank = 1 THEN avg_pax END) AS avg_pax_DO0,
       max(CASE WHEN rank = 1 THEN avg_fare END) AS avg_fare_DO0,
       max(CASE WHEN rank = 1 THEN stddev_fare END) AS stddev_fare_DO0,
       max(CASE WHEN rank = 2 THEN label END) AS DO1,
       max(CASE WHEN rank = 2 THEN avg_pax END) AS avg_pax_DO1,
       max(CASE WHEN rank = 2 THEN avg_fare END) AS avg_fare_DO1,
       max(CASE WHEN rank = 2 THEN stddev_fare END) AS stddev_fare_DO1,
       max(CASE WHEN rank = 3 THEN label END) AS DO2,
       max(CASE WHEN rank = 3 THEN avg_pax END) AS avg_pax_DO2,
       max(CASE WHEN rank = 3 THEN avg_fare END) AS avg_fare_DO2,
       max(CASE WHEN rank = 3 THEN stddev_fare END) AS stddev_fare_DO2,
       max(CASE WHEN rank = 4 THEN label END) AS DO3,
       max(CASE WHEN rank = 4 THEN avg_pax END) AS avg_pax_DO3,
       max(CASE WHEN rank = 4 THEN avg_fare END) AS avg_fare_DO3,
       max(CASE WHEN rank = 4 THEN stddev_fare END) AS stddev_fare_DO3,
       max(CASE WHEN rank = 5 THEN label END) AS DO4,
       max(CASE WHEN rank = 5 THEN avg_pax END) AS avg_pax_DO4,
       max(CASE WHEN rank = 5 THEN avg_fare END) AS avg_fare_DO4,
       max(CASE WHEN rank = 5 THEN stddev_fare END) AS stddev_fare_DO4
FROM top GROUP BY day ORDER BY day
