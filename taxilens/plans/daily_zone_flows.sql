WITH zones AS (
  SELECT location_id, borough, zone, service_zone, label FROM (
    SELECT *, coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') AS label,
           row_number() OVER (PARTITION BY location_id ORDER BY coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') DESC) AS rn
    FROM taxi_zones WHERE location_id IS NOT NULL
  ) WHERE rn = 1
), f AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS day, pu_location_id, do_location_id, count(*) AS trips
  FROM trip_records WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false)) AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank FROM f
)
SELECT r.day, r.rank, r.pu_location_id, r.do_location_id, r.trips, zp.label AS pu_label, zd.label AS do_label
FROM r LEFT JOIN zones zp ON r.pu_location_id = zp.location_id
       LEFT JOIN zones zd ON r.do_location_id = zd.location_id
WHERE r.rank <= 10
