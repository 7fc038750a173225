WITH s AS (
  SELECT line_id, source_file, line, regexp_replace(line, '\r$', '') AS stripped FROM trip_lines
), fl AS (
  SELECT *, list_transform(string_split(stripped, ','), lambda x: trim(x, ' 	')) AS f FROM s
), classified AS (
  SELECT line_id, source_file,
         CASE WHEN regexp_full_match(stripped, '[ \t]*') THEN 'blank'
              WHEN f[1] = 'vendor_id' THEN 'header'
              WHEN len(f) <> 19 THEN 'field_count'
              WHEN NOT ((f[2] = 'null' OR (CASE WHEN f[2] = 'null' THEN NULL WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(f[2] AS TIMESTAMP) END) IS NOT NULL) AND (f[3] = 'null' OR (CASE WHEN f[3] = 'null' THEN NULL WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(f[3] AS TIMESTAMP) END) IS NOT NULL)) THEN 'bad_timestamp'
              WHEN NOT ((f[1] = 'null' OR (CASE WHEN f[1] = 'null' THEN NULL WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END) IS NOT NULL) AND (f[4] = 'null' OR (CASE WHEN f[4] = 'null' THEN NULL WHEN f[4] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END) IS NOT NULL) AND (f[5] = 'null' OR (CASE WHEN f[5] = 'null' THEN NULL WHEN f[5] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END) IS NOT NULL) AND (f[6] = 'null' OR (CASE WHEN f[6] = 'null' THEN NULL WHEN f[6] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END) IS NOT NULL) AND (f[8] = 'null' OR (CASE WHEN f[8] = 'null' THEN NULL WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END) IS NOT NULL) AND (f[9] = 'null' OR (CASE WHEN f[9] = 'null' THEN NULL WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END) IS NOT NULL) AND (f[10] = 'null' OR (CASE WHEN f[10] = 'null' THEN NULL WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END) IS NOT NULL) AND (f[11] = 'null' OR (CASE WHEN f[11] = 'null' THEN NULL WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END) IS NOT NULL) AND (f[12] = 'null' OR (CASE WHEN f[12] = 'null' THEN NULL WHEN f[12] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END) IS NOT NULL) AND (f[13] = 'null' OR (CASE WHEN f[13] = 'null' THEN NULL WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[13] AS DOUBLE) END) IS NOT NULL) AND (f[14] = 'null' OR (CASE WHEN f[14] = 'null' THEN NULL WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[14] AS DOUBLE) END) IS NOT NULL) AND (f[15] = 'null' OR (CASE WHEN f[15] = 'null' THEN NULL WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[15], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[15] AS DOUBLE) END) IS NOT NULL) AND (f[16] = 'null' OR (CASE WHEN f[16] = 'null' THEN NULL WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[16], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[16] AS DOUBLE) END) IS NOT NULL) AND (f[17] = 'null' OR (CASE WHEN f[17] = 'null' THEN NULL WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[17], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[17] AS DOUBLE) END) IS NOT NULL) AND (f[18] = 'null' OR (CASE WHEN f[18] = 'null' THEN NULL WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[18], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[18] AS DOUBLE) END) IS NOT NULL) AND (f[19] = 'null' OR (CASE WHEN f[19] = 'null' THEN NULL WHEN f[19] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[19], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[19] AS DOUBLE) END) IS NOT NULL)) THEN 'bad_number'
              ELSE 'valid' END AS outcome,
         CASE WHEN f[1] = 'null' THEN NULL WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS vendor_id,
         CASE WHEN f[2] = 'null' THEN NULL WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS tpep_pickup_datetime,
         CASE WHEN f[3] = 'null' THEN NULL WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(f[3] AS TIMESTAMP) END AS tpep_dropoff_datetime,
         CASE WHEN f[4] = 'null' THEN NULL WHEN f[4] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS passenger_count,
         CASE WHEN f[5] = 'null' THEN NULL WHEN f[5] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS trip_distance,
         CASE WHEN f[6] = 'null' THEN NULL WHEN f[6] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS ratecode_id,
         CASE WHEN f[7] = 'null' THEN NULL ELSE f[7] END AS store_and_fwd_flag,
         CASE WHEN f[8] = 'null' THEN NULL WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS pu_location_id,
         CASE WHEN f[9] = 'null' THEN NULL WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS do_location_id,
         CASE WHEN f[10] = 'null' THEN NULL WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS payment_type,
         CASE WHEN f[11] = 'null' THEN NULL WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END AS fare_amount,
         CASE WHEN f[12] = 'null' THEN NULL WHEN f[12] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END AS extra,
         CASE WHEN f[13] = 'null' THEN NULL WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[13] AS DOUBLE) END AS mta_tax,
         CASE WHEN f[14] = 'null' THEN NULL WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[14] AS DOUBLE) END AS tip_amount,
         CASE WHEN f[15] = 'null' THEN NULL WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[15], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[15] AS DOUBLE) END AS tolls_amount,
         CASE WHEN f[16] = 'null' THEN NULL WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[16], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[16] AS DOUBLE) END AS improvement_surcharge,
         CASE WHEN f[17] = 'null' THEN NULL WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[17], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[17] AS DOUBLE) END AS total_amount,
         CASE WHEN f[18] = 'null' THEN NULL WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[18], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[18] AS DOUBLE) END AS congestion_surcharge,
         CASE WHEN f[19] = 'null' THEN NULL WHEN f[19] = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(f[19], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[19] AS DOUBLE) END AS airport_fee
  FROM fl
), tip_trips AS (
  SELECT tpep_pickup_datetime AS pickup_ts, payment_type, tip_amount, tolls_amount, total_amount
  FROM classified
  WHERE outcome = 'valid' AND NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false))
    AND tpep_pickup_datetime IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00'
    AND payment_type = 1
)
SELECT CAST(year(pickup_ts) AS VARCHAR) || '-' || CAST(month(pickup_ts) AS VARCHAR) AS month, avg(tip_amount / NULLIF(total_amount - tolls_amount, 0)) AS tip_percentage, count(*) AS trips_number
FROM tip_trips WHERE tip_amount / NULLIF(total_amount - tolls_amount, 0) IS NOT NULL
GROUP BY year(pickup_ts), month(pickup_ts) ORDER BY year(pickup_ts), month(pickup_ts)
