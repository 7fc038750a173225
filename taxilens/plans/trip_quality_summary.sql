WITH d AS (
  SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file, count(*) AS copies FROM trip_records GROUP BY ALL
), f AS (
  SELECT source_file, copies,
         (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false)) AS nan_row,
         coalesce(store_and_fwd_flag = '' OR source_file = '', false) AS blank_row,
         passenger_count IS NULL AS null_passenger,
         (payment_type IS NULL OR fare_amount IS NULL OR tip_amount IS NULL OR tolls_amount IS NULL OR total_amount IS NULL) AS null_amount,
         NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2021-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01 00:00:00', false) AS out_of_period,
         coalesce(fare_amount < 0, false) AS negative_fare,
         coalesce(total_amount - tolls_amount = 0, false) AS zero_denominator
  FROM d
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN nan_row THEN copies ELSE 0 END) AS BIGINT) AS nan_rows,
       CAST(sum(CASE WHEN nan_row AND blank_row THEN copies ELSE 0 END) AS BIGINT) AS nan_rows_exempt,
       CAST(sum(CASE WHEN null_passenger THEN copies ELSE 0 END) AS BIGINT) AS null_passenger,
       CAST(sum(CASE WHEN null_amount THEN copies ELSE 0 END) AS BIGINT) AS null_amount,
       CAST(sum(CASE WHEN out_of_period THEN copies ELSE 0 END) AS BIGINT) AS out_of_period,
       CAST(sum(CASE WHEN negative_fare THEN copies ELSE 0 END) AS BIGINT) AS negative_fare,
       CAST(sum(CASE WHEN zero_denominator THEN copies ELSE 0 END) AS BIGINT) AS zero_denominator,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM f GROUP BY source_file
