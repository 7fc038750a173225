SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file FROM trip_records
WHERE passenger_count IS NOT NULL AND NOT coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false)
  AND do_location_id IS NOT NULL
  AND fare_amount IS NOT NULL AND NOT coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false)
