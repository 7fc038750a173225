SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file FROM trip_records WHERE NOT (coalesce(CAST(passenger_count AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(ratecode_id AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(extra AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tip_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(total_amount AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan'), false) OR coalesce(CAST(airport_fee AS VARCHAR) IN ('nan', '-nan'), false))
