SELECT tpep_pickup_datetime AS pickup_ts,
       CAST(year(tpep_pickup_datetime) AS VARCHAR) || '-' || CAST(month(tpep_pickup_datetime) AS VARCHAR) AS month,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS day,
       strftime(tpep_pickup_datetime, '%Y-%m-%d-%H') AS hour,
       tip_amount / NULLIF(total_amount - tolls_amount, 0) AS tip_ratio
FROM trip_records
