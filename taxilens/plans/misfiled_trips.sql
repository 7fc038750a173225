WITH t AS (
  SELECT source_file, regexp_extract(source_file, '(\d{4}-\d{2})$', 1) AS file_month,
         strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, tpep_pickup_datetime AS ts
  FROM trip_records
)
SELECT source_file, pickup_month, count(*) AS trips, min(ts) AS earliest, max(ts) AS latest
FROM t WHERE pickup_month IS DISTINCT FROM file_month
GROUP BY source_file, pickup_month
