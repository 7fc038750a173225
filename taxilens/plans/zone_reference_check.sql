WITH u AS (
  SELECT location_id, sum(p) AS pickups, sum(d) AS dropoffs FROM (
    SELECT pu_location_id AS location_id, 1 AS p, 0 AS d FROM trip_records
    UNION ALL
    SELECT do_location_id, 0, 1 FROM trip_records
  ) WHERE location_id IS NOT NULL GROUP BY location_id
), e AS (
  SELECT location_id, count(*) AS entries FROM taxi_zones GROUP BY location_id
), b AS (
  SELECT coalesce(u.location_id, e.location_id) AS location_id,
         CAST(coalesce(e.entries, 0) AS BIGINT) AS entries,
         CAST(coalesce(u.pickups, 0) AS BIGINT) AS pickups,
         CAST(coalesce(u.dropoffs, 0) AS BIGINT) AS dropoffs
  FROM u FULL OUTER JOIN e ON u.location_id = e.location_id
)
SELECT * FROM b WHERE (entries = 0 AND (pickups > 0 OR dropoffs > 0)) OR entries >= 2
