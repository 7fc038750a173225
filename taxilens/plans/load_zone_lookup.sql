WITH zones AS (
  SELECT location_id, borough, zone, service_zone, label FROM (
    SELECT *, coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') AS label,
           row_number() OVER (PARTITION BY location_id ORDER BY coalesce(borough, '') || '/' || coalesce(zone, '') || '/' || coalesce(service_zone, '') DESC) AS rn
    FROM taxi_zones WHERE location_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT location_id, borough, zone, service_zone, label FROM zones
