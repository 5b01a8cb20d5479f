SELECT location_id, borough, zone_name
FROM taxi_zones
WHERE EXISTS (FROM yellow_trips WHERE pulocationid = location_id)
  AND NOT EXISTS (FROM green_trips WHERE pulocationid = location_id)
