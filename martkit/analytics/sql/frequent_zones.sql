SELECT column_name, zone_id
FROM (SELECT pulocationid, dolocationid FROM yellow_trips)
    UNPIVOT (zone_id FOR column_name IN (pulocationid, dolocationid))
GROUP BY column_name, zone_id
QUALIFY count(*) * 100 > sum(count(*)) OVER (PARTITION BY column_name)
