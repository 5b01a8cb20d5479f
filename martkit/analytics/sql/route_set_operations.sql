WITH yellow AS (SELECT pulocationid, dolocationid FROM yellow_trips),
green AS (SELECT pulocationid, dolocationid FROM green_trips),
results AS (
    SELECT 'union' AS operation, * FROM (FROM yellow UNION FROM green)
    UNION ALL SELECT 'union_all', * FROM (FROM yellow UNION ALL FROM green)
    UNION ALL SELECT 'common', * FROM (FROM yellow INTERSECT FROM green)
    UNION ALL SELECT 'common_all', * FROM (FROM yellow INTERSECT ALL FROM green)
    UNION ALL SELECT 'yellow_only', * FROM (FROM yellow EXCEPT FROM green)
    UNION ALL SELECT 'yellow_surplus', * FROM (FROM yellow EXCEPT ALL FROM green)
    UNION ALL
    SELECT 'yellow_only_all', * FROM yellow ANTI JOIN green
        ON yellow.pulocationid IS NOT DISTINCT FROM green.pulocationid
        AND yellow.dolocationid IS NOT DISTINCT FROM green.dolocationid
)
SELECT *, count(*) AS copies FROM results GROUP BY ALL
