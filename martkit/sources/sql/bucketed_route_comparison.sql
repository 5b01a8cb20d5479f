SELECT pulocationid, dolocationid,
       count(*) FILTER (yellow) AS yellow_count, count(*) FILTER (NOT yellow) AS green_count,
       avg(total_amount) FILTER (yellow AND isfinite(total_amount)) AS yellow_avg_total,
       avg(total_amount) FILTER (NOT yellow AND isfinite(total_amount)) AS green_avg_total
FROM (SELECT *, true AS yellow FROM yellow_trips
      UNION ALL BY NAME
      SELECT *, false AS yellow FROM green_trips)
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
