SELECT pulocationid, count(tip) AS tip_count, coalesce(sum(tip), 0) AS tip_sum,
       avg(tip) AS avg_tip, avg(tip) AS avg_tip_sql
FROM (SELECT pulocationid, if(isfinite(tip_amount), tip_amount, NULL) AS tip FROM yellow_trips)
GROUP BY pulocationid
