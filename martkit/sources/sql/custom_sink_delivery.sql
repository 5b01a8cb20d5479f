SELECT file_date, count(*) AS delivered, count(*) AS distinct_ids,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue
FROM yellow_trips
GROUP BY ALL
