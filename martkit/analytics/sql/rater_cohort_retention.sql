WITH days AS (
    SELECT account_id, timezone('America/New_York', timezone('UTC', rated_ts))::DATE AS day
    FROM movie_ratings
    WHERE rated_ts IS NOT NULL
), started AS (
    SELECT *, min(day) OVER (PARTITION BY account_id) AS start FROM days
), months AS (
    SELECT account_id, date_trunc('month', start)::DATE AS cohort_month,
           (12 * (year(day) - year(start)) + month(day) - month(start) - (
               day(day) < day(start) AND NOT (day = last_day(day) AND start = last_day(start))
           )::INT)::INT AS months_since
    FROM started
), cohorts AS (
    SELECT cohort_month, count(DISTINCT account_id) AS cohort_accounts FROM months GROUP BY ALL
)
SELECT cohort_month, months_since, count(*) AS ratings,
       count(DISTINCT account_id) AS active_accounts, cohort_accounts,
       count(DISTINCT account_id) / cohort_accounts AS retention
FROM months JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_accounts
