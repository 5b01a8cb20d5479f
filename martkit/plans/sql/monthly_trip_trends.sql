WITH records AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_ts
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime
    FROM green_trips
), months AS (
    SELECT date_trunc('month', pickup_ts) AS first_day, taxi_type, count(*) AS n
    FROM records WHERE year(pickup_ts) IN (2020, 2021)
    GROUP BY ALL
)
SELECT year(m.first_day)::INT AS pickup_year, month(m.first_day)::INT AS pickup_month,
       m.taxi_type, m.n AS trips_count,
       m.n / (SELECT sum(n) FROM months WHERE first_day = m.first_day) AS fleet_share,
       m.n / a.n - 1 AS monthly_growth, m.n / b.n - 1 AS yearly_growth
FROM months m
LEFT JOIN months a ON a.taxi_type = m.taxi_type AND a.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months b ON b.taxi_type = m.taxi_type AND b.first_day = m.first_day - INTERVAL 1 YEAR
