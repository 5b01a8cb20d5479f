WITH times AS (
    SELECT tpep_pickup_datetime AS pickup_ts, file_date, date_trunc('second', pickup_ts) AS wall,
           timezone('America/New_York', wall) AS instant
    FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT pickup_ts, dayofweek(pickup_ts)::INT + 1 AS weekday,
       dayofyear(pickup_ts)::INT AS day_of_year, week(pickup_ts)::INT AS iso_week,
       date_trunc('hour', pickup_ts) AS hour_start, last_day(pickup_ts) AS month_end,
       pickup_ts::DATE + (8 - isodow(pickup_ts))::INT AS next_monday,
       (pickup_ts + INTERVAL 1 MONTH)::DATE AS month_later,
       strftime(pickup_ts, '%d/%m/%Y %H:%M:%S') AS pickup_text,
       (pickup_ts::DATE - file_date)::INT AS days_after_file,
       -- A wall-clock time that occurs twice means the first of the two instants.
       epoch(instant)::BIGINT
           - if(timezone('America/New_York', instant - INTERVAL 1 HOUR) = wall, 3600, 0)
           AS epoch_seconds
FROM times
