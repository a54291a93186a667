WITH {store_current}
SELECT source, city, obs_time_utc, temp_c,
  count(*) OVER w AS window_readings, avg(temp_c) OVER w AS avg_temp_3h
FROM cur
WINDOW w AS (PARTITION BY source, city ORDER BY obs_time_utc
             RANGE BETWEEN INTERVAL '3 hours' - INTERVAL '1 microsecond' PRECEDING AND CURRENT ROW)
