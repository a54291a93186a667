WITH {store_current}
SELECT source, city, date_trunc('hour', obs_time_utc) AS hour_start, count(*) AS readings,
  avg(temp_c) AS avg_temp, min(temp_c) AS min_temp, max(temp_c) AS max_temp, avg(humidity) AS avg_humidity,
  avg(wind_speed_ms) AS avg_wind, max(wind_speed_ms) AS max_wind
FROM cur GROUP BY ALL
