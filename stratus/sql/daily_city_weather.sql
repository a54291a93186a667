WITH {store_current}
SELECT source, city, CAST(timezone('Asia/Bangkok', obs_time_utc) AS DATE) AS local_day, count(*) AS readings,
  min(temp_c) AS min_temp, max(temp_c) AS max_temp, avg(temp_c) AS avg_temp, avg(humidity) AS avg_humidity,
  max(wind_speed_ms) AS max_wind, COALESCE(bool_or(lower(condition) LIKE '%rain%'), false) AS any_rain
FROM cur GROUP BY ALL
