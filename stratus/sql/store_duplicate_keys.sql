SELECT source, city, obs_time_utc, count(*) AS rows, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
  count(DISTINCT (country, lat, lon, obs_type, temp_c, humidity, pressure_hpa, wind_speed_ms, condition, raw, qc_note)) > 1 AS differs
FROM observation_store GROUP BY ALL HAVING count(*) > 1
