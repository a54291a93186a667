SELECT source, city, country, lat, lon, obs_type, obs_time_utc, temp_c, humidity, pressure_hpa, wind_speed_ms,
       condition, ingest_ts, raw, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC, object_name DESC) AS rn,
         count(*) OVER (PARTITION BY source, city, obs_time_utc) AS copies
  FROM lake_rows) WHERE rn = 1
