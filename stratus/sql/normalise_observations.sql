WITH {valid_observations}
SELECT seq, source, city, country, lat, lon, obs_type, obs_time_utc, temp_c, humidity, pressure_hpa,
       wind_speed_ms, condition, ingest_ts, raw
FROM valid
