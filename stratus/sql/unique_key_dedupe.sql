WITH {valid_observations},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY batch_id DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY source, city, obs_time_utc) AS polls
  FROM valid
)
SELECT seq, polls, source, city, country, lat, lon, obs_type, obs_time_utc, temp_c, humidity, pressure_hpa,
       wind_speed_ms, condition, ingest_ts, raw
FROM ranked WHERE rn = 1
