WITH {valid_observations},
last_row AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY batch_id DESC, seq DESC) AS rn
                 FROM valid) WHERE rn = 1
),
notes AS (
  SELECT source, city, obs_time_utc, qc_note FROM (
    SELECT *, row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC) AS rn
    FROM observation_store) WHERE rn = 1
)
SELECT s.source, s.city, s.country, s.lat, s.lon, s.obs_type, s.obs_time_utc, s.temp_c, s.humidity, s.pressure_hpa,
       s.wind_speed_ms, s.condition, s.ingest_ts, s.raw, s.qc_note
FROM observation_store s
WHERE NOT EXISTS (SELECT 1 FROM last_row l WHERE l.source = s.source AND l.city IS NOT DISTINCT FROM s.city
                  AND l.obs_time_utc = s.obs_time_utc)
UNION ALL
SELECT l.source, l.city, l.country, l.lat, l.lon, l.obs_type, l.obs_time_utc, l.temp_c, l.humidity, l.pressure_hpa,
       l.wind_speed_ms, l.condition, l.ingest_ts, l.raw, n.qc_note
FROM last_row l LEFT JOIN notes n ON l.source = n.source AND l.city IS NOT DISTINCT FROM n.city
  AND l.obs_time_utc = n.obs_time_utc
