WITH {valid_observations},
v AS (SELECT source, city, obs_time_utc,
        count(DISTINCT (temp_c, humidity, pressure_hpa, wind_speed_ms, condition)) AS versions,
        count(*) AS polls, min(temp_c) AS temp_min, max(temp_c) AS temp_max,
        min(ingest_ts) AS first_fetch, max(ingest_ts) AS last_fetch
      FROM valid GROUP BY ALL)
SELECT source, city, obs_time_utc, polls, versions, temp_min, temp_max, first_fetch, last_fetch
FROM v WHERE versions >= 2
