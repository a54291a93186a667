WITH {valid_observations},
l AS (SELECT source, CAST(ingest_ts AS DATE) AS day,
        (epoch_us(ingest_ts) - epoch_us(obs_time_utc)) / 1e6 AS latency FROM valid)
SELECT source, day, count(*) AS readings, min(latency) AS min_latency, max(latency) AS max_latency,
       avg(latency) AS avg_latency, count(*) FILTER (WHERE latency > 3600) AS late_readings
FROM l GROUP BY ALL
