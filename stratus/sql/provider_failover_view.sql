WITH {store_current},
s AS (SELECT *, to_timestamp(floor(epoch(obs_time_utc) / 900) * 900) AS slot FROM cur WHERE city IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY city, slot
        ORDER BY (source = 'weatherapi') DESC, obs_time_utc DESC, ingest_ts DESC) AS rn FROM s)
SELECT city, slot, source, obs_time_utc, temp_c, humidity, wind_speed_ms, condition FROM r WHERE rn = 1
