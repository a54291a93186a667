WITH {store_current},
s AS (
  SELECT *, to_timestamp(floor(epoch(obs_time_utc) / 900) * 900) AS slot FROM cur WHERE city IS NOT NULL
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, city, slot ORDER BY obs_time_utc DESC, ingest_ts DESC) AS rn
    FROM s) WHERE rn = 1
)
SELECT w.city, w.slot, w.temp_c AS wapi_temp, o.temp_c AS owm_temp, w.temp_c - o.temp_c AS temp_diff,
  w.humidity AS wapi_humidity, o.humidity AS owm_humidity,
  lower(trim(w.condition)) = lower(trim(o.condition)) AS same_condition
FROM best w JOIN best o ON w.city = o.city AND w.slot = o.slot
WHERE w.source = 'weatherapi' AND o.source = 'openweathermap'
