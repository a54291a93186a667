WITH {valid_observations},
merged_rows AS ({merged_table}),
names AS (
  SELECT source, city, request_city FROM valid WHERE city IS NOT NULL GROUP BY source, city, request_city
  QUALIFY row_number() OVER (PARTITION BY source, city ORDER BY count(*) DESC, request_city) = 1
),
named AS (
  SELECT m.*, COALESCE(n.request_city, m.city) AS request_city
  FROM merged_rows m LEFT JOIN names n ON m.source = n.source AND m.city = n.city WHERE m.city IS NOT NULL
)
SELECT source, request_city, obs_time_utc, city, temp_c, humidity, pressure_hpa, wind_speed_ms, condition, ingest_ts,
  list_sort(list(DISTINCT city) OVER same) AS spellings, count(*) OVER same AS merged
FROM named
WINDOW same AS (PARTITION BY source, request_city, obs_time_utc)
QUALIFY row_number() OVER (PARTITION BY source, request_city, obs_time_utc
  ORDER BY ingest_ts DESC, city DESC, temp_c DESC NULLS LAST, humidity DESC NULLS LAST) = 1
