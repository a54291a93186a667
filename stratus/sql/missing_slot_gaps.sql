WITH {store_current},
s AS (SELECT DISTINCT city, CAST(floor(epoch(obs_time_utc) / 900) AS BIGINT) AS k FROM cur WHERE source = 'weatherapi'),
g AS (SELECT city, k, k - lag(k) OVER (PARTITION BY city ORDER BY k) - 1 AS gap FROM s)
SELECT city, to_timestamp(min(k) * 900) AS first_slot, to_timestamp(max(k) * 900) AS last_slot,
  CAST(max(k) - min(k) + 1 AS BIGINT) AS expected, count(*) AS present,
  CAST(max(k) - min(k) + 1 - count(*) AS BIGINT) AS missing, CAST(COALESCE(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY city
