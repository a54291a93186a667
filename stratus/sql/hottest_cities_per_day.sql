WITH {store_current},
m AS (SELECT CAST(obs_time_utc AT TIME ZONE 'UTC' AS DATE) AS day, source, city, max(temp_c) AS max_temp
      FROM cur GROUP BY ALL HAVING max(temp_c) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY max_temp DESC, source ASC, city ASC NULLS LAST) AS rank FROM m)
SELECT day, CAST(rank AS INTEGER) AS rank, source, city, max_temp FROM r WHERE rank <= 5
