SELECT 'client_records' AS table_name, CAST(fetched_at AS DATE) AS day, count(*) AS rows,
  count(DISTINCT seq) AS distinct_seq, count(*) - count(DISTINCT seq) AS extra FROM client_records GROUP BY ALL
UNION ALL
SELECT 'owm_responses', CAST(fetched_at AS DATE), count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM owm_responses GROUP BY ALL
