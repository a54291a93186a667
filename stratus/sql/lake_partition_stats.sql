SELECT source, dt, hour, count(DISTINCT object_name) AS objects, count(*) AS rows,
  count(DISTINCT (city, obs_time_utc)) AS distinct_keys, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM lake_rows GROUP BY ALL
