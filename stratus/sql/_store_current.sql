-- Shared prefix: the keyed table with a repeated key counted once (latest ingest_ts).
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, city, obs_time_utc ORDER BY ingest_ts DESC) AS rn
    FROM observation_store) WHERE rn = 1
)
