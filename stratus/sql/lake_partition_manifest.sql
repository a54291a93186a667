WITH {valid_observations}
SELECT batch_id, source, strftime(obs_time_utc AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
       strftime(obs_time_utc AT TIME ZONE 'UTC', '%H') AS hour, count(*) AS rows, 1 AS files
FROM valid GROUP BY ALL
