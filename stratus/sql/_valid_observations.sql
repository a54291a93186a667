-- Shared prefix: landed client records once per seq, with the reject reason
-- and the observation columns. Included by the statements that need it.
landed AS (SELECT DISTINCT * FROM client_records),
parsed AS (
  SELECT *,
    CASE WHEN record IS NOT NULL AND json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS doc
  FROM landed
),
typed AS (
  SELECT *,
    CASE WHEN source = 'weatherapi' THEN
      CASE WHEN json_type(doc, '$.obs_time_utc') = 'VARCHAR'
            AND regexp_matches(doc ->> '$.obs_time_utc', '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}$')
        THEN timezone('Asia/Bangkok', try_strptime(doc ->> '$.obs_time_utc', '%Y-%m-%d %H:%M')) END
    ELSE
      CASE WHEN json_type(doc, '$.dt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND TRY_CAST(doc ->> '$.dt' AS DOUBLE) >= -62135596800 AND TRY_CAST(doc ->> '$.dt' AS DOUBLE) < 253402300800
        THEN make_timestamptz(CAST(TRY_CAST(doc ->> '$.dt' AS DECIMAL(26,6)) * 1000000 AS BIGINT)) END
    END AS t_obs
  FROM parsed
),
checked AS (
  SELECT *,
    CASE
      WHEN record IS NULL THEN 'fetch_error'
      WHEN doc IS NULL THEN 'bad_json'
      ELSE COALESCE(
        CASE WHEN json_type(doc, '$.city') IS NULL THEN 'missing_key:city'
             WHEN json_type(doc, '$.country') IS NULL THEN 'missing_key:country'
             WHEN json_type(doc, '$.lat') IS NULL THEN 'missing_key:lat'
             WHEN json_type(doc, '$.lon') IS NULL THEN 'missing_key:lon'
             WHEN source = 'weatherapi' AND json_type(doc, '$.obs_time_utc') IS NULL THEN 'missing_key:obs_time_utc'
             WHEN source <> 'weatherapi' AND json_type(doc, '$.dt') IS NULL THEN 'missing_key:dt'
             WHEN json_type(doc, '$.temp_c') IS NULL THEN 'missing_key:temp_c'
             WHEN json_type(doc, '$.humidity') IS NULL THEN 'missing_key:humidity'
             WHEN json_type(doc, '$.pressure_hpa') IS NULL THEN 'missing_key:pressure_hpa'
             WHEN source = 'weatherapi' AND json_type(doc, '$.wind_kph') IS NULL THEN 'missing_key:wind_kph'
             WHEN source <> 'weatherapi' AND json_type(doc, '$.wind_speed') IS NULL THEN 'missing_key:wind_speed'
             WHEN json_type(doc, '$.condition') IS NULL THEN 'missing_key:condition'
             WHEN json_type(doc, '$.raw') IS NULL THEN 'missing_key:raw' END,
        CASE WHEN json_type(doc, '$.city') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type:city'
             WHEN json_type(doc, '$.country') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type:country'
             WHEN json_type(doc, '$.lat') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type:lat'
             WHEN json_type(doc, '$.lon') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type:lon'
             WHEN json_type(doc, '$.temp_c') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type:temp_c'
             WHEN json_type(doc, '$.humidity') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type:humidity'
             WHEN json_type(doc, '$.pressure_hpa') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type:pressure_hpa'
             WHEN source = 'weatherapi' AND json_type(doc, '$.wind_kph') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type:wind_kph'
             WHEN source <> 'weatherapi' AND json_type(doc, '$.wind_speed') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'bad_type:wind_speed'
             WHEN json_type(doc, '$.condition') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type:condition'
             WHEN json_type(doc, '$.raw') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type:raw' END,
        CASE WHEN t_obs IS NULL THEN 'bad_time' END)
    END AS reason
  FROM typed
),
valid AS (
  SELECT seq, batch_id, request_city, source,
    doc ->> '$.city' AS city, doc ->> '$.country' AS country,
    CAST(doc ->> '$.lat' AS DOUBLE) AS lat, CAST(doc ->> '$.lon' AS DOUBLE) AS lon,
    'current' AS obs_type, t_obs AS obs_time_utc,
    CAST(doc ->> '$.temp_c' AS DOUBLE) AS temp_c, CAST(doc ->> '$.humidity' AS DOUBLE) AS humidity,
    CAST(doc ->> '$.pressure_hpa' AS DOUBLE) AS pressure_hpa,
    CASE WHEN source = 'weatherapi' THEN COALESCE(CAST(doc ->> '$.wind_kph' AS DOUBLE), 0.0) / 3.6
         ELSE CAST(doc ->> '$.wind_speed' AS DOUBLE) END AS wind_speed_ms,
    doc ->> '$.condition' AS condition, fetched_at AS ingest_ts, doc ->> '$.raw' AS raw
  FROM checked WHERE reason IS NULL
)
