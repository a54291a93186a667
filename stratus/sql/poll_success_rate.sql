WITH {valid_observations}
SELECT source, request_city, CAST(fetched_at AS DATE) AS day, count(*) AS landings,
  count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE record IS NULL) AS fetch_errors,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
  (count(*) FILTER (WHERE reason IS NULL)) / count(*) AS success_ratio
FROM checked GROUP BY ALL
