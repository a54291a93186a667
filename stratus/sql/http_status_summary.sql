SELECT request_city, status, count(*) AS responses, count(*) FILTER (WHERE body IS NULL OR body = '') AS empty_body,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM (SELECT DISTINCT * FROM owm_responses) GROUP BY ALL
