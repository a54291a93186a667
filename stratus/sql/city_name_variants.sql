WITH {valid_observations},
c AS (SELECT request_city, source, city, count(*) AS readings FROM valid GROUP BY ALL)
SELECT request_city, source, city, readings, COALESCE(city = request_city, false) AS exact_match,
       readings / sum(readings) OVER (PARTITION BY request_city, source) AS share
FROM c
