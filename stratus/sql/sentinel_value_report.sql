WITH {valid_observations}
SELECT source, request_city, count(*) AS readings,
  count(*) FILTER (WHERE temp_c IS NULL) AS temp_null,
  count(*) FILTER (WHERE temp_c < -90 OR temp_c > 60) AS temp_out,
  count(*) FILTER (WHERE humidity < 0 OR humidity > 100) AS humidity_out,
  count(*) FILTER (WHERE pressure_hpa < 850 OR pressure_hpa > 1100) AS pressure_out,
  count(*) FILTER (WHERE wind_speed_ms IS NULL) AS wind_null
FROM valid GROUP BY source, request_city
