WITH {store_current},
d AS (SELECT source, city, CAST(timezone('Asia/Bangkok', obs_time_utc) AS DATE) AS local_day, avg(temp_c) AS avg_temp
      FROM cur GROUP BY ALL HAVING avg(temp_c) IS NOT NULL),
x AS (SELECT *, CAST(local_day - DATE '1970-01-01' AS DOUBLE) AS dn FROM d),
f AS (SELECT source, city, count(*) AS days, regr_slope(avg_temp, dn) AS slope, avg(dn) AS mx, min(dn) AS x0,
             avg(avg_temp) AS mean_temp FROM x GROUP BY ALL)
SELECT source, city, days, slope, mean_temp + slope * (x0 - mx) AS intercept_day0, mean_temp FROM f WHERE days >= 2
