WITH {store_current},
c AS (SELECT source, city, condition, count(*) AS readings FROM cur WHERE condition IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source, city ORDER BY readings DESC, condition COLLATE "binary" ASC) AS rank FROM c)
SELECT source, city, CAST(rank AS INTEGER) AS rank, condition, readings FROM r WHERE rank <= 3
