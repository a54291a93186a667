SELECT * EXCLUDE (object_name) FROM lake_rows WHERE dt BETWEEN '2025-03-03' AND '2025-03-04'
