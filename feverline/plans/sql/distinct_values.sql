WITH reports AS (SELECT * FROM ${steps/parsed_reports} WHERE kept)
SELECT 'district' AS column_name, district AS entry, min(record_id) AS first_record_id,
       row_number() OVER (ORDER BY district) AS ranking
FROM reports WHERE district IS NOT NULL GROUP BY district
UNION ALL
SELECT 'disease', disease, min(record_id), row_number() OVER (ORDER BY min(record_id))
FROM reports WHERE disease IS NOT NULL GROUP BY disease
