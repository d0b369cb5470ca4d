WITH dated AS (
  SELECT * FROM ${steps/parsed_reports} WHERE kept AND date IS NOT NULL
), features(block, feature) AS (
  VALUES (1, 'temp_celsius'), (2, 'rainfall_mm'), (3, 'leaf_area_index'), (4, 'mon'), (5, 'cases')
  UNION SELECT 6, 'district_' || district FROM dated WHERE district IS NOT NULL
  UNION SELECT 7, 'disease_' || disease FROM dated WHERE disease IS NOT NULL
)
SELECT row_number() OVER (ORDER BY block, feature) - 1 AS number, feature FROM features
