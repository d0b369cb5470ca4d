WITH points AS (
  SELECT [disease, season, unnest(['temp_celsius', 'rainfall_mm', 'leaf_area_index'])] AS key,
         unnest([temp_celsius, rainfall_mm, leaf_area_index]) AS x, cases AS y
  FROM ${steps/filled_reports} WHERE disease IS NOT NULL AND season IS NOT NULL
)
SELECT key[1] AS disease, key[2] AS season, key[3] AS variable, pairs, correlation, slope
FROM ${steps/fit}
