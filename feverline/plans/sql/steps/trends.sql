-- The two trend lines of the reports in `measured`.
WITH points AS (
  SELECT key, if(key = 'temp_celsius', temp_celsius, rainfall_mm) AS x, cases AS y
  FROM (VALUES ('temp_celsius'), ('rainfall_mm')) v(key) LEFT JOIN measured ON true
)
SELECT key AS variable, pairs, slope, intercept, low, high FROM ${steps/fit}
