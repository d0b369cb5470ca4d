-- The correlations of the eight measures of the reports in `measured`.
WITH variables AS (
  SELECT unnest(range(1, 9)) AS i,
         unnest(['cases', 'deaths', 'temp_celsius', 'rainfall_mm', 'leaf_area_index',
                 'density_per_sqkm', 'cases_per_100k', 'cases_4wk_avg']) AS name
), vectors AS (
  SELECT [cases, deaths, temp_celsius, rainfall_mm, leaf_area_index,
          density_per_sqkm, cases_per_100k, cases_4wk_avg] AS v
  FROM measured
), points AS (
  SELECT [r.name, c.name] AS key, v[c.i] AS x, v[r.i] AS y
  FROM variables r JOIN variables c ON r.i > c.i LEFT JOIN vectors ON true
)
SELECT key[1] AS row_variable, key[2] AS column_variable, pairs, correlation FROM ${steps/fit}
