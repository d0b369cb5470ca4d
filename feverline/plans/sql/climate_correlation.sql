-- With r = sin(a), the density of a under no correlation is proportional to cos(a)^(n - 3).
WITH points AS (
  SELECT key, [temp_celsius, rainfall_mm, leaf_area_index, density_per_sqkm][i] AS x, cases AS y
  FROM (VALUES (1, 'temp_celsius'), (2, 'rainfall_mm'), (3, 'leaf_area_index'),
               (4, 'density_per_sqkm')) v(i, key)
  LEFT JOIN ${clean_reports} ON true
), tested AS (
  SELECT key, pairs, correlation, asin(abs(correlation)) / 20000 AS step,
         CASE WHEN correlation IS NULL THEN NULL WHEN pairs = 2 THEN 1
              ELSE greatest(0, 1 - 2 * step
                * exp(lgamma((pairs - 1) / 2) - lgamma(pairs / 2 - 1) - lgamma(0.5))
                * list_sum(list_transform(range(20000),
                                          lambda i: pow(cos((i + 0.5) * step), pairs - 3))))
         END AS p
  FROM ${steps/fit}
)
SELECT key AS variable, pairs, round_even(correlation * 10000, 0) / 10000 AS correlation,
       round_even(p * 10000, 0) / 10000 AS p_value, coalesce(p < 0.05, false) AS significant
FROM tested
