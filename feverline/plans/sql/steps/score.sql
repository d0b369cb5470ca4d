-- Scores the districts of the reports in `rated`, each `scope` on its own.
WITH means AS (
  SELECT scope, district, count(*) AS reports,
         unnest(['cases', 'rainfall', 'temp', 'density']) AS factor,
         unnest([avg(cases), avg(rainfall_mm), avg(temp_celsius), avg(density_per_sqkm)]) AS x
  FROM rated WHERE district IS NOT NULL GROUP BY scope, district
), scaled AS (
  SELECT *, CASE WHEN max(x) OVER w - min(x) OVER w < 1e-9 THEN abs(x * 0)
                 ELSE (x - min(x) OVER w) / (max(x) OVER w - min(x) OVER w) END AS share
  FROM means WINDOW w AS (PARTITION BY scope, factor)
), factors AS (
  SELECT scope, district, reports,
         max(share) FILTER (factor = 'cases') AS avg_cases,
         max(share) FILTER (factor = 'rainfall') AS avg_rainfall,
         max(share) FILTER (factor = 'temp') AS avg_temp,
         max(share) FILTER (factor = 'density') AS avg_density
  FROM scaled GROUP BY ALL
)
SELECT *,
       round_even((0.40 * avg_cases + 0.25 * avg_rainfall + 0.20 * avg_temp + 0.15 * avg_density)
                  * 10000, 0) / 10000 AS ors,
       CASE WHEN ors > 0.66 THEN 'High' WHEN ors > 0.33 THEN 'Medium' WHEN ors > 0 THEN 'Low' END
         AS risk_level
FROM factors
