-- Fills in and renames the parsed reports in `scoped`, each `scope` on its own.
WITH typed AS (
  SELECT *, round_even((temp - 273.15) * 100, 0) / 100 AS celsius,
         district IS NOT NULL AND disease IS NOT NULL AS in_series
  FROM scoped
), filled AS (
  SELECT scope, in_series, district_key, record_id, week_of_outbreak AS week_label,
         state_ut AS state, district, disease,
         coalesce(cases, CASE WHEN in_series THEN
           median(cases) OVER (PARTITION BY scope, district, disease) END) AS cases,
         coalesce(deaths, 0) AS deaths, day, mon, year, latitude, longitude,
         coalesce(preci, median(preci) OVER (PARTITION BY scope)) AS rainfall_mm,
         coalesce(lai, median(lai) OVER (PARTITION BY scope)) AS leaf_area_index,
         coalesce(celsius, median(celsius) OVER (PARTITION BY scope)) AS temp_celsius,
         date, temp
  FROM typed
)
SELECT *,
       CASE WHEN mon IN (12, 1, 2) THEN 1 WHEN mon IN (3, 4, 5) THEN 2
            WHEN mon IN (6, 7, 8, 9) THEN 3 WHEN mon IN (10, 11) THEN 4 END AS season_no,
       ['Winter', 'Summer', 'Monsoon', 'Post-Monsoon'][season_no] AS season,
       CAST(floor((mon::BIGINT - 1) / 3) + 1 AS INTEGER) AS quarter,
       CASE WHEN in_series THEN avg(cases) OVER (
         PARTITION BY scope, district, disease
         ORDER BY year NULLS LAST, mon NULLS LAST, day NULLS LAST, record_id
         ROWS 3 PRECEDING) END AS recent_mean
FROM filled
