WITH figures AS (
  SELECT district, coalesce(sum(cases), 0) AS total_cases, avg(cases) AS mean_cases,
         max(cases) AS max_cases, sum(deaths) AS total_deaths, avg(temp_celsius) AS avg_temp_c,
         avg(rainfall_mm) AS avg_rainfall
  FROM ${steps/filled_reports} WHERE district IS NOT NULL GROUP BY district
), shown AS (
  SELECT district, round_even(COLUMNS(* EXCLUDE (district)) * 100, 0) / 100 FROM figures
)
SELECT *, row_number() OVER (ORDER BY total_cases DESC, district) AS ranking FROM shown
