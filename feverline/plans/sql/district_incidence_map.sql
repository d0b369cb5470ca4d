WITH reports AS (
  SELECT * FROM ${steps/official_reports} WHERE year IS NOT NULL
), totals AS (
  SELECT district, year, coalesce(sum(cases), 0) AS total_cases, sum(deaths) AS total_deaths
  FROM reports GROUP BY ALL
), places AS (
  SELECT district, median(latitude) AS latitude, median(longitude) AS longitude
  FROM reports GROUP BY district
), populations AS (
  SELECT coalesce(s.district, c.district) AS district, max(population) AS population
  FROM ${census_density} c LEFT JOIN district_spellings s ON s.spelling = c.district GROUP BY 1
)
SELECT totals.*, population, total_cases / population * 100000 AS cases_per_100k, latitude, longitude
FROM totals JOIN places USING (district) LEFT JOIN populations USING (district)
