SELECT year, coalesce(sum(cases), 0) AS total_cases
FROM ${steps/parsed_reports} WHERE year IS NOT NULL GROUP BY year
