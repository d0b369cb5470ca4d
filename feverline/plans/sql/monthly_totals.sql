SELECT make_date(year, mon, 1) AS month_start, coalesce(sum(cases), 0) AS total_cases
FROM ${steps/filled_reports}
WHERE year BETWEEN 1678 AND 2261 AND mon BETWEEN 1 AND 12 GROUP BY year, mon
