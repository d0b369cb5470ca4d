SELECT district, disease, year, mon, count(*) AS reports, coalesce(sum(cases), 0) AS total_cases
FROM ${steps/filled_reports} WHERE in_series AND date IS NOT NULL GROUP BY ALL
