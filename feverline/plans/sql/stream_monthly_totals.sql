SELECT district, disease, date_trunc('month', date)::DATE AS month_start, count(*) AS reports,
       coalesce(sum(cases), 0) AS total_cases, coalesce(sum(deaths), 0) AS total_deaths
FROM ${steps/parsed_reports}
WHERE district IS NOT NULL AND disease IS NOT NULL AND date IS NOT NULL GROUP BY ALL
