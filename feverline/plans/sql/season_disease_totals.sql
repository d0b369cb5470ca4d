SELECT season, disease, season_no, coalesce(sum(cases), 0) AS total_cases
FROM ${steps/filled_reports} WHERE season IS NOT NULL AND disease IS NOT NULL GROUP BY ALL
