SELECT state_ut, coalesce(sum(cases), 0) AS total_cases,
       row_number() OVER (ORDER BY total_cases DESC, state_ut)::INTEGER AS ranking
FROM ${steps/parsed_reports} WHERE state_ut IS NOT NULL GROUP BY state_ut QUALIFY ranking <= 10
