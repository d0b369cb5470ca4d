SELECT district, coalesce(sum(cases), 0) AS total_cases,
       row_number() OVER (ORDER BY total_cases DESC, district)::INTEGER AS ranking
FROM ${steps/filled_reports} WHERE district IS NOT NULL GROUP BY district QUALIFY ranking <= 20
