SELECT disease, round_even(coalesce(sum(cases), 0) * 100, 0) / 100 AS total_cases,
       round_even(avg(cases) * 100, 0) / 100 AS mean_cases, count(cases) AS case_records
FROM ${steps/filled_reports} WHERE disease IS NOT NULL GROUP BY disease
