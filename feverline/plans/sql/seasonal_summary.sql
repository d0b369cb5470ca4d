SELECT season, season_no, round_even(avg(cases) * 100, 0) / 100 AS mean_cases,
       round_even(coalesce(sum(cases), 0) * 100, 0) / 100 AS total_cases,
       count(cases) AS case_records
FROM ${steps/filled_reports} WHERE season IS NOT NULL GROUP BY season, season_no
