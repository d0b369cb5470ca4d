WITH dated AS (
  SELECT district, date_trunc('week', date)::DATE AS week_start, record_id, cases
  FROM ${steps/official_reports} WHERE date IS NOT NULL
), weeks AS (
  SELECT district,
         unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
  FROM dated GROUP BY district
)
SELECT district, week_start, count(record_id) AS reports, coalesce(sum(cases), 0) AS total_cases,
       avg(total_cases) OVER (PARTITION BY district ORDER BY week_start ROWS 3 PRECEDING)
         AS four_week_avg
FROM weeks LEFT JOIN dated USING (district, week_start) GROUP BY district, week_start
