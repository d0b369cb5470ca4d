WITH days AS (
  SELECT DISTINCT district, date FROM ${steps/official_reports} WHERE date IS NOT NULL
), gaps AS (
  SELECT *, date - lag(date) OVER (PARTITION BY district ORDER BY date) AS gap,
         max(date) OVER () - date AS age
  FROM days
)
SELECT district, max(date) AS last_date, avg(gap) AS usual_gap_days,
       min(age)::INTEGER AS silent_days, exp(-silent_days / usual_gap_days) AS chance,
       coalesce(chance < 0.01, false) AS overdue
FROM gaps GROUP BY district
