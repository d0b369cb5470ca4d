WITH dated AS (
  SELECT *, date - lag(date) OVER (PARTITION BY district, disease ORDER BY date, record_id) AS gap
  FROM ${steps/filled_reports} WHERE in_series AND date IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (gap > 28) OVER (PARTITION BY district, disease ORDER BY date) AS wave
  FROM dated
)
SELECT district, disease, min(date) AS start_date, max(date) AS end_date, count(*) AS reports,
       coalesce(sum(cases), 0) AS total_cases, max(cases) AS peak_cases,
       first(date ORDER BY cases DESC, date) FILTER (cases IS NOT NULL) AS peak_date
FROM numbered GROUP BY district, disease, wave
