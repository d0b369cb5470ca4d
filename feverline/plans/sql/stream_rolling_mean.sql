WITH latest AS (
  SELECT *,
         row_number() OVER (PARTITION BY district, disease ORDER BY date DESC, record_id DESC) AS age
  FROM ${steps/parsed_reports}
  WHERE district IS NOT NULL AND disease IS NOT NULL AND date IS NOT NULL AND cases IS NOT NULL
  QUALIFY age <= 4
)
SELECT district, disease, arg_min(record_id, age) AS latest_record_id,
       arg_min(date, age) AS latest_date, arg_min(cases, age) AS latest_cases,
       count(*)::INTEGER AS window_reports, round_even(avg(cases) * 100, 0) / 100 AS cases_4wk_avg
FROM latest GROUP BY district, disease
