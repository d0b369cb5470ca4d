WITH dated AS (
  SELECT district, date_trunc('month', date)::DATE AS month_start, cases
  FROM ${steps/official_reports} WHERE date IS NOT NULL
), months AS (
  SELECT district,
         unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
  FROM dated GROUP BY district
), smoothed AS (
  SELECT district, month_start, coalesce(sum(cases), 0) AS total_cases,
         list(total_cases) OVER (PARTITION BY district ORDER BY month_start
                                 ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS around,
         list_sum(around[2:12]) / 12 + (around[1] + around[13]) / 24 AS trend
  FROM months LEFT JOIN dated USING (district, month_start) GROUP BY district, month_start
), effects AS (
  SELECT district, month(month_start) AS mon, avg(total_cases - trend) AS effect,
         CASE WHEN sum(count(*)) OVER w >= 24 THEN effect - avg(effect) OVER w END AS seasonal
  FROM smoothed GROUP BY district, mon WINDOW w AS (PARTITION BY district)
)
SELECT s.district, month_start, total_cases, trend, seasonal,
       total_cases - trend - seasonal AS remainder
FROM smoothed s JOIN effects e ON e.district = s.district AND mon = month(month_start)
