WITH delays AS (
  SELECT state_key, year, (received_at::DATE - date)::DOUBLE AS days
  FROM ${steps/parsed_reports} WHERE state_ut IS NOT NULL AND date IS NOT NULL
)
SELECT state_key, year, count(*) AS reports, median(days) AS median_days,
       quantile_cont(days, 0.9) AS ninth_decile_days,
       count(*) FILTER (days > 28) / count(*) AS late_share
FROM delays GROUP BY state_key, year
