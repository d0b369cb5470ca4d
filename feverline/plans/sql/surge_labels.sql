-- The margin of 1e-12 keeps noise in the deviation from deciding an exact tie.
SELECT record_id, district, disease, date, cases, (date + INTERVAL 1 MONTH)::DATE AS future_date,
       coalesce(sum(cases) FILTER (in_series) OVER (
         w ORDER BY year * 12 + mon RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING), 0)
         AS actual_future_cases,
       CASE WHEN in_series THEN avg(cases) OVER w END AS case_mean,
       CASE WHEN in_series THEN coalesce(stddev_samp(cases) OVER w, 0) END AS case_std,
       case_mean + 0.5 * case_std AS surge_threshold,
       if(actual_future_cases > surge_threshold + 1e-12 * abs(surge_threshold), 1, 0) AS surge
FROM ${steps/filled_reports} WHERE date IS NOT NULL
WINDOW w AS (PARTITION BY district, disease)
