WITH measured AS (
  SELECT unnest(['cases', 'deaths', 'temp', 'preci', 'lai']) AS measure,
         unnest([cases, deaths, temp, preci, lai]) AS x
  FROM ${steps/parsed_reports}
), figures AS (
  SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
         min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
         quantile_cont(x, 0.75) AS q3, max(x) AS max_value
  FROM (SELECT unnest(['cases', 'deaths', 'temp', 'preci', 'lai']) AS measure)
  LEFT JOIN measured USING (measure) GROUP BY measure
)
SELECT measure, value_count, round_even(COLUMNS(* EXCLUDE (measure, value_count)) * 1000, 0) / 1000
FROM figures
