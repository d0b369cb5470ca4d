WITH trials AS (
  SELECT forecaster, percent::INTEGER AS threshold_percent, percent / 100 AS threshold,
         coalesce(2 * count(*) FILTER (outcome = 1 AND probability >= percent / 100)
           / nullif(sum(outcome) + count(*) FILTER (probability >= percent / 100), 0), 0) AS f1_score
  FROM (SELECT *, unnest(range(10, 55, 5)) AS percent FROM ${steps/judged_forecasts})
  GROUP BY forecaster, percent
)
SELECT *, row_number() OVER (
            PARTITION BY forecaster
            ORDER BY f1_score DESC, if(f1_score = 0, -threshold, threshold)) = 1 AS chosen
FROM trials
