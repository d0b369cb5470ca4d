-- By the rank sum of the surges, with tied probabilities sharing their mean rank.
WITH ranked AS (
  SELECT forecaster, outcome, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
  FROM ${steps/judged_forecasts} WINDOW w AS (PARTITION BY forecaster ORDER BY probability)
)
SELECT forecaster, sum(outcome)::BIGINT AS positives, sum(1 - outcome)::BIGINT AS negatives,
       (sum(outcome * mean_rank) - positives * (positives + 1) / 2)
         / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY forecaster
