-- Each forecaster's outcomes at, and at or above, each distinct probability.
WITH steps AS (
  SELECT forecaster, probability AS threshold, sum(1 - outcome) AS normals, sum(outcome) AS surges
  FROM ${steps/judged_forecasts} GROUP BY ALL
)
SELECT *, row_number() OVER falling AS step,
       sum(normals) OVER falling AS false_alarms, sum(surges) OVER falling AS hits,
       sum(normals) OVER whole AS negatives, sum(surges) OVER whole AS positives,
       lead([normals, surges]) OVER falling AS next_step
FROM steps
WINDOW whole AS (PARTITION BY forecaster),
       falling AS (PARTITION BY forecaster ORDER BY threshold DESC)
