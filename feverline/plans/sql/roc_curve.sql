WITH all_steps AS ${steps/forecast_steps}
SELECT forecaster, row_number() OVER (PARTITION BY forecaster ORDER BY step) AS point, threshold,
       false_alarms / nullif(negatives, 0) AS false_positive_rate,
       hits / nullif(positives, 0) AS true_positive_rate
FROM all_steps WHERE step = 1 OR next_step IS DISTINCT FROM [normals, surges]
UNION ALL
SELECT forecaster, 0, NULL, 0 / nullif(negatives, 0), 0 / nullif(positives, 0)
FROM all_steps WHERE step = 1
