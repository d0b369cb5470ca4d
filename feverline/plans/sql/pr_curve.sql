SELECT forecaster, step AS point, threshold, hits / (hits + false_alarms) AS precision_score,
       if(positives = 0, 1, hits / positives) AS recall_score
FROM ${steps/forecast_steps}
UNION ALL
SELECT DISTINCT forecaster, 0, NULL, 1, 0 FROM ${steps/judged_forecasts}
