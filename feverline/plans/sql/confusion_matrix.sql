SELECT forecaster,
       count(*) FILTER (outcome = 0 AND probability < 0.2) AS true_negatives,
       count(*) FILTER (outcome = 0 AND probability >= 0.2) AS false_positives,
       count(*) FILTER (outcome = 1 AND probability < 0.2) AS false_negatives,
       count(*) FILTER (outcome = 1 AND probability >= 0.2) AS true_positives,
       (true_negatives + true_positives) / count(*) AS accuracy
FROM ${steps/judged_forecasts} GROUP BY forecaster
