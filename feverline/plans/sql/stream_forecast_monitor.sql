SELECT forecaster, date_trunc('month', issued_at)::DATE AS month_start,
       count(*) FILTER (outcome = 0 AND probability < 0.2) AS true_negatives,
       count(*) FILTER (outcome = 0 AND probability >= 0.2) AS false_positives,
       count(*) FILTER (outcome = 1 AND probability < 0.2) AS false_negatives,
       count(*) FILTER (outcome = 1 AND probability >= 0.2) AS true_positives,
       count(*) FILTER (outcome IS NULL OR outcome NOT IN (0, 1)) AS pending,
       coalesce(2 * true_positives
                / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score
FROM forecast_log WHERE probability BETWEEN 0 AND 1 GROUP BY 1, 2
