WITH classes AS (
  SELECT forecaster, unnest(['Normal', 'Surge']) AS label,
         unnest([true_negatives, true_positives]) AS correct,
         unnest([true_negatives + false_negatives, true_positives + false_positives]) AS predicted,
         unnest([true_negatives + false_positives, true_positives + false_negatives]) AS support
  FROM ${confusion_matrix}
), scores AS (
  SELECT forecaster, label, if(predicted = 0, 0, correct / predicted) AS p,
         if(support = 0, 0, correct / support) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
         support
  FROM classes
)
SELECT forecaster, label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL
SELECT forecaster, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM scores GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY forecaster
