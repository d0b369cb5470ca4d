WITH curated AS (
  SELECT in_series, avg(cases) OVER w + 0.3 * stddev_samp(cases) OVER w AS threshold,
         coalesce(sum(cases) OVER (
           w ORDER BY year * 12 + mon RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING), 0) AS future
  FROM ${steps/official_reports} WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY district, disease)
), labels AS (
  SELECT 'clean' AS variant, surge FROM ${surge_labels}
  UNION ALL
  SELECT 'curated', if(in_series AND future > threshold + 1e-12 * abs(threshold), 1, 0) FROM curated
), counts AS (
  SELECT variant, surge, count(*) AS records, sum(count(*)) OVER (PARTITION BY variant) AS n
  FROM labels GROUP BY variant, surge
)
SELECT variant, surge, records, 100 * records / n AS percent, n / (2 * records) AS class_weight
FROM counts
