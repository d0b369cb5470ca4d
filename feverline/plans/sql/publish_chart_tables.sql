WITH measured AS ${curate_reports},
rated AS (SELECT *, '' AS scope FROM measured)
SELECT 'monthly' AS chart, printf('%04d-%02d', year, mon) AS label, '' AS detail,
       coalesce(sum(cases), 0) AS figure
FROM measured WHERE year BETWEEN 1678 AND 2261 AND mon BETWEEN 1 AND 12 GROUP BY year, mon
UNION ALL
(SELECT 'district', district, '', coalesce(sum(cases), 0) AS total
 FROM measured GROUP BY district ORDER BY total DESC, district LIMIT 20)
UNION ALL
SELECT 'trend', variable, unnest(['slope', 'intercept']), unnest([slope, intercept])
FROM ${steps/trends}
UNION ALL
SELECT 'correlation', row_variable, column_variable, correlation FROM ${steps/matrix}
UNION ALL
SELECT 'season', season, disease, coalesce(sum(cases), 0)
FROM measured WHERE disease IS NOT NULL AND mon BETWEEN 1 AND 12 GROUP BY season, disease
UNION ALL
SELECT 'risk', district, '', ors FROM ${steps/score}
