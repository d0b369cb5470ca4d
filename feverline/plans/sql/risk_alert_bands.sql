WITH rated AS (SELECT *, '' AS scope FROM ${curate_reports})
SELECT district, ors,
       CASE WHEN ors > 0.6 THEN 'High' WHEN ors > 0.4 THEN 'Medium' ELSE 'Low' END AS alert_band,
       row_number() OVER (ORDER BY ors DESC NULLS LAST, district) AS ranking
FROM ${steps/score}
