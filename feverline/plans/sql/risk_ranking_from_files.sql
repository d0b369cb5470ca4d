WITH outbreak_reports AS (SELECT line_id AS record_id, * FROM ${ingest_report_files}),
rated AS (SELECT *, '' AS scope FROM ${clean_reports})
SELECT district, reports, ors, risk_level,
       row_number() OVER (ORDER BY ors DESC NULLS LAST, district) AS ranking
FROM ${steps/score}
