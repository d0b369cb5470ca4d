WITH rated AS (SELECT *, '' AS scope FROM ${clean_reports})
SELECT * EXCLUDE (scope, reports) FROM ${steps/score}
