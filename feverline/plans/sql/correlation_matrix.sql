WITH measured AS ${clean_reports}
SELECT * FROM ${steps/matrix}
