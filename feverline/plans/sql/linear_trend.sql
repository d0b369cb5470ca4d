WITH measured AS ${steps/filled_reports}
SELECT variable, pairs, slope, intercept FROM ${steps/trends}
