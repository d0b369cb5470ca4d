WITH measured AS ${steps/filled_reports}
SELECT variable, point::INTEGER AS point, low + point * (high - low) / 99 AS x,
       intercept + slope * x AS fitted_cases
FROM (SELECT *, unnest(range(100)) AS point FROM ${steps/trends} WHERE slope IS NOT NULL)
