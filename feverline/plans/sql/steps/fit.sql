-- Fits `y` to `x` for each `key` of `points`.
SELECT key, regr_count(y, x)::BIGINT AS pairs,
       count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AS x_varies,
       count(DISTINCT y) FILTER (x IS NOT NULL) > 1 AS y_varies,
       CASE WHEN x_varies AND y_varies THEN least(greatest(corr(y, x), -1), 1) END AS correlation,
       CASE WHEN x_varies THEN regr_slope(y, x) END AS slope,
       CASE WHEN x_varies THEN regr_intercept(y, x) END AS intercept,
       min(x) AS low, max(x) AS high
FROM points GROUP BY key
