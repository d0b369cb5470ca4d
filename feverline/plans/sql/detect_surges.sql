SELECT record_id, district, disease, date, cases,
       avg(cases) OVER w + 2 * stddev_samp(cases) OVER w AS threshold
FROM ${steps/filled_reports} WHERE district IS NOT NULL
WINDOW w AS (PARTITION BY district)
QUALIFY cases > threshold + 1e-12 * abs(threshold)
