SELECT record_id, district, disease, cases, count(*) OVER earlier AS baseline_reports,
       avg(cases) OVER earlier + 2 * stddev_samp(cases) OVER earlier AS threshold
FROM ${steps/parsed_reports} WHERE district IS NOT NULL AND cases IS NOT NULL
WINDOW earlier AS (PARTITION BY district ORDER BY year(received_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY cases > threshold + 1e-12 * abs(threshold)
